"""Trip analytics on Spark.

Loads monthly taxi-trip Parquet files into a raw table exactly once despite
layout drift, cleans and audits them, enriches them with zone boroughs,
publishes demand, revenue and payment reports and an hourly summary mart,
and trains, evaluates and explains a boosted-tree model of a trip's total.
"""

__version__ = "0.1.0"
