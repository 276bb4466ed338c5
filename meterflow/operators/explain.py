"""Global explanation of the trip-total model by exact tree Shapley values.

Path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018, arXiv:1802.03888)
splits each prediction into a base value plus one contribution per
feature, using the training cover of every node as the background.

For one leaf, the attribution only depends on the row through which of the
leaf's path features the row agrees with (one bit per distinct feature on
the path). So each leaf gets a small table, computed once from the saved
trees, with the exact Shapley contributions for every bit pattern. Scoring
a batch of rows then needs, per leaf, a few vectorised comparisons, one
table lookup and one add. The tables are broadcast (their size is bounded
by the number of trees and the depth, not by the data) and the rows are
processed on the executors with ``mapInPandas``; for the global
explanation each task returns only its partial sums of absolute
contributions, which are added up in a single small aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.model import IMPUTED_PREFIX, PARTITION_ROWS
from meterflow.schema import FEATURES


# A tree's tables are plain data (so executors need nothing but numpy):
# {"thresholds": {node: (feature, threshold)}, "expected": float,
#  "leaves": [(features, edges, table)]}, where ``features`` are the distinct
# features on the leaf's path, ``edges`` the (node, feature, goes_left)
# steps of the path, and ``table[p, k]`` the contribution to ``features[k]``
# for agreement pattern ``p`` (bit k: the row follows every edge on that
# feature).


def read_trees(spark: SparkSession, model_path: str, model: PipelineModel | None = None
               ) -> tuple[list[float], dict[int, dict[int, tuple]]]:
    """Tree weights and node records of the boosted-tree stage of a saved pipeline.

    The node data is a small table (at most ``trees * 2^(depth+1)`` rows).
    """
    model = model if model is not None else PipelineModel.load(model_path)
    index = len(model.stages) - 1
    stage = model.stages[index]
    weights = list(stage.treeWeights)
    data_path = f"{model_path.rstrip('/')}/stages/{index}_{stage.uid}/data"
    rows = spark.read.parquet(data_path).select(
        "treeID",
        "nodeData.id",
        "nodeData.prediction",
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).collect()
    trees: dict[int, dict[int, tuple]] = {}
    for r in rows:
        trees.setdefault(r.treeID, {})[r.id] = (
            r.prediction, r.cover, r.leftChild, r.rightChild, r.featureIndex, r.threshold
        )
    return weights, trees


def _leaf_table(value: float, zero: np.ndarray) -> np.ndarray:
    """Exact Shapley values of the game v(S) = value * prod_{j in S} o_j *
    prod_{j not in S} z_j for every 0/1 pattern o over the path features."""
    u = len(zero)
    patterns = ((np.arange(1 << u)[:, None] >> np.arange(u)[None, :]) & 1).astype(float)
    weights = np.array([math.factorial(s) * math.factorial(u - s - 1) / math.factorial(u) for s in range(u)])
    out = np.zeros((1 << u, u))
    for k in range(u):
        coef = np.zeros((1 << u, u))
        coef[:, 0] = 1.0
        for j in range(u):
            if j == k:
                continue
            shifted = np.zeros_like(coef)
            shifted[:, 1:] = coef[:, :-1] * patterns[:, j : j + 1]
            coef = coef * zero[j] + shifted
        out[:, k] = value * (patterns[:, k] - zero[k]) * (coef @ weights)
    return out


def build_tables(weights: list[float], trees: dict[int, dict[int, tuple]]) -> list[dict]:
    """Per-tree leaf tables and expected values from the node records."""
    out = []
    for tree_id in sorted(trees):
        nodes = trees[tree_id]
        w = weights[tree_id]
        thresholds = {}
        leaves: list[tuple] = []
        expected = 0.0
        root_cover = nodes[0][1]
        stack = [(0, [], 1.0)]
        while stack:
            node_id, path, frac = stack.pop()
            pred, cover, left, right, feat, thr = nodes[node_id]
            if left is None or left < 0:
                expected += w * pred * cover / root_cover
                feats = sorted({f for _, f, _, _ in path})
                zero = np.ones(len(feats))
                for _, f, _, z in path:
                    zero[feats.index(f)] *= z
                edges = [(n, f, gl) for n, f, gl, _ in path]
                leaves.append((np.array(feats, dtype=int), edges, _leaf_table(w * pred, zero)))
                continue
            thresholds[node_id] = (feat, thr)
            for child, goes_left in ((left, True), (right, False)):
                z = nodes[child][1] / cover if cover > 0 else 0.0
                stack.append((child, path + [(node_id, feat, goes_left, z)], frac * z))
        out.append({"thresholds": thresholds, "leaves": leaves, "expected": expected})
    return out


def make_contributions():
    """The per-batch scoring function, built as a closure so that it is
    shipped to executors by value and needs only numpy there."""
    import numpy as np_

    def contributions(tables: list[dict], x):
        """Per-row contributions, shape (rows, features), for imputed features ``x``."""
        # Whole columns are compared, looked up and added to, so that memory is read in order.
        columns = np_.ascontiguousarray(x.T)
        phi = np_.zeros(columns.shape)
        for tree in tables:
            left = {n: columns[f] <= t for n, (f, t) in tree["thresholds"].items()}
            right = {n: ~side for n, side in left.items()}
            for features, edges, table in tree["leaves"]:
                agree = {}
                for n, f, gl in edges:
                    side = left[n] if gl else right[n]
                    agree[f] = side if f not in agree else (agree[f] & side)
                pattern = np_.min_scalar_type(len(table) - 1)
                idx = np_.zeros(columns.shape[1], dtype=pattern)
                for k, f in enumerate(features.tolist()):
                    idx |= agree[f].astype(pattern) << pattern.type(k)
                rows = idx.astype(np_.intp)
                for f, values in zip(features.tolist(), np_.ascontiguousarray(table.T)):
                    phi[f] += values.take(rows, mode="clip")
        return phi.T

    return contributions


def base_value(tables: list[dict]) -> float:
    return float(sum(t["expected"] for t in tables))


def _imputed(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.stages[0].transform(df.select(*FEATURES)).select(
        *[F.col(f"`{IMPUTED_PREFIX}{c}`").alias(c) for c in FEATURES]
    )


def shap_values(spark: SparkSession, model: PipelineModel, model_path: str, df: DataFrame) -> DataFrame:
    """Per-row contributions (one column per feature, prefixed ``phi_``) and
    ``base_value``; contributions plus base equal the model's prediction."""
    tables = spark.sparkContext.broadcast(build_tables(*read_trees(spark, model_path, model)))
    base = base_value(tables.value)
    schema = ", ".join(f"phi_{c} double" for c in FEATURES) + ", base_value double"

    contributions = make_contributions()
    names = list(FEATURES)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = tables.value
        for b in batches:
            phi = contributions(t, b[names].to_numpy(dtype=float))
            out = pd.DataFrame(phi, columns=[f"phi_{c}" for c in names])
            out["base_value"] = base
            yield out

    return _imputed(model, df).mapInPandas(score, schema)


def global_explain(spark: SparkSession, model: PipelineModel, model_path: str, df: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature over the rows of ``df``,
    one row per feature, largest first."""
    tables = spark.sparkContext.broadcast(build_tables(*read_trees(spark, model_path, model)))
    schema = ", ".join(f"{c} double" for c in FEATURES) + ", n long"

    contributions = make_contributions()
    names = list(FEATURES)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np_
        import pandas as pd_

        t = tables.value
        sums = np_.zeros(len(names))
        n = 0
        for b in batches:
            phi = contributions(t, b[names].to_numpy(dtype=float))
            sums += np_.abs(phi).sum(axis=0)
            n += len(b)
        row = {c: [float(v)] for c, v in zip(names, sums)}
        row["n"] = [n]
        yield pd_.DataFrame(row)

    # Scoring costs far more per row than moving a row's eleven doubles, so
    # the rows are spread into even partitions before scoring.
    spread = _imputed(model, df).repartition(max(1, math.ceil(df.count() / PARTITION_ROWS)))
    totals = spread.mapInPandas(partial, schema).agg(
        *[F.sum(c).alias(c) for c in FEATURES], F.sum("n").alias("n")
    )
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("total")) for c in FEATURES])
        ).alias("e"),
        "n",
    )
    out = stacked.select(
        F.col("e.feature").alias("feature"),
        F.when(F.col("n") > 0, F.col("e.total") / F.col("n")).otherwise(F.lit(0.0)).alias("attribution"),
    )
    return out.orderBy(F.desc("attribution"), F.asc("feature"))
