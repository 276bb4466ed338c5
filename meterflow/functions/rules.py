"""Row rules of the cleaning step and the model's training window.

A rule is a boolean column that is true only when the row passes: a NULL
compare is not true, and NaN, which Spark orders above every number, is
rejected explicitly so that ``NaN > 0`` fails like in the rule's intent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _positive(name: str) -> Column:
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


# Names of the four cleaning rules, in reporting order.
CLEAN_RULE_NAMES = [
    "passenger_count_positive",
    "trip_distance_positive",
    "payment_type_not_voided",
    "total_amount_positive",
]


def clean_rules() -> list[tuple[str, Column]]:
    """The four cleaning rules, by name, as "row passes" predicates."""
    return [
        ("passenger_count_positive", _positive("passenger_count")),
        ("trip_distance_positive", _positive("trip_distance")),
        ("payment_type_not_voided", F.col("payment_type") != 6),
        ("total_amount_positive", _positive("total_amount")),
    ]


def rule_passes(rule: Column) -> Column:
    """True only when the rule is true; NULL counts as failing."""
    return F.coalesce(rule, F.lit(False))


def passes_cleaning() -> Column:
    """All four cleaning rules hold (NULL or NaN in any of them fails).

    Meant for ``where`` and ``count_if``, which treat NULL as false; kept
    as a plain conjunction of comparisons so the comparisons reach the
    Parquet scan as pushed filters. Negate ``rule_passes`` of it instead.
    """
    cond = None
    for _, rule in clean_rules():
        cond = rule if cond is None else (cond & rule)
    return cond


ML_SINCE = "2024-11-01 00:00:00"
ML_PAYMENT_TYPES = (1, 2)


def ml_window(as_of: dt.date | str, since: str = ML_SINCE) -> Column:
    """Pickups from ``since`` up to the end of ``as_of``'s year, card or cash.

    Written as a timestamp range rather than ``year(ts)`` so that both
    bounds reach the Parquet scan as pushed filters.
    """
    year = as_of.year if isinstance(as_of, dt.date) else int(str(as_of)[:4])
    lower_year_start = dt.datetime(2024, 1, 1)
    since_ts = dt.datetime.fromisoformat(since)
    start = max(since_ts, lower_year_start)
    end = dt.datetime(year + 1, 1, 1)
    ts = F.col("tpep_pickup_datetime")
    return (
        (ts >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (ts < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
        & F.col("payment_type").isin(*ML_PAYMENT_TYPES)
    )
