"""Exact money measures and shares.

Report sums, averages and shares are computed on values taken to six
decimals and rounded once, at the end, to two places. Each double is cast to
a six-decimal value (``decimal(18,6)``, or ``decimal(28,6)`` from 10^11 up)
and summed as whole units and millionths in two bigint sums, so the partial and final aggregates Spark splits across tasks add
exactly and results do not depend on partitioning, task order or retries.
An average is rounded in integer arithmetic from the exact sum and the
count, so no intermediate quotient is ever rounded first.

``aggregate`` turns a list of measure specs into one ``groupBy().agg()``
(one partial aggregate per task, one shuffle of small partial states) and a
finishing projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"
# Values below this size fit ``decimal(18,6)``, whose arithmetic runs on longs.
FAST_MONEY = "decimal(18,6)"
FAST_LIMIT = 100_000_000_000
# Below this many millionths a double is off by less than a hundredth of one.
PLAIN_MICROS = float(2**45)


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _by_size(col: str | Column, of_micros, fn) -> Column:
    """``fn`` of the six-decimal value, on the long-backed decimal when the
    value is small enough (NaN compares false and takes the wide branch).

    Making a decimal of a double is dear. Where the value in millionths is
    clearly next to a whole number, that number is the six-decimal value, and
    ``of_micros`` gives the same result from it in plain double arithmetic.
    """
    c = _col(col)
    scaled = c.cast("double") * F.lit(1e6)
    micros = F.rint(scaled)
    plain = (F.abs(scaled) < PLAIN_MICROS) & (F.abs(scaled - micros) < 0.25)
    return (
        F.when(plain, of_micros(micros))
        .when(F.abs(c) < FAST_LIMIT, fn(c.try_cast(FAST_MONEY)))
        .otherwise(fn(c.try_cast(MONEY)))
    )


def whole_units(col: str | Column) -> Column:
    """Whole units of the six-decimal value, truncated toward zero, as bigint."""
    return _by_size(col, lambda m: (m / F.lit(1e6)).cast("long"), lambda d: d.cast("long"))


def micro_remainder(col: str | Column) -> Column:
    """The six-decimal value's part below one unit, in millionths, as bigint."""
    return _by_size(col, lambda m: (m % F.lit(1e6)).cast("long"), lambda d: ((d - d.cast("long")) * F.lit(1000000)).cast("long"))


def has_money(col: str | Column) -> Column:
    """True when the value can be taken to six decimals (finite, not NULL)."""
    return _by_size(col, lambda m: F.lit(True), lambda d: d.isNotNull())


# Below this many whole units a sum in millionths, doubled, still fits a
# bigint, so the rounding can run in long arithmetic; above it, in decimals.
LONG_SAFE_UNITS = 4_000_000_000_000


def _micros(hi: str, lo: str, wide: bool) -> str:
    """Exact total in millionths from summed whole units and remainders."""
    if wide:
        return f"(CAST(`{hi}` AS DECIMAL(38,0)) * 1000000 + `{lo}`)"
    return f"(`{hi}` * 1000000 + `{lo}`)"


def _signed(m: str, q: str) -> str:
    return f"CAST(CASE WHEN {m} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / 100"


def rounded_sum_expr(hi: str, lo: str) -> Column:
    """The exact sum rounded half away from zero to 2 places, as double."""
    def cents(wide: bool) -> str:
        m = _micros(hi, lo, wide)
        return _signed(m, f"((abs({m}) + 5000) div 10000)")

    return F.expr(
        f"CASE WHEN `{hi}` IS NULL THEN NULL WHEN abs(`{hi}`) < {LONG_SAFE_UNITS} THEN {cents(False)} "
        f"ELSE {cents(True)} END"
    )


def rounded_avg_expr(hi: str, lo: str, n: str) -> Column:
    """The exact mean rounded half away from zero to 2 places, as double.

    With the sum ``m`` in millionths and ``n`` values, ``(2|m| + 10000n) div
    20000n`` equals ``floor(|m| / n / 10000 + 1/2)``: the mean in cents,
    rounded half up, computed without any inexact division. NULL when
    ``n`` is 0.
    """
    def cents(wide: bool) -> str:
        m = _micros(hi, lo, wide)
        return _signed(m, f"((2 * abs({m}) + 10000 * `{n}`) div (20000 * `{n}`))")

    return F.expr(
        f"CASE WHEN `{n}` IS NULL OR `{n}` = 0 THEN NULL WHEN abs(`{hi}`) < {LONG_SAFE_UNITS} THEN {cents(False)} "
        f"ELSE {cents(True)} END"
    )


def rounded_ratio_pct_expr(num: str, den: str) -> Column:
    """100 times the ratio of two exact sums, rounded half away from zero to 2 places.

    ``num`` and ``den`` name measures whose states are at hand. NULL when the
    divisor is 0 or NULL.
    """
    n, d = (_micros(f"{m}__hi", f"{m}__lo", True) for m in (num, den))
    q = f"((20000 * abs({n}) + abs({d})) div (2 * abs({d})))"
    return F.expr(f"CASE WHEN {d} <> 0 THEN CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / 100 END")


def pct_half_even_expr(num: str, den: str) -> Column:
    """``num * 100 / den`` rounded half to even to 2 places; 0.0 when ``den`` is 0.

    ``num`` and ``den`` are non-negative row counts.
    """
    n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
    q = f"(({n} * 10000) div {d})"
    r = f"({n} * 10000 - {q} * {d})"
    up = f"CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return F.expr(
        f"CASE WHEN {d} = 0 OR {d} IS NULL THEN 0.0D "
        f"ELSE CAST({q} + {up} AS DOUBLE) / 100 END"
    )


def pct_half_away_expr(num: str, den: str) -> Column:
    """``num * 100 / den`` rounded half away from zero to 2 places (non-negative counts)."""
    n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
    return F.expr(f"CASE WHEN {d} > 0 THEN CAST(({n} * 20000 + {d}) div (2 * {d}) AS DOUBLE) / 100 END")


@dataclass(frozen=True)
class Measure:
    """One output measure: ``kind`` is ``count``, ``sum`` or ``avg``."""

    name: str
    kind: str
    column: str | None = None


def count(name: str = "total_trips") -> Measure:
    return Measure(name, "count")


def money_sum(name: str, column: str) -> Measure:
    return Measure(name, "sum", column)


def money_avg(name: str, column: str) -> Measure:
    return Measure(name, "avg", column)


def state_columns(measures: Sequence[Measure]) -> list[str]:
    """Names of the exact aggregate states behind ``measures``."""
    out: list[str] = []
    for m in measures:
        if m.kind == "count":
            out.append(m.name)
        elif m.kind == "sum":
            out += [f"{m.name}__hi", f"{m.name}__lo"]
        elif m.kind == "avg":
            out += [f"{m.name}__hi", f"{m.name}__lo", f"{m.name}__n"]
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    return out


def partial_aggs(measures: Sequence[Measure]) -> list[Column]:
    """Exact, mergeable aggregate states for ``measures``.

    A sum is kept as two bigint sums, of whole units and of millionths
    below one unit: exact, cheap to update in the aggregation hash map, and
    safe from overflow up to 9.2e18 units or 9.2e12 rows per group. An
    average adds its non-NULL count. States of the same group add up, so
    they can be merged later (incremental and streaming refreshes).
    """
    out: list[Column] = []
    for m in measures:
        if m.kind == "count":
            out.append(F.count(F.lit(1)).alias(m.name))
            continue
        out.append(F.sum(whole_units(m.column)).alias(f"{m.name}__hi"))
        out.append(F.sum(micro_remainder(m.column)).alias(f"{m.name}__lo"))
        if m.kind == "avg":
            out.append(F.count_if(has_money(m.column)).alias(f"{m.name}__n"))
    return out


def merge_aggs(measures: Sequence[Measure]) -> list[Column]:
    """Aggregations that add up states of ``partial_aggs`` group by group."""
    return [F.sum(c).alias(c) for c in state_columns(measures)]


def finish(measures: Sequence[Measure]) -> list[Column]:
    """Rounded output columns from the states of ``partial_aggs``."""
    out: list[Column] = []
    for m in measures:
        if m.kind == "count":
            out.append(F.col(m.name).cast("long").alias(m.name))
        elif m.kind == "sum":
            out.append(rounded_sum_expr(f"{m.name}__hi", f"{m.name}__lo").alias(m.name))
        else:
            out.append(rounded_avg_expr(f"{m.name}__hi", f"{m.name}__lo", f"{m.name}__n").alias(m.name))
    return out


def aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures``; keys first, then measures."""
    grouped = df.groupBy(*keys).agg(*partial_aggs(measures))
    names = grouped.columns[: len(keys)]
    return grouped.select(*[F.col(f"`{n}`") for n in names], *finish(measures))
