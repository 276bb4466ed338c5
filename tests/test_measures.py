"""Exact rounding of sums, averages and shares against Python decimals."""

import time
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions import measures as M

CENT = Decimal("0.01")


def _avg(values):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    q = sum(vals) / len(vals)
    return float((sum(vals) / len(vals)).quantize(CENT, rounding=ROUND_HALF_UP)) if q >= 0 else -float(
        (-(sum(vals)) / len(vals)).quantize(CENT, rounding=ROUND_HALF_UP)
    )


money = st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: c / 100))


@settings(max_examples=25, deadline=None)
@given(st.lists(money, min_size=1, max_size=30))
def test_rounded_average_and_sum(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = M.aggregate(df, [], [M.money_avg("a", "x"), M.money_sum("s", "x"), M.count("n")]).first()
    assert out.a == _avg(values)
    present = [Decimal(str(v)) for v in values if v is not None]
    expected_sum = float(sum(present).quantize(CENT, rounding=ROUND_HALF_UP)) if present else None
    assert out.s == expected_sum
    assert out.n == len(values)


def test_average_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(0.01,), (0.02,)], "x double")
    assert M.aggregate(df, [], [M.money_avg("a", "x")]).first().a == 0.02
    neg = spark.createDataFrame([(-0.01,), (-0.02,)], "x double")
    assert M.aggregate(neg, [], [M.money_avg("a", "x")]).first().a == -0.02


def test_nan_and_null_are_skipped(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (3.0,)], "x double")
    out = M.aggregate(df, [], [M.money_avg("a", "x"), M.count("n")]).first()
    assert (out.a, out.n) == (3.0, 3)


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 10**6))
def test_half_even_share(spark, part, extra):
    whole = part + extra
    row = spark.range(1).select(F.lit(part).alias("p"), F.lit(whole).alias("w")).select(
        M.pct_half_even_expr("p", "w").alias("even"), M.pct_half_away_expr("p", "w").alias("away")
    ).first()
    if whole == 0:
        assert row.even == 0.0 and row.away is None
        return
    exact = Decimal(part) * 100 / Decimal(whole)
    assert row.even == float((Decimal(part * 100) / Decimal(whole)).quantize(CENT, rounding=ROUND_HALF_EVEN))
    assert row.away == float(exact.quantize(CENT, rounding=ROUND_HALF_UP))


def test_half_even_exact_tie(spark):
    row = spark.range(1).select(F.lit(1).alias("p"), F.lit(800).alias("w")).select(
        M.pct_half_even_expr("p", "w").alias("even")
    ).first()
    assert row.even == 0.12


micro_money = st.one_of(st.none(), st.integers(-10**12, 10**12).map(lambda c: c / 10**6))


@settings(max_examples=25, deadline=None)
@given(st.lists(micro_money, min_size=1, max_size=30))
def test_six_decimal_values_mixed_signs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = M.aggregate(df, [], [M.money_avg("a", "x"), M.money_sum("s", "x")]).first()
    present = [Decimal(str(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for v in values if v is not None]
    if not present:
        assert out.a is None and out.s is None
        return
    total = sum(present)
    mean = total / len(present)
    sign = -1 if mean < 0 else 1
    assert out.a == sign * float(abs(mean).quantize(CENT, rounding=ROUND_HALF_UP))
    sign = -1 if total < 0 else 1
    assert out.s == sign * float(abs(total).quantize(CENT, rounding=ROUND_HALF_UP))


def test_states_merge_to_the_same_result(spark):
    rows = [(i % 3, (i * 7919 % 10007) / 100 - 40) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, x double")
    ms = [M.money_avg("a", "x"), M.money_sum("s", "x"), M.count("n")]
    direct = M.aggregate(df, ["k"], ms).orderBy("k").collect()
    halves = [df.where(F.col("x") < 0), df.where(~(F.col("x") < 0))]
    states = halves[0].groupBy("k").agg(*M.partial_aggs(ms)).unionByName(halves[1].groupBy("k").agg(*M.partial_aggs(ms)))
    merged = states.groupBy("k").agg(*M.merge_aggs(ms)).select("k", *M.finish(ms)).orderBy("k").collect()
    assert merged == direct


def test_huge_sums_take_the_decimal_path(spark):
    # Whole-unit sums above the bigint-safe bound round in decimals.
    big = 3_000_000_000_000.25
    df = spark.createDataFrame([(big,), (big,), (0.01,)], "x double")
    out = M.aggregate(df, [], [M.money_sum("s", "x"), M.money_avg("a", "x")]).first()
    total = Decimal("6000000000000.51")
    assert out.s == float(total)
    assert out.a == float((total / 3).quantize(CENT, rounding=ROUND_HALF_UP))


def test_rounding_to_six_decimals_at_ties_and_limits(spark):
    values = [1.0000005, -1.0000005, 2.5e-7, 5e-7, -4.9999999e-7, 0.1 + 0.2, 35184372.088831, 35184372.0888325, -99999999999.5, 1e-300]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    found = df.select("i", M.whole_units("x").alias("hi"), M.micro_remainder("x").alias("lo"), M.has_money("x").alias("n")).orderBy("i").collect()
    for row, v in zip(found, values):
        micros = int(Decimal(str(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP).scaleb(6))
        assert (row.hi * 10**6 + row.lo, row.n) == (micros, True)
        assert row.hi * row.lo >= 0


def test_ordinary_amounts_are_summed_without_decimals(spark):
    amounts = spark.range(0, 2_000_000, 1, 2).select((F.col("id") / 100).alias("x"))

    def seconds(column):
        runs = []
        for _ in range(3):
            begun = time.perf_counter()
            amounts.agg(F.sum(column)).collect()
            runs.append(time.perf_counter() - begun)
        return min(runs)

    by_decimal = F.col("x").try_cast(M.FAST_MONEY).cast("long")
    assert seconds(M.whole_units("x")) < seconds(by_decimal) / 2
