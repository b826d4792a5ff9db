"""Exact rounding helpers agree with Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.functions.exact import exact_mean_2dp, ratio_2dp, rounded_quotient

cents = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=10**6)), min_size=200, max_size=200))
def test_rounded_quotient(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient(F.col("n"), F.col("d"))).collect()]
    want = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), ROUND_HALF_UP)) for n, d in pairs]
    assert [int(g) for g in got] == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=10**7)), min_size=200, max_size=200))
def test_ratio_and_mean(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "a decimal(12,2), b decimal(12,2), c long")
    got = df.select(ratio_2dp("a", "b"), exact_mean_2dp(F.col("a"), F.col("c"))).collect()
    for (a, b, c), (ratio, mean) in zip(rows, got):
        assert ratio == (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert mean == (a / c).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_null_unless_positive_denominator(spark):
    df = spark.createDataFrame([(5, 0), (5, -2), (None, 3)], "n long, d long")
    assert [r[0] for r in df.select(rounded_quotient(F.col("n"), F.col("d"))).collect()] == [None, None, None]
