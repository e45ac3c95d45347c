import statistics

import pytest
from pyspark.sql import functions as F

from chartlens.operators import stats


@pytest.mark.parametrize("few", [stats.FEW_VALUES, 500])
def test_medians_equal_those_of_sorted_values(spark, few):
    number = F.exp((F.xxhash64("id") % 1_000_000) / 50_000)  # nearly all distinct, over many sizes
    value = F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 5 == 0, 7.0).otherwise(number)
    df = spark.range(60_001).select(F.nullif(F.col("id") % 3, F.lit(0)).alias("k"), value.alias("v"))
    rows = df.collect()
    got = {(r.k,): r for r in stats.exact_medians(df, ["k"], "v", few).collect()} | {(): stats.exact_medians(df, [], "v", few).first()}
    assert len(got) == 4
    for key, r in got.items():
        values = [x.v for x in rows if not key or x.k == key[0]]
        known = [v for v in values if v is not None]
        assert (r.n, r.missing, r.median) == (len(known), len(values) - len(known), statistics.median(known))


def test_groups_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, 4.0), (2, 5.0), (3, float("inf"))], "k int, v double")
    assert {r.k: (r.n, r.missing, r.median) for r in stats.exact_medians(df, ["k"], "v").collect()} == {1: (0, 1, None), 2: (2, 0, 4.5), 3: (1, 0, float("inf"))}
    assert tuple(stats.exact_medians(df.limit(0), [], "v").first()) == (0, 0, None)
    assert stats.exact_medians(df.limit(0), ["k"], "v").collect() == []


def test_approximate_medians_keep_their_rank_error(spark):
    df = spark.range(40_000).select(((F.col("id") * 7919) % 40_000).cast("double").alias("v"))
    assert abs(stats.approx_medians(df, [], "v", accuracy=1000).first()["median"] - 20_000) <= 40
