"""Deliveries and streams of chart rows give the same tables as one full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chartlens.operators import dimensions, insights, live
from chartlens.operators.stats import exact_medians
from chartlens.plans import live_queries
from chartlens.sources.tables import ChartInputs
from chartlens.streaming import charts as chart_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_a_new_checkpoint_adds_to_what_is_stored(spark, odd, scratch):
    charts = ChartInputs(spark, odd).charts
    out = f"{scratch}/out"
    parts = {"a": charts.where("date < '2017-01-01'").limit(20), "b": charts.where("ord % 9 = 0"), "c": charts.where("ord % 9 = 1")}
    for name, part in parts.items():  # each has its own checkpoint, so all batches are number 0
        part.coalesce(1).write.parquet(f"{scratch}/{name}")
        for _ in range(2):  # the second run finds nothing new
            chart_stream.start_chart_ingest(spark, f"{scratch}/{name}", out, f"{scratch}/check-{name}").awaitTermination()
    got = chart_stream.read_ingested(spark, out)
    keys = ["track_id", "date", "market"]
    from chartlens.operators import cleaning

    want = cleaning.prepare_chart_rows(parts["b"].union(parts["c"])).select(*keys).distinct()
    assert rows(got.select(*keys)) == rows(want)


def test_constant_features_have_no_correlation_or_fit(spark):
    facts = spark.range(997).repartition(13).select(
        F.lit("DE").alias("market"), *[F.lit(0.1).alias(c) for c in ("danceability", "acousticness", "valence", "tempo", "speechiness", "instrumentalness", "liveness", "popularity", "artist_followers", "success_score", "streams", "rank")],
        (F.col("id") / 997).alias("energy"), F.lit(2020).alias("year"),
    )
    assert insights.danceability_energy_regression(facts).first()["slope"] is None
    assert insights.danceability_energy_regression(facts, x="energy", y="danceability").first()["r2"] is None
    assert {r["r"] for r in insights.feature_correlation(facts).collect() if "danceability" in (r["feature_a"], r["feature_b"])} == {None}


def test_trend_line_lies_on_the_fit(spark):
    fits = spark.createDataFrame([("DE", 2.0, 1.0, 0.0, 0.98), ("UK", None, None, 0.1, 0.1)], "market string, slope double, intercept double, x_min double, x_max double")
    line = insights.regression_trend_line(fits).orderBy("i").collect()
    assert len(line) == 50 and [r["x"] for r in line] == pytest.approx([0.02 * i for i in range(50)])
    assert all(r["y"] == pytest.approx(1 + 2 * r["x"]) for r in line)


@pytest.mark.parametrize("keys", [["year", "market"], []])
def test_medians_need_no_large_join(spark, keys):
    df = spark.range(1000).select((F.col("id") % 5).alias("year"), (F.col("id") % 3).alias("market"), F.when(F.col("id") == 7, 1e15).otherwise(F.col("id")).alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_medians(df, keys, "v")
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    assert len(got) == (15 if keys else 1) and sum(r["n"] for r in got) == 1000


def test_rules_have_no_limit(spark):
    rules = spark.range(6000).select(F.col("id").cast("int").alias("priority"), F.concat(F.lit("k"), F.col("id"), F.lit("x")).alias("key"), F.concat(F.lit("c"), "id").alias("category"))
    genres = spark.createDataFrame([("a k5999x",), ("K17X",), ("k1",)], "g string")
    got = genres.withColumn("r", dimensions.ordered_rules(rules)).select(dimensions.harmonize_expression(F.col("g"), F.col("r"))).collect()
    assert [r[0] for r in got] == ["c5999", "c17", "Other"]


def test_live_union_reads_the_feed_once(spark, sf001):
    plan = live_queries.live_feed_union(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_feed_tracks_stop_at_their_limit(spark):
    body = '{"tracks": {"items": [' + ", ".join('{"name": "n%d"}' % i for i in range(14)) + "]}}"
    raw = spark.createDataFrame([(1, "catalog", "DE", dt.datetime(2026, 11, 2), body)], "fetch_id bigint, source string, market string, fetched_at timestamp, payload string")
    assert [r["pos"] for r in live.catalog_feed_tracks(live.parsed_fetches(raw)).orderBy("pos").collect()] == list(range(1, 11))
