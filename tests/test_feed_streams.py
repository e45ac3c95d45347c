"""The feed streams equal the batch queries, also with late and repeated fetches and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chartlens.operators.dimensions import ordered_rules
from chartlens.plans import live_queries
from chartlens.plans.model import ChartModel
from chartlens.sources.tables import ChartInputs
from chartlens.streaming import feeds


def rows(df, digits=9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_streams_equal_the_batch_queries(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    inputs = ChartInputs(spark, odd)
    feed = inputs.raw_feed.where("fetched_at < '2026-11-08'")
    history = ChartModel(spark, odd).kpis
    landing, out, check = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/check"

    def deliver(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        feeds.start_feed_stream(spark, landing, out, check, history, ordered_rules(inputs.keyword_rules)).awaitTermination()

    # Some fetches of the first half's last hours land after all others, and some land twice.
    cut = feed.approxQuantile("fetch_id", [0.5], 0.01)[0]
    half = feed.where(F.col("fetch_id") < cut)
    late = (F.col("fetch_id") % 5 == 3) & (F.col("fetched_at") > half.agg(F.max("fetched_at")).first()[0] - dt.timedelta(hours=20))
    deliver(half.where(~late))
    before = files(out)
    deliver(half.where(late | (F.col("fetch_id") % 50 == 1)))
    after = files(out)
    assert before.items() <= after.items() and len(after) > len(before)  # no stored file was touched
    deliver(feed.where(F.col("fetch_id") >= cut))

    landed = f"{scratch}/landed"
    os.mkdir(landed)
    for name in ("charts", "track_meta", "genre_rules", "keyword_rules"):
        os.symlink(f"{odd}/{name}.parquet", f"{landed}/{name}.parquet")
    spark.read.parquet(landing).write.parquet(f"{landed}/raw_feed.parquet")
    want = live_queries.feed_slot_snapshots(spark, landed)
    assert rows(feeds.read_snapshots(spark, out).select(*want.columns)) == rows(want)
    want = live_queries.live_genre_deviation(spark, landed)
    assert rows(feeds.read_deviation(spark, out).select(*want.columns)) == rows(want) != []


def test_a_batch_writes_one_file_for_each_day(spark, scratch):
    at = "timestamp'2026-11-01 00:00:00' + make_interval(0, 0, 0, 0, id)"
    picks = spark.range(0, 72, 1, 8).selectExpr("'catalog' source", "'UK' market", f"{at} slot_start", f"struct({at} fetched_at, id fetch_id, '' payload) pick")
    feeds.merge_feed_batch(picks.repartition(8), 0, scratch)
    files = spark.read.parquet(f"{scratch}/snapshots").inputFiles()
    assert len(files) == 3 and feeds.read_snapshots(spark, scratch).count() == 72
