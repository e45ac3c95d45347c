"""Streaming snapshot choice and live-versus-history deviation of the feeds.

Spark keeps, for every (source, market, 15-minute slot), the earliest successful fetch
as state of the stream, until the slot is older than the latest fetch by the accepted
delay.  Each micro-batch hands on the slots it changed and nothing else.  They are added
to the stored tables as files of their own batch, so stored files are never rewritten:
the earliest of a slot's picks is in force, and for its deviation the rows written last.
A replayed batch replaces its own files and leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlens.operators import live
from chartlens.sources.tables import RAW_FEED_SCHEMA, path_exists
from chartlens.streaming.charts import stream_id

#: Fetches that land this much later than newer ones still count.
DELAY = "1 day"
SNAPSHOT_KEYS = ["source", "market", "slot_start"]
DEVIATION_COLUMNS = ["slot_start", "genre", "historical_share", "current_share", "deviation", "status"]

_BATCH = "day date, stream string, batch bigint"
_SNAPSHOTS = f"source string, market string, slot_start timestamp, pick struct<fetched_at: timestamp, fetch_id: bigint, payload: string>, {_BATCH}"
_DEVIATION = (
    "slot_start timestamp, genre string, historical_share double, current_share double, deviation double, status string, "
    f"written_at timestamp, {_BATCH}"
)


def slot_picks(fetches: DataFrame, delay: str = DELAY) -> DataFrame:
    """The earliest successful fetch of each source, market and slot (``pick``), of a
    table or of a stream.  A fetch that lands twice changes nothing."""
    ok = live.with_bodies(fetches).where(F.col("status") == "ok").withWatermark("fetched_at", delay)
    slot = F.window("fetched_at", f"{live.SLOT_SECONDS} seconds").alias("slot")
    picks = ok.groupBy("source", "market", slot).agg(F.min(F.struct("fetched_at", "fetch_id", "payload")).alias("pick"))
    return picks.select("source", "market", F.col("slot.start").alias("slot_start"), "pick")


def _stored(spark: SparkSession, out_root: str, table: str, schema: str) -> DataFrame:
    path = f"{out_root.rstrip('/')}/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _add(df: DataFrame, out_root: str, table: str, stream: str, batch_id: int) -> None:
    """Add rows as the files of one batch, in place of those it may have written before.
    Rows of a day come together first, else every task would write a file for every day."""
    marks = {"day": F.to_date("slot_start"), "stream": F.lit(stream), "batch": F.lit(batch_id).cast("bigint")}
    (
        df.withColumns(marks).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "stream", "batch").parquet(f"{out_root.rstrip('/')}/{table}")
    )


def read_snapshots(spark: SparkSession, out_root: str) -> DataFrame:
    """The snapshot choice: one row per (source, market, slot_start)."""
    picks = _stored(spark, out_root, "snapshots", _SNAPSHOTS).select(*SNAPSHOT_KEYS, F.struct("pick.fetched_at", "pick.fetch_id").alias("pick"))
    return picks.groupBy(*SNAPSHOT_KEYS).agg(F.min("pick").alias("pick")).select(*SNAPSHOT_KEYS, "pick.fetch_id", "pick.fetched_at")


def read_deviation(spark: SparkSession, out_root: str) -> DataFrame:
    """The deviation of each slot, as written last."""
    rows = _stored(spark, out_root, "deviation", _DEVIATION)
    newest = F.max("written_at").over(Window.partitionBy("slot_start"))
    return rows.withColumn("newest", newest).where(F.col("written_at") == F.col("newest")).select(*DEVIATION_COLUMNS)


def merge_feed_batch(
    picks: DataFrame,
    batch_id: int,
    out_root: str,
    history: DataFrame | None = None,
    rules: Column | None = None,
    markets: Sequence[str] | None = None,
    band: float = 2.0,
    stream: str = "batch",
) -> None:
    """Add the slots that a batch changed and, with ``history``, their new deviation.

    Only the days and slots of the batch are read."""
    spark = picks.sparkSession
    _add(picks, out_root, "snapshots", stream, batch_id)
    if history is None:
        return
    stored = _stored(spark, out_root, "snapshots", _SNAPSHOTS)
    own = stored.where((F.col("stream") == stream) & (F.col("batch") == batch_id)).select("day", "slot_start").distinct()
    days = [r["day"] for r in own.select("day").distinct().collect()]  # those since the last batch, and late ones
    slots = stored.where(F.col("day").isin(days)).join(own.select("slot_start"), "slot_start", "left_semi")
    chosen = slots.groupBy(*SNAPSHOT_KEYS).agg(F.min("pick").alias("pick")).select("source", "market", "pick.*")
    found = live.live_genre_deviation(live.parsed_fetches(chosen), history, rules, markets, band)
    _add(found.select(*DEVIATION_COLUMNS, F.current_timestamp().alias("written_at")), out_root, "deviation", stream, batch_id)


def start_feed_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint: str,
    history: DataFrame | None = None,
    rules: Column | None = None,
    markets: Sequence[str] | None = None,
    files_per_trigger: int = 1,
    available_now: bool = True,
    delay: str = DELAY,
) -> StreamingQuery:
    """Stream landed responses from ``source_dir``; keep snapshots (and, with
    ``history``, the per-slot deviation) current under ``out_root``."""
    fetches = (
        spark.readStream.schema(RAW_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def merge(picks: DataFrame, batch_id: int) -> None:
        merge_feed_batch(picks, batch_id, out_root, history, rules, markets, stream=stream_id(spark, checkpoint))

    writer = slot_picks(fetches, delay).writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
