"""Streaming ingest of chart rows into a deduplicated entries table.

Each micro-batch is cleaned (markets, dates, years, numbers, track ids),
reduced to its first row per (track_id, date, market), and merged into the
stored table: only keys not stored yet are appended, so a stored key is never
replaced.  Rows land in a partition of their stream and batch (overwritten if the
batch is replayed) and become visible through a commit marker, so a restart from
the checkpoint neither loses nor duplicates rows.  A new checkpoint folder makes
a new stream: its batches count from 0 again and add to what is stored.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chartlens.config import JobConfig
from chartlens.operators import cleaning
from chartlens.plans.storage import OutputStore, new_version_name, stored_stage
from chartlens.sources.tables import CHARTS_SCHEMA

KEYS = list(cleaning.DEDUP_KEYS)


def _rows_path(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/rows"


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The committed deduplicated entries (empty before the first commit)."""
    empty = cleaning.prepare_chart_rows(spark.createDataFrame([], CHARTS_SCHEMA))
    last = _last_batches(OutputStore(spark, out_root))
    if not last:
        return empty
    # With its schema, as batches without rows in scope leave no file to infer it from.
    schema = StructType([*empty.schema, StructField("stream_id", StringType()), StructField("batch_id", LongType())])
    committed = reduce(
        lambda a, b: a | b, [(F.col("stream_id") == s) & (F.col("batch_id") <= b) for s, b in last.items()]
    )
    return spark.read.schema(schema).parquet(_rows_path(out_root)).where(committed).select(*cleaning.CLEAN_COLUMNS)


def _last_batches(store: OutputStore) -> dict[str, int]:
    """The last committed batch of each stream."""
    latest = store.latest()
    return {} if latest is None else latest["tables"]["rows"]["last_batches"]


def merge_chart_batch(
    batch: DataFrame, batch_id: int, out_root: str, stream_id: str = "batch", config: JobConfig = JobConfig()
) -> None:
    """Append the batch's new keys to the stored entries and commit."""
    spark = batch.sparkSession
    store = OutputStore(spark, out_root)
    last = _last_batches(store)
    if last.get(stream_id, -1) >= batch_id:
        return  # already committed: a replay after the commit changes nothing
    rows = cleaning.deduplicated_chart_rows(batch, config.first_year, config.last_year, config.region_to_market)
    if last:
        # Only stored entries of the batch's days can share a key with it.
        rows = stored_stage(rows, "batch")
        days = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        stored = read_ingested(spark, out_root).where(F.col("date").between(days["first"], days["last"])).select(*[F.col(k).alias(f"_s_{k}") for k in KEYS])
        same_key = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(stored[f"_s_{k}"]) for k in KEYS])
        rows = rows.join(stored, same_key, "left_anti")
    (
        rows.withColumns({"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("long")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream_id", "batch_id")
        .parquet(_rows_path(out_root))
    )
    store.commit(
        new_version_name(),
        {"rows": {"path": _rows_path(out_root), "format": "parquet", "last_batches": last | {stream_id: batch_id}}},
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream and keeps in its checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_chart_ingest(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint: str,
    config: JobConfig = JobConfig(),
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the Parquet files landing in ``source_dir`` into ``out_root``."""
    stream = (
        spark.readStream.schema(CHARTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: merge_chart_batch(df, bid, out_root, stream_id(spark, checkpoint), config)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
