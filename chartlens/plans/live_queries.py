"""Live feed queries over one data folder: each takes ``(spark, data_dir)``.

The landed responses (``raw_feed``) are parsed once per query; the
deviation queries also build the genre KPI table from the chart tables of the
same folder as their history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.config import MARKETS
from chartlens.operators import live
from chartlens.operators.dimensions import ordered_rules
from chartlens.plans.model import ChartModel
from chartlens.plans.storage import OutputStore, stored_stage
from chartlens.session import work_dir
from chartlens.sources.tables import ChartInputs


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.parsed_fetches(ChartInputs(spark, data_dir).raw_feed)


def _rules(spark: SparkSession, data_dir: str):
    return ordered_rules(ChartInputs(spark, data_dir).keyword_rules)


def live_feed_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One row per listed track of every distinct landed fetch.

    The rows are stored as table ``live_tracks`` under ``store_root`` (a new folder
    by default), next to ``quarantine``, which names each fetch without rows.  A
    rerun replaces both.
    """
    store = OutputStore(spark, store_root or work_dir(spark, "live-feed"))
    rows = live.track_rows(_parsed(spark, data_dir), keep_failed=True).withColumn("failed", F.col("status") != "ok")
    # Every body is parsed once: both tables are parts of what this writes.
    quarantine = {"fetch_id": "fetch_id", "source": "source", "market": "market", "fetched_at": "fetched_at", "status": "reason"}
    store.publish_parts(rows, "failed", {
        "live_tracks": ("false", {name: name for name in live.INGEST_COLUMNS}), "quarantine": ("true", quarantine),
    })
    return store.read("live_tracks")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that yield no rows, with the reason."""
    return live.feed_quarantine(ChartInputs(spark, data_dir).raw_feed)


def feed_slot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """First successful fetch per source, market and 15-minute slot."""
    return live.slot_snapshots(_parsed(spark, data_dir))


def catalog_feed_tracks(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """First tracks of each catalog snapshot."""
    return live.catalog_feed_tracks(_parsed(spark, data_dir), limit)


def plays_feed_tracks(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """First tracks of each plays snapshot."""
    return live.plays_feed_tracks(_parsed(spark, data_dir), limit)


def live_feed_union(spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None) -> DataFrame:
    """Both feeds' snapshot tracks stacked per slot with their weights."""
    return live.live_feed_union(_parsed(spark, data_dir), markets)


def live_feed_with_fallback(spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None) -> DataFrame:
    """Both feeds per slot, with each market's last catalog tracks where the catalog failed."""
    chosen = ChartInputs(spark, data_dir).raw_feed.where(F.col("market").isin(list(markets or MARKETS)))
    # Parsed once; the result reads the tracks three times.
    tracks = stored_stage(live.snapshot_tracks(live.parsed_fetches(chosen)), "snapshot-tracks")
    slots = chosen.select(live.slot_start("fetched_at").alias("slot_start")).distinct()
    return live.filled_live_feed(tracks, slots, markets)


def feed_track_keyword_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword genre of every ingested live track."""
    tracks = live.live_feed_ingest(ChartInputs(spark, data_dir).raw_feed)
    return live.feed_track_keyword_genres(tracks, _rules(spark, data_dir))


def live_top_tracks(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, k: int = 20
) -> DataFrame:
    """Per slot, the top catalog tracks of the chosen markets by popularity."""
    return live.live_top_tracks(_parsed(spark, data_dir), markets, k)


def live_genre_weighted_share(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Per slot, each keyword genre's share of the summed feed weights."""
    return live.live_genre_weighted_share(_parsed(spark, data_dir), _rules(spark, data_dir), markets)


def live_genre_deviation(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, band: float = 2.0
) -> DataFrame:
    """Per slot, live genre shares against historical chart shares."""
    kpis = ChartModel(spark, data_dir).kpis
    return live.live_genre_deviation(_parsed(spark, data_dir), kpis, _rules(spark, data_dir), markets, band)


def live_deviation_summary(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, band: float = 2.0
) -> DataFrame:
    """Per slot, mean absolute deviation and strongest movers."""
    return live.deviation_summary(live_genre_deviation(spark, data_dir, markets, band))


def live_genre_deviation_by_market(spark: SparkSession, data_dir: str, band: float = 2.0) -> DataFrame:
    """Each market's live genre mix against its own history."""
    kpis = ChartModel(spark, data_dir).kpis
    return live.live_genre_deviation_by_market(
        _parsed(spark, data_dir), kpis, _rules(spark, data_dir), MARKETS, band
    )
