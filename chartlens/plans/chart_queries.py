"""Chart queries over one data folder: each function takes ``(spark, data_dir)``
plus optional parameters and returns a DataFrame.

They read the raw inputs of ``data_dir`` through :class:`ChartModel`, so every
query runs the whole cleaning and enrichment chain over the whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.config import JobConfig
from chartlens.operators import cleaning, insights, kpis, quality
from chartlens.operators.dimensions import first_track_rows
from chartlens.operators.stats import approx_medians
from chartlens.plans.model import ChartModel
from chartlens.plans.storage import OutputStore
from chartlens.session import work_dir
from chartlens.sources.csv_files import BROKEN, read_charts_csv
from chartlens.sources.tables import CHARTS_SCHEMA


def _model(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> ChartModel:
    return ChartModel(spark, data_dir, config or JobConfig())


def clean_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned chart entries of the three markets, one per (track, day, market)."""
    return _model(spark, data_dir).clean


def build_audio_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of clipped audio features and metadata per track."""
    return _model(spark, data_dir).audio_dimension


def build_genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw genre and harmonized genre category per track."""
    return _model(spark, data_dir).genre_dimension


def enrich_chart_facts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Cleaned entries with track features, genre category and success score.

    Stored as table ``enriched``, partitioned by year and market, under
    ``store_root`` (a new folder by default); a rerun replaces it.
    """
    facts = _model(spark, data_dir).enriched
    store = OutputStore(spark, store_root or work_dir(spark, "enriched"))
    store.publish({"enriched": (facts, ["year", "market"])})
    return store.read("enriched", facts.schema).select(*facts.columns)


def genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre KPI table per (market, year, genre)."""
    return _model(spark, data_dir).kpis


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams per (year, market) and the market's share of the year."""
    return _model(spark, data_dir).market_trends


def genre_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon diversity of entries over genres per (year, market)."""
    return kpis.genre_diversity(_model(spark, data_dir).enriched)


def chart_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of entries scoring at least 65 per (year, market)."""
    return kpis.chart_success_rate(_model(spark, data_dir).enriched)


def genre_growth_index(spark: SparkSession, data_dir: str, base_year: int = 2017) -> DataFrame:
    """Genre streams relative to the base year, per market and year."""
    return kpis.genre_growth_index(_model(spark, data_dir).enriched, base_year)


def high_potential_tracks(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Per (track, market) over the two latest years, tracks with >= 1000 streams.

    Stored as table ``high_potential`` under ``store_root`` (a new folder by
    default); a rerun replaces it.
    """
    m = _model(spark, data_dir)
    tracks = kpis.high_potential_tracks(m.enriched, m.config.min_high_potential_streams, m.config.latest_years)
    store = OutputStore(spark, store_root or work_dir(spark, "high-potential"))
    store.publish({"high_potential": (tracks, [])})
    return store.read("high_potential", tracks.schema).orderBy(F.desc("success_score"))


def validate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five export checks on the genre KPI table."""
    m = _model(spark, data_dir)
    return quality.validate_kpis(m.kpis, m.config.base_year)


def chart_rows_in_scope(m: ChartModel) -> DataFrame:
    """Raw chart rows of the chosen markets and years, numbers still text."""
    c = m.config
    rows = cleaning.select_markets(m.inputs.charts, c.region_to_market)
    return cleaning.filter_years(cleaning.parse_dates(rows), c.first_year, c.last_year)


def corrupt_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and unreadable numeric values per cleaned column."""
    m = _model(spark, data_dir)
    charts = quality.corrupt_counts(chart_rows_in_scope(m), ["rank", "streams"], "charts")
    meta_cols = [
        "danceability", "energy", "acoustics", "valence", "tempo",
        "speechiness", "instrumentalness", "liveliness", "Popularity",
    ]
    meta = quality.corrupt_counts(first_track_rows(m.inputs.track_meta), meta_cols, "track_meta")
    return charts.unionByName(meta)


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and audio coverage of chart entries by the track metadata."""
    m = _model(spark, data_dir)
    return quality.coverage_stats(m.dimension, m.clean, m.enriched)


def success_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum success score of all entries."""
    return quality.success_score_profile(_model(spark, data_dir).enriched)


def market_potential_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of the market potential score."""
    return quality.column_profile(_model(spark, data_dir).kpis, "market_potential_score")


def streams_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, market): the exact fill median, missing count, fill flag."""
    return cleaning.imputation_medians(_model(spark, data_dir).kept)


def streams_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate per-(year, market) median streams with exact counts."""
    t = approx_medians(_model(spark, data_dir).kept, ["year", "market"], "streams", accuracy)
    return t.select("year", "market", "n", F.col("median").alias("median_streams"), "missing")


def score_median_approx(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Approximate median score per market and over the selection."""
    return insights.score_median_approx(_model(spark, data_dir).enriched, markets)


def trend_series_fallback(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, year="ALL"
) -> DataFrame:
    """Mean genre share per (market, year) from the KPI table."""
    return insights.trend_series_fallback(_model(spark, data_dir).kpis, markets, year)


def trend_series(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, year="ALL"
) -> DataFrame:
    """Market trend rows of a selection, ordered by market and year."""
    return insights.trend_series(_model(spark, data_dir).market_trends, markets, year)


def headline_kpis(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, scope: str = "FILTERED"
) -> DataFrame:
    """Headline figures of a market selection."""
    m = _model(spark, data_dir)
    return insights.headline_kpis(m.kpis, m.enriched, markets, scope, m.config.success_cutoff)


def headline_kpis_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of all seven market selections."""
    m = _model(spark, data_dir)
    return insights.headline_kpis_all_scopes(m.kpis, m.enriched, cutoff=m.config.success_cutoff)


def top_genre_shares(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, year="ALL", k: int = 5
) -> DataFrame:
    """Per (genre, market) mean share, growth and diversity of the top genres."""
    return insights.top_genre_shares(_model(spark, data_dir).kpis, markets, year, k)


def feature_correlation(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Pearson correlation of eight audio features over entries."""
    return insights.feature_correlation(_model(spark, data_dir).enriched, markets)


def danceability_energy_regression(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Per market, least squares of energy on danceability."""
    return insights.danceability_energy_regression(_model(spark, data_dir).enriched, markets)


def regression_trend_line(spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None) -> DataFrame:
    """The points of each market's fitted line, for drawing it."""
    line = insights.regression_trend_line(danceability_energy_regression(spark, data_dir, markets))
    return line.select("market", (F.col("i") + 1).cast("int").alias("point"), F.col("x").alias("danceability"), F.col("y").alias("energy"))


def genre_share_by_market_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams of every genre with their percent of the year and market."""
    return kpis.genre_shares(_model(spark, data_dir).enriched)


def score_histogram(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """Score histogram per market with the exact median of the selection."""
    return insights.score_histogram(_model(spark, data_dir).enriched, markets)


def track_sample(
    spark: SparkSession,
    data_dir: str,
    n: int = 1000,
    seed: int = 42,
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """A repeatable sample of scored entries."""
    return insights.track_sample(_model(spark, data_dir).enriched, n, seed, markets)


def sample_top_three(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42, markets: Sequence[str] | None = None
) -> DataFrame:
    """The three best entries of the repeatable sample, as text lines."""
    return insights.sample_top_three(track_sample(spark, data_dir, n, seed, markets))


def top_high_potential_tracks(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, k: int = 20
) -> DataFrame:
    """The 20 best high-potential tracks with labels and links."""
    return insights.top_high_potential_tracks(high_potential_tracks(spark, data_dir), markets, k)


def other_share_alert(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None, year="ALL"
) -> DataFrame:
    """Whether the mean Other share of a selection reaches 40 percent."""
    return insights.other_share_alert(_model(spark, data_dir).kpis, markets, year)


def _run_etl(spark: SparkSession, data_dir: str, out_root: str | None = None):
    from chartlens.plans.etl import run_chart_etl
    from chartlens.session import work_dir

    return run_chart_etl(spark, data_dir, out_root or work_dir(spark, "chart-etl"))


def chart_kpi_etl(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the whole ETL with its writes; return the published genre KPI table."""
    return _run_etl(spark, data_dir, out_root).table("genre_kpis")


def etl_step_journal(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the whole ETL; return the step journal it published last."""
    return _run_etl(spark, data_dir, out_root).table("journal")


def export_enriched_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the enriched entries as header CSV and return them as read back."""
    from chartlens.plans.etl import CSV_READ_OPTIONS, EXPORT_COLUMNS, write_enriched_csv
    from chartlens.plans.storage import OutputStore, new_version_name
    from chartlens.session import work_dir

    enriched = _model(spark, data_dir).enriched.select(*EXPORT_COLUMNS)
    store = OutputStore(spark, out_root or work_dir(spark, "enriched-export"))
    version = new_version_name()
    path = store.version_path(version, "enriched_csv")
    write_enriched_csv(enriched, path)
    store.commit(version, {"enriched_csv": {"path": path, "format": "csv", "read_options": CSV_READ_OPTIONS}})
    return store.read("enriched_csv", schema=enriched.schema)


def load_charts_csv(spark: SparkSession, csv_dir: str, store_root: str | None = None) -> DataFrame:
    """Load chart deliveries from CSV files and return all their records.

    Stored under ``store_root`` (a new folder by default) as tables ``charts`` and
    ``broken_records``; the files are read once.
    """
    rows = read_charts_csv(spark, csv_dir).withColumn("broken", F.col(BROKEN).isNotNull())
    store = OutputStore(spark, store_root or work_dir(spark, "csv-load"))
    fields = {name: name for name in CHARTS_SCHEMA.names}
    store.publish_parts(rows, "broken", {"charts": ("false", fields), "broken_records": ("true", {BROKEN: BROKEN})})
    return store.read("charts").unionByName(store.read("broken_records"), allowMissingColumns=True)
