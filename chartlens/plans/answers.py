"""Every analysis panel for a selection of markets and a year, from published tables.

The chart run publishes enriched entries, partitioned by year and market, and the small
KPI, trend and high-potential tables.  A selection reads these, and of the entries only
the partitions it names; it never goes back to the raw inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from chartlens.config import JobConfig
from chartlens.operators import insights
from chartlens.plans.etl import run_chart_etl
from chartlens.plans.storage import OutputStore
from chartlens.session import work_dir

#: The columns that name a row of each panel.
PANEL_KEYS: dict[str, tuple[str, ...]] = {
    "headline_kpis": (),
    "other_share_alert": (),
    "top_genre_shares": ("genre_harmonized", "market"),
    "feature_correlation": ("feature_a", "feature_b"),
    "danceability_energy_regression": ("market",),
    "score_histogram": ("market", "bin"),
    "trend_series": ("market", "year"),
    "top_high_potential_tracks": ("position",),
}


def panels(
    store: OutputStore, markets: Sequence[str] | None = None, year: int | str = insights.ALL, config: JobConfig = JobConfig()
) -> dict[str, DataFrame]:
    """The tables behind all panels.  ``year`` acts on KPIs and trends, as each panel defines."""
    kpis, facts, trends, best = (store.read(t) for t in ("genre_kpis", "enriched_facts", "market_trends", "high_potential"))
    return {
        "headline_kpis": insights.headline_kpis(kpis, facts, markets, cutoff=config.success_cutoff),
        "other_share_alert": insights.other_share_alert(kpis, markets, year),
        "top_genre_shares": insights.top_genre_shares(kpis, markets, year),
        "feature_correlation": insights.feature_correlation(facts, markets),
        "danceability_energy_regression": insights.danceability_energy_regression(facts, markets),
        "score_histogram": insights.score_histogram(facts, markets),
        "trend_series": insights.trend_series(trends, markets, year),
        "top_high_potential_tracks": insights.top_high_potential_tracks(best, markets),
    }


def as_measures(panel: str, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``panel, item, measure, value, label`` per column outside ``keys``: numbers
    and flags become ``value``, texts ``label``."""
    cells = []
    for field in table.schema:
        if field.name in keys:
            continue
        number = isinstance(field.dataType, (NumericType, BooleanType))
        value = F.col(field.name).cast("double") if number else F.lit(None).cast("double")
        label = F.lit(None).cast("string") if number else F.col(field.name)
        cells.append(F.struct(F.lit(field.name).alias("measure"), value.alias("value"), label.alias("label")))
    item = F.concat_ws("|", *keys) if keys else F.lit("")
    return table.select(F.lit(panel).alias("panel"), item.alias("item"), F.explode(F.array(*cells)).alias("cell")).select("panel", "item", "cell.*")


def insights_refresh(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[str] | None = None,
    year: int | str = insights.ALL,
    store_root: str | None = None,
) -> DataFrame:
    """All panels of a selection in one long table.

    ``store_root`` names the published tables.  Only if it holds none yet (a new folder
    by default) the chart run publishes them first.
    """
    store = OutputStore(spark, store_root or work_dir(spark, "insights"))
    if store.latest() is None:
        run_chart_etl(spark, data_dir, store.root, export_csv=False)
    found = panels(store, markets, year)
    return reduce(DataFrame.unionByName, [as_measures(name, table, PANEL_KEYS[name]) for name, table in found.items()])
