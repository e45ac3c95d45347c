"""The chart ETL run: clean, build dimensions, enrich and score, aggregate,
validate, write, and journal.

Outputs go through :class:`OutputStore`: every table of a run is written to a
new version folder and published by one commit after validation passed, with
the step journal written last.  A failed check raises before anything is
written; a run stopped midway publishes nothing, so readers keep seeing the
previous run whole.

Row counts for the journal are taken while the tables of the run are stored, so they
cost no pass of their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chartlens.config import JobConfig
from chartlens.operators import kpis, quality
from chartlens.operators.enrich import ENRICHED_COLUMNS
from chartlens.plans.model import ChartModel
from chartlens.plans.storage import OutputStore, new_version_name

JOURNAL_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("action", StringType()),
        StructField("source", StringType()),
        StructField("target", StringType()),
        StructField("description", StringType()),
        StructField("rows_before", LongType()),
        StructField("rows_after", LongType()),
        StructField("rows_removed", LongType()),
        StructField("extra_info", StringType()),
    ]
)

# Options of the enriched CSV export: header, doubled quotes, text kept as is.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Reading back: an unquoted empty field is NULL and a quoted one the empty
# string.  The parser reports unquoted empties as ``nullValue``, so a control
# character that never occurs in the text stands for them.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

EXPORT_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "ord"]


class ValidationError(RuntimeError):
    """A KPI export check failed; nothing was written."""


@dataclass
class EtlResult:
    store: OutputStore
    version: str

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)


class Journal:
    """Collects one row per step with strictly increasing timestamps."""

    def __init__(self):
        self.rows: list[tuple] = []
        self._last = None

    def add(self, action, source, target, description, before=None, after=None, extra=None):
        now = dt.datetime.now(dt.timezone.utc)
        if self._last is not None and now <= self._last:
            now = self._last + dt.timedelta(microseconds=1)
        self._last = now
        removed = None if before is None or after is None else int(before) - int(after)
        self.rows.append(
            (
                len(self.rows) + 1,
                now,
                action,
                source,
                target,
                description,
                None if before is None else int(before),
                None if after is None else int(after),
                removed,
                extra,
            )
        )


def _write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_enriched_csv(df: DataFrame, path: str) -> None:
    """Header CSV of the enriched entries (without ``ord``), quotes doubled."""
    df.select(*EXPORT_COLUMNS).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def run_chart_etl(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    config: JobConfig = JobConfig(),
    export_csv: bool = True,
) -> EtlResult:
    """Run the whole ETL over ``data_dir`` and publish its outputs under ``out_root``."""
    m = ChartModel(spark, data_dir, config, count_steps=True)
    kpi_table = m.kpis
    checks = quality.validate_kpis(kpi_table, config.base_year).collect()
    failed = [r["check_name"] for r in checks if not r["passed"]]
    if failed:
        raise ValidationError(f"KPI checks failed: {', '.join(failed)}; nothing was written")

    store = OutputStore(spark, out_root)
    version = new_version_name()
    tables: dict[str, dict] = {}

    def publish(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = store.version_path(version, name)
        _write_parquet(m.watch(name, df), path, partition_by)
        tables[name] = {"path": path, "format": "parquet"}
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    publish("genre_kpis", kpi_table)
    facts = publish("enriched_facts", m.enriched, ["year", "market"])
    if export_csv:
        csv_path = store.version_path(version, "enriched_csv")
        write_enriched_csv(facts, csv_path)
        tables["enriched_csv"] = {"path": csv_path, "format": "csv", "read_options": CSV_READ_OPTIONS}
    publish("high_potential", kpis.recent_track_totals(facts, config.min_high_potential_streams, config.latest_years, m.watch))
    publish("market_trends", kpis.market_trends(facts))

    journal = _journal(m, tables)
    path = store.version_path(version, "journal")
    _write_parquet(spark.createDataFrame(journal.rows, JOURNAL_SCHEMA).coalesce(1), path)
    tables["journal"] = {"path": path, "format": "parquet"}
    store.commit(version, tables)
    return EtlResult(store, version)


def _journal(m: ChartModel, tables: dict[str, dict]) -> Journal:
    """The steps of a run, with the rows that were counted while its tables were stored."""
    c, journal, n = m.config, Journal(), m.rows_of
    journal.add("load", "charts", "charts", "load raw chart rows", None, n("raw rows"))
    journal.add("filter", "charts", "charts", "keep chosen markets", n("raw rows"), n("in markets"))
    journal.add("filter", "charts", "charts", f"keep years {c.first_year}-{c.last_year}", n("in markets"), n("in years"))
    journal.add("feature_engineering", "charts", "charts", "parse numbers, extract track ids", n("in years"), n("in years"))
    journal.add("drop_duplicates", "charts", "charts", "first row per (track_id, date, market)", n("in years"), n("first entries"))
    journal.add("imputation", "charts", "charts", "fill missing streams with the (year, market) median", n("first entries"), n("first entries"))
    journal.add("clean_nulls", "charts", "charts", "drop rows without track id or positive streams", n("first entries"), n("clean entries"))

    journal.add("load", "track_meta", "track_meta", "load track metadata", None, n("track rows"))
    extra_rows = m.inputs.extra_audio.count()
    journal.add("load", "extra_audio", "extra_audio", "load extra audio catalogue (counted only)", None, extra_rows)
    journal.add("clean_nulls", "track_meta", "tracks", "one row per track, NULL ids dropped", n("track rows"), n("tracks"))
    journal.add("clean_numeric", "tracks", "tracks", "parse and clip audio features", n("tracks"), n("tracks"))
    journal.add("harmonize", "tracks", "tracks", "map genres to categories", n("tracks"), n("tracks"))

    facts = n("enriched entries")
    journal.add("merge", "charts+tracks", "facts", "left join audio features", n("clean entries"), facts)
    journal.add("merge", "charts+tracks", "facts", "left join genre categories", facts, facts)
    journal.add("feature_engineering", "facts", "facts", "weighted success score", facts, facts)
    journal.add("aggregate", "facts", "genre_kpis", "genre KPIs per (market, year, genre)", None, n("genre_kpis"))
    journal.add("aggregate", "facts", "market_trends", "streams and share per (year, market)", None, n("market_trends"))
    journal.add("filter", "facts", "facts", f"keep the {c.latest_years} latest years", facts, n("recent entries"))
    journal.add(
        "filter", "facts", "high_potential", f"tracks with at least {c.min_high_potential_streams:g} streams",
        n("recent tracks"), n("high_potential"),
    )
    journal.add("export", "genre_kpis", tables["genre_kpis"]["path"], "write genre KPIs", None, n("genre_kpis"))
    journal.add("export", "facts", tables["enriched_facts"]["path"], "write enriched chart entries", None, n("enriched_facts"))
    journal.add("export", "high_potential", tables["high_potential"]["path"], "write high-potential tracks", None, n("high_potential"))
    journal.add("export", "market_trends", tables["market_trends"]["path"], "write market trends", None, n("market_trends"))
    return journal
