"""The chart job's derived tables, built lazily from one data folder.

``ChartModel`` names each intermediate table of the ETL once, so that every
query derives from the same plan pieces and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlens.config import JobConfig
from chartlens.operators import cleaning, dimensions, enrich, kpis
from chartlens.session import work_dir
from chartlens.sources.tables import ChartInputs


class ChartModel:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: JobConfig = JobConfig(),
        materialize: bool = True,
        count_steps: bool = False,
    ):
        """``count_steps`` counts the rows of each step while its table is stored; see
        :meth:`rows_of`."""
        self.spark = spark
        self.materialize = materialize
        self.data_dir = data_dir
        self.config = config
        self.inputs = ChartInputs(spark, data_dir)
        self._stage_root: str | None = None
        self._counts: dict[str, Observation] | None = {} if count_steps else None

    def watch(self, step: str, df: DataFrame) -> DataFrame:
        """``df``, whose rows are counted as ``step`` when they are next computed."""
        if self._counts is None:
            return df
        self._counts[step] = Observation()
        return df.observe(self._counts[step], F.count(F.lit(1)).alias("rows"))

    def rows_of(self, step: str) -> int:
        """The rows of a counted step; its table must have been stored."""
        return self._counts[step].get.get("rows", 0)

    @cached_property
    def prepared(self) -> DataFrame:
        """Chart rows after market, date, year, numeric and track id steps."""
        c = self.config
        return cleaning.prepare_chart_rows(
            self.inputs.charts, c.first_year, c.last_year, c.region_to_market, self.watch
        )

    @cached_property
    def kept(self) -> DataFrame:
        """One row per (track_id, date, market), before imputation.

        Stored once in the checkpoint folder: the median pass and the fill
        both read it, and the stored copy cuts the lineage back to the scan.
        """
        kept = cleaning.dedup_first(self.prepared, cleaning.DEDUP_KEYS)
        return self._store(self.watch("first entries", kept), "kept")

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table in the shared checkpoint folder and
        read it back: later stages get column pruning and filter pushdown on
        it, and a lost executor recomputes nothing before this point."""
        if not self.materialize:
            return df
        if self._stage_root is None:
            self._stage_root = work_dir(self.spark, "stages")
        path = f"{self._stage_root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def medians(self) -> DataFrame:
        return self._store(cleaning.exact_median_table(self.kept, cleaning.MEDIAN_KEYS, "streams"), "medians")

    @cached_property
    def clean(self) -> DataFrame:
        imputed = cleaning.impute_group_median(self.kept, medians=self.medians)
        return cleaning.drop_invalid(imputed).select(*cleaning.CLEAN_COLUMNS)

    @cached_property
    def track_rows(self) -> DataFrame:
        return dimensions.first_track_rows(self.inputs.track_meta)

    @cached_property
    def dimension(self) -> DataFrame:
        tracks = dimensions.track_dimension(self.watch("track rows", self.inputs.track_meta), self.inputs.genre_rules)
        return tracks if self._counts is None else self._store(self.watch("tracks", tracks), "tracks")

    @cached_property
    def audio_dimension(self) -> DataFrame:
        return self.dimension.select(*dimensions.AUDIO_COLUMNS)

    @cached_property
    def genre_dimension(self) -> DataFrame:
        return self.dimension.select("track_id", "genre", "genre_harmonized")

    @cached_property
    def joined(self) -> DataFrame:
        """Cleaned entries with track columns, stored once: the score maxima and
        every aggregate read it."""
        joined = self.watch("enriched entries", enrich.enrich_tracks(self.watch("clean entries", self.clean), self.dimension))
        if not self.materialize:
            return joined
        top = Observation()
        stored = self._store(joined.observe(top, *enrich.score_maxima_columns()), "joined")
        self._maxima = tuple(top.get.get(name) or 0.0 for name in ("max_log_streams", "max_log_followers"))
        return stored

    @cached_property
    def enriched(self) -> DataFrame:
        joined = self.joined
        # Two numbers that were taken while the joined entries were stored.
        maxima = self._maxima if self.materialize else (None, None)
        return enrich.success_score(joined, self.config.score_weights, *maxima).select(
            *enrich.ENRICHED_COLUMNS
        )

    @cached_property
    def kpis(self) -> DataFrame:
        c = self.config
        table = kpis.genre_kpis(self.enriched, c.base_year, c.success_cutoff, c.potential_weights)
        return self._store(table.coalesce(1), "genre_kpis")

    @cached_property
    def market_trends(self) -> DataFrame:
        return kpis.market_trends(self.clean)
