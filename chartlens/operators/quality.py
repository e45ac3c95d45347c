"""Data quality: the export checks on the KPI table, corrupt value counts,
metadata coverage and distribution profiles.

Checks run as aggregates over the (small) KPI table or as single global
aggregates over the facts, so none of them collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.config import OTHER
from chartlens.functions.expressions import is_numeric_text

CHECK_NAMES = ("unique_keys", "share_sums", "growth_varies", "base_year_growth", "potential_max")


def validate_kpis(
    kpis: DataFrame,
    base_year: int = 2017,
    share_low: float = 99.8,
    share_high: float = 100.2,
    max_potential: float = 150.0,
) -> DataFrame:
    """Five export checks with their violation counts; any failure blocks export."""
    dup_keys = (
        kpis.groupBy("market", "year", "genre_harmonized")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("v"))
        .select(F.lit("unique_keys").alias("check_name"), "v")
    )
    share = (
        kpis.groupBy("market", "year")
        .agg(F.sum("market_share_percent").alias("s"))
        .agg(F.count_if((F.col("s") < share_low) | (F.col("s") > share_high)).alias("v"))
        .select(F.lit("share_sums").alias("check_name"), "v")
    )
    rest = kpis.agg(
        F.count_distinct("index_growth_2017_2021").alias("_distinct"),
        F.count_if((F.col("year") == base_year) & (F.col("index_growth_2017_2021") != 100.0)).alias("_base"),
        F.max("market_potential_score").alias("_max"),
    ).select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("growth_varies").alias("check_name"),
                    F.when(F.col("_distinct") <= 1, 1).otherwise(0).cast("bigint").alias("v"),
                ),
                F.struct(F.lit("base_year_growth").alias("check_name"), F.col("_base").cast("bigint").alias("v")),
                F.struct(
                    F.lit("potential_max").alias("check_name"),
                    F.when(F.col("_max") > max_potential, 1).otherwise(0).cast("bigint").alias("v"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    return (
        dup_keys.unionByName(share)
        .unionByName(rest)
        .select("check_name", F.col("v").cast("bigint").alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def corrupt_counts(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Per column: values present, and present values that are not numeric text."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(F.col(c)).alias(f"p_{c}"),
            F.count_if(F.col(c).isNotNull() & ~is_numeric_text(c)).alias(f"x_{c}"),
        ]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"p_{c}").alias("present"),
            F.col(f"x_{c}").alias("corrupt"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def coverage_stats(dimension: DataFrame, clean: DataFrame, enriched: DataFrame) -> DataFrame:
    """Genre and audio coverage of chart entries, in percent (0 over no rows)."""
    def pct(hit, total):
        return F.coalesce(F.lit(100.0) * hit / F.nullif(total, F.lit(0)), F.lit(0.0))

    tracks = dimension.agg(
        pct(F.count_if(F.col("genre_harmonized") == OTHER), F.count(F.lit(1))).alias("value")
    ).select(F.lit("other_rate_tracks").alias("metric"), F.lit(None).cast("int").alias("year"), "value")
    dim = dimension.select("track_id", F.col("genre_harmonized").alias("_g"))
    matched = clean.select("track_id").join(dim, "track_id", "left").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.col("_g")).alias("_matched"),
        F.count_if(F.col("_g").isNotNull() & (F.col("_g") != OTHER)).alias("_genre"),
        F.count_if(F.col("_g") == OTHER).alias("_other"),
    )
    entry_metrics = matched.select(
        F.explode(
            F.array(
                F.struct(F.lit("audio_coverage").alias("metric"), pct(F.col("_matched"), F.col("_rows")).alias("value")),
                F.struct(F.lit("genre_coverage").alias("metric"), pct(F.col("_genre"), F.col("_rows")).alias("value")),
                F.struct(F.lit("other_rate_matched").alias("metric"), pct(F.col("_other"), F.col("_rows")).alias("value")),
            )
        ).alias("m")
    ).select("m.metric", F.lit(None).cast("int").alias("year"), "m.value")
    per_year = enriched.groupBy("year").agg(
        pct(F.count_if(F.col("genre_harmonized") == OTHER), F.count(F.lit(1))).alias("value")
    ).select(F.lit("other_rate_year").alias("metric"), "year", "value")
    return tracks.unionByName(entry_metrics).unionByName(per_year)


def success_score_profile(enriched: DataFrame) -> DataFrame:
    """Entries and minimum, mean and maximum success score."""
    return enriched.agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("success_score").alias("min_score"),
        F.avg("success_score").alias("mean_score"),
        F.max("success_score").alias("max_score"),
    )


def column_profile(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max.

    Exact ``percentile`` suits the small tables it profiles (the KPI table);
    use ``percentile_approx`` for fact-sized inputs.
    """
    c = F.col(col)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("_q"),
        F.max(c).alias("max"),
    ).select(
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )
