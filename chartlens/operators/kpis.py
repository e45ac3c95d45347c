"""Market and genre KPIs over enriched chart entries.

Every KPI starts with one grouped aggregate over the fact rows (partial
aggregation on the map side, so a hot track or market costs nothing extra).
Shares, diversity and growth are then windows over that small aggregated
result (at most years x markets x genres rows), never over fact rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.config import PotentialWeights
from chartlens.functions.expressions import first_non_null_by, round_half_even
from chartlens.operators.cleaning import unwatched

KPI_COLUMNS = [
    "market",
    "year",
    "genre",
    "genre_harmonized",
    "streams_total",
    "market_share_percent",
    "index_growth_2017_2021",
    "shannon_diversity",
    "success_rate_percent",
    "market_potential_score",
    "growth_momentum_index",
]


def genre_groups(facts: DataFrame, cutoff: float = 65.0) -> DataFrame:
    """Per (year, market, genre): streams, entries and successful entries."""
    return facts.groupBy("year", "market", "genre_harmonized").agg(
        F.sum("streams").alias("streams_total"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("success_score") >= cutoff).alias("successes"),
    )


def _growth(streams: str, base: str, year: str, base_year: int):
    return F.when(
        (F.col(year) > base_year) & (F.col(base) > 0),
        F.lit(100.0) * F.col(streams) / F.col(base),
    ).otherwise(F.lit(100.0))


def with_growth(groups: DataFrame, base_year: int) -> DataFrame:
    """Add ``base_streams`` (the base-year streams of the same market and genre)
    and the uncapped ``growth_index``."""
    per_genre = Window.partitionBy("market", "genre_harmonized")
    return groups.withColumn(
        "base_streams",
        F.max(F.when(F.col("year") == base_year, F.col("streams_total"))).over(per_genre),
    ).withColumn("growth_index", _growth("streams_total", "base_streams", "year", base_year))


def genre_kpis(
    facts: DataFrame,
    base_year: int = 2017,
    cutoff: float = 65.0,
    weights: PotentialWeights = PotentialWeights(),
) -> DataFrame:
    """The genre KPI table: share, diversity, success rate, growth and potential
    per (market, year, genre)."""
    g = with_growth(genre_groups(facts, cutoff), base_year)
    per_slice = Window.partitionBy("year", "market")
    share = F.lit(100.0) * F.col("streams_total") / F.sum("streams_total").over(per_slice)
    p = F.col("entries") / F.sum("entries").over(per_slice)
    diversity = -F.sum(p * F.log(p + F.lit(1e-12))).over(per_slice)
    success = F.lit(100.0) * F.col("successes") / F.col("entries")
    g = g.withColumns(
        {
            "market_share_percent": round_half_even(share, 2),
            "shannon_diversity": round_half_even(diversity, 3),
            "_success": success,
        }
    )
    potential = (
        F.lit(weights.share) * F.col("market_share_percent")
        + F.lit(weights.success) * F.col("_success")
        + F.lit(weights.growth) * F.least(F.col("growth_index"), F.lit(weights.growth_cap)) / F.lit(2.0)
    )
    return g.select(
        "market",
        "year",
        F.col("genre_harmonized").alias("genre"),
        "genre_harmonized",
        "streams_total",
        "market_share_percent",
        F.col("growth_index").alias("index_growth_2017_2021"),
        "shannon_diversity",
        round_half_even(F.col("_success"), 2).alias("success_rate_percent"),
        round_half_even(potential, 2).alias("market_potential_score"),
        round_half_even(F.col("growth_index"), 2).alias("growth_momentum_index"),
    )


def genre_shares(facts: DataFrame) -> DataFrame:
    """Streams per (year, market, genre) and their percent of the year and market."""
    g = facts.groupBy("year", "market", "genre_harmonized").agg(F.sum("streams").alias("streams_total"))
    share = F.lit(100.0) * F.col("streams_total") / F.sum("streams_total").over(Window.partitionBy("year", "market"))
    return g.withColumn("market_share_percent", round_half_even(share, 2))


def genre_growth_index(facts: DataFrame, base_year: int = 2017) -> DataFrame:
    """Each genre's yearly streams relative to its base-year streams, per market."""
    g = facts.groupBy("market", "year", "genre_harmonized").agg(
        F.sum("streams").alias("streams_total")
    )
    return with_growth(g, base_year).select(
        "market", "year", "genre_harmonized", "streams_total", "base_streams", "growth_index"
    )


def market_trends(facts: DataFrame) -> DataFrame:
    """Streams per (year, market) and each market's percent of that year."""
    t = facts.groupBy("year", "market").agg(F.sum("streams").alias("total_streams"))
    share = F.lit(100.0) * F.col("total_streams") / F.sum("total_streams").over(Window.partitionBy("year"))
    return t.select("year", "market", "total_streams", round_half_even(share, 2).alias("market_share_percent"))


def genre_diversity(facts: DataFrame) -> DataFrame:
    """Shannon diversity of entries over harmonized genres per (year, market)."""
    c = facts.groupBy("year", "market", "genre_harmonized").agg(F.count(F.lit(1)).alias("n"))
    per_slice = Window.partitionBy("year", "market")
    c = c.withColumn("p", F.col("n") / F.sum("n").over(per_slice))
    return c.groupBy("year", "market").agg(
        F.count(F.lit(1)).alias("genres"),
        (round_half_even(-F.sum(F.col("p") * F.log(F.col("p") + F.lit(1e-12))), 3) + F.lit(0.0)).alias("shannon_diversity"),
    )


def chart_success_rate(facts: DataFrame, cutoff: float = 65.0) -> DataFrame:
    """Percent of chart entries (not distinct tracks) scoring at least ``cutoff``."""
    return facts.groupBy("year", "market").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("success_score") >= cutoff).alias("successes"),
    ).withColumn("success_rate_percent", F.lit(100.0) * F.col("successes") / F.col("entries"))


def latest_years(facts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest years present, over all markets (at most ``n`` rows)."""
    return facts.select("year").distinct().orderBy(F.col("year").desc()).limit(n)


def high_potential_tracks(facts: DataFrame, min_streams: float = 1000.0, latest: int = 2) -> DataFrame:
    """The tracks of :func:`recent_track_totals`, best score first."""
    return recent_track_totals(facts, min_streams, latest).orderBy(F.col("success_score").desc(), "track_id", "market")


def recent_track_totals(
    facts: DataFrame,
    min_streams: float = 1000.0,
    latest: int = 2,
    watch: Callable[[str, DataFrame], DataFrame] = unwatched,
) -> DataFrame:
    """Per (track, market) over the latest years: total streams, mean rank and
    score, last year, and the first known title, artist, genre and features.

    One grouped aggregate with map-side partial aggregation, so a track that
    holds a large part of all entries is combined before the shuffle.  ``watch`` may
    observe the recent entries and the tracks before the filter.
    """
    recent = watch("recent entries", facts.join(F.broadcast(latest_years(facts, latest)), "year", "left_semi"))
    firsts = {
        "track_name": "title",
        "artist": "artist",
        "genre_harmonized": "genre_harmonized",
        "danceability": "danceability",
        "energy": "energy",
        "valence": "valence",
    }
    g = recent.groupBy("track_id", "market").agg(
        F.sum("streams").alias("total_streams"),
        F.avg("rank").alias("rank"),
        F.max("year").alias("year"),
        F.avg("success_score").alias("success_score"),
        *[first_non_null_by(src, "ord").alias(dst) for dst, src in firsts.items()],
    )
    return (
        watch("recent tracks", g).where(F.col("total_streams") >= min_streams)
        .select(
            "track_id", "market", "total_streams", "rank", "track_name", "artist",
            "genre_harmonized", "year", "success_score", "danceability", "energy", "valence",
        )
    )
