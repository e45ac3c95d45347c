"""Enrichment of cleaned chart entries with the track dimension, and the
weighted success score of every entry.

One left join on ``track_id`` carries both audio and genre columns.  Spark's
adaptive execution picks a broadcast hash join when the dimension's measured
size is under the broadcast threshold and a sort-merge join otherwise, and
splits the partition of a hot track when it is skewed.  The two table-wide
maxima of the score are scalar subqueries (one global aggregate with map-side
partial maxima), not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.config import OTHER, ScoreWeights
from chartlens.functions.expressions import clamp
from chartlens.operators.cleaning import CLEAN_COLUMNS
from chartlens.operators.dimensions import AUDIO_COLUMNS

ENRICHED_COLUMNS = CLEAN_COLUMNS + AUDIO_COLUMNS[1:] + ["genre_harmonized", "success_score"]


def enrich_tracks(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Many-to-one left join; unmatched entries get NULL features and ``Other``."""
    dim = dimension.select(*AUDIO_COLUMNS, "genre_harmonized")
    joined = facts.join(dim, "track_id", "left")
    return joined.withColumn(
        "genre_harmonized", F.coalesce(F.col("genre_harmonized"), F.lit(OTHER))
    ).select(*CLEAN_COLUMNS, *AUDIO_COLUMNS[1:], "genre_harmonized")


def log_streams() -> Column:
    return F.coalesce(F.log1p(F.col("streams")), F.lit(0.0))


def log_followers() -> Column:
    followers = F.when(F.col("artist_followers") < 0, F.lit(0.0)).otherwise(F.col("artist_followers"))
    return F.coalesce(F.log1p(followers), F.lit(0.0))


def score_maxima_columns() -> list[Column]:
    """Maxima of log streams and log followers (NULL as 0)."""
    return [F.max(log_streams()).alias("max_log_streams"), F.max(log_followers()).alias("max_log_followers")]


def score_maxima(df: DataFrame) -> DataFrame:
    """One row: the maxima of log streams and log followers over all rows."""
    return df.agg(*score_maxima_columns())


def success_score(
    df: DataFrame,
    weights: ScoreWeights = ScoreWeights(),
    max_log_streams: Column | float | None = None,
    max_log_followers: Column | float | None = None,
) -> DataFrame:
    """Add ``success_score``; NULL or absent inputs add 0, weights never rescale.

    The maxima default to table-wide scalar subqueries over ``df``; callers that
    score a slice or an increment can pass frozen maxima instead.
    """
    if max_log_streams is None or max_log_followers is None:
        maxima = score_maxima(df)
        if max_log_streams is None:
            max_log_streams = maxima.select("max_log_streams").scalar()
        if max_log_followers is None:
            max_log_followers = maxima.select("max_log_followers").scalar()
    s_max = max_log_streams if isinstance(max_log_streams, Column) else F.lit(float(max_log_streams))
    f_max = max_log_followers if isinstance(max_log_followers, Column) else F.lit(float(max_log_followers))

    def term(weight: float, value: Column) -> Column:
        return F.coalesce(F.lit(weight) * value, F.lit(0.0))

    rank_term = term(weights.rank, F.lit(200.0) - F.col("rank"))
    streams_term = F.when(s_max > 0, term(weights.streams, log_streams() / s_max)).otherwise(0.0)
    follow_term = F.when(f_max > 0, term(weights.followers, log_followers() / f_max)).otherwise(0.0)
    score = (
        rank_term
        + streams_term
        + term(weights.danceability, F.col("danceability"))
        + term(weights.energy, F.col("energy"))
        + follow_term
        + term(weights.top10, clamp("top10_dummy", 0.0, 1.0))
    )
    return df.withColumn("success_score", score)


def enrich_chart_facts(facts: DataFrame, dimension: DataFrame, weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Cleaned entries joined to the track dimension and scored."""
    return success_score(enrich_tracks(facts, dimension), weights).select(*ENRICHED_COLUMNS)
