"""Track dimensions from the metadata listings: one row per track with clipped
audio features, metadata, the raw genre text and its harmonized category.

Genre harmonization is evaluated on the dimension (one row per track), never on
the fact rows, and compiles the ordered rules into one native expression.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.config import AUDIO_BOUNDS, OTHER
from chartlens.functions.expressions import (
    extract_track_id,
    strip_unicode,
    with_parsed_numbers,
)
from chartlens.operators.cleaning import dedup_first

# Column renames of the metadata listings (source -> dimension name).
META_RENAMES: dict[str, str] = {
    "acoustics": "acousticness",
    "Acoustics": "acousticness",
    "liveliness": "liveness",
    "Liveliness": "liveness",
    "Popularity": "popularity",
    "Artist_followers": "artist_followers",
    "Release_date": "release_date",
    "Top10_dummy": "top10_dummy",
    "Top50_dummy": "top50_dummy",
}

# Candidate columns holding the track link, first present wins.
URI_CANDIDATES: tuple[str, ...] = ("Uri", "uri", "url", "URL")

AUDIO_COLUMNS = [
    "track_id",
    "danceability",
    "energy",
    "acousticness",
    "valence",
    "tempo",
    "speechiness",
    "instrumentalness",
    "liveness",
    "popularity",
    "artist_followers",
    "release_date",
    "top10_dummy",
    "top50_dummy",
]

NUMERIC_META = [
    "danceability",
    "energy",
    "acousticness",
    "valence",
    "tempo",
    "speechiness",
    "instrumentalness",
    "liveness",
    "popularity",
    "artist_followers",
    "top10_dummy",
    "top50_dummy",
]

def first_track_rows(meta: DataFrame, order: str = "ord") -> DataFrame:
    """The first metadata row (smallest ``order``) of every track with an id."""
    uri = next((c for c in URI_CANDIDATES if c in meta.columns), None)
    track_id = extract_track_id(uri) if uri else F.lit(None).cast("string")
    with_id = meta.withColumn("track_id", track_id).where(F.col("track_id").isNotNull())
    return dedup_first(with_id, ["track_id"], order)


def _renamed(df: DataFrame) -> DataFrame:
    renames = {src: dst for src, dst in META_RENAMES.items() if src in df.columns and dst not in df.columns}
    return df.withColumnsRenamed(renames)


def audio_columns(rows: DataFrame) -> DataFrame:
    """Parse and clip the audio and metadata columns of the kept track rows.

    Columns absent from the listing are NULL, so the output shape is fixed.
    """
    df = _renamed(rows)
    absent: dict[str, Column] = {
        name: F.lit(None).cast("double") for name in NUMERIC_META if name not in df.columns
    }
    if "release_date" not in df.columns:
        absent["release_date"] = F.lit(None).cast("string")
    bounds = {n: AUDIO_BOUNDS.get(n, (None, None)) for n in NUMERIC_META if n in df.columns}
    return with_parsed_numbers(df, bounds).withColumns(absent)


def ordered_rules(rules: DataFrame) -> Column:
    """All rules as one array in order of priority.  Add it to a table as a column
    of its own, which the functions that apply the rules can then take."""
    others = [c for c in rules.columns if c != "priority"]
    return rules.agg(F.sort_array(F.collect_list(F.struct("priority", *others)))).scalar()


def harmonize_expression(genre: Column, rules: Column) -> Column:
    """Category of a genre text: exact key first, else the first rule (by
    priority) whose key is a substring, else ``Other``; NULL text is ``Other``."""
    g = F.lower(strip_unicode(genre))
    exact = F.get(F.filter(rules, lambda r: r["key"] == g), F.lit(0))
    inside = F.get(F.filter(rules, lambda r: F.contains(g, r["key"])), F.lit(0))
    return F.coalesce(exact["category"], inside["category"], F.lit(OTHER))


def track_dimension(meta: DataFrame, genre_rules: DataFrame, order: str = "ord") -> DataFrame:
    """One row per track: audio features, metadata, raw genre and category."""
    rows = first_track_rows(meta, order)
    df = audio_columns(rows).withColumn("_rules", ordered_rules(genre_rules))
    genre_col = next((c for c in ("Genre", "genre") if c in df.columns), None)
    genre = F.col(genre_col) if genre_col else F.lit(None).cast("string")
    return df.select(
        *AUDIO_COLUMNS,
        genre.alias("genre"),
        harmonize_expression(genre, F.col("_rules")).alias("genre_harmonized"),
    )


def build_audio_dimension(meta: DataFrame) -> DataFrame:
    """Audio features and metadata of each track's first listing row."""
    return audio_columns(first_track_rows(meta)).select(*AUDIO_COLUMNS)


def build_genre_dimension(meta: DataFrame, genre_rules: DataFrame) -> DataFrame:
    """Raw genre text and its harmonized category per track."""
    return track_dimension(meta, genre_rules).select("track_id", "genre", "genre_harmonized")
