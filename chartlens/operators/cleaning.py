"""Cleaning of raw chart rows: market and date filters, numeric parsing,
track ids, keep-first deduplication and median imputation of streams.

The chain is one lazy plan.  Its exchanges are the deduplication shuffle
(keyed by track, day and market, trimmed map-side by a partial window group
limit) and the median computation over distinct values; the median table joins
back by broadcast because its size is bounded by years x markets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.config import CHART_BOUNDS, REGION_TO_MARKET
from chartlens.operators.stats import approx_medians, exact_medians
from chartlens.functions.expressions import (
    extract_track_id,
    parse_iso_date,
    strip_unicode,
    with_parsed_numbers,
)

CLEAN_COLUMNS = [
    "track_id",
    "date",
    "year",
    "market",
    "title",
    "artist",
    "rank",
    "streams",
    "url",
    "region",
    "chart",
    "trend",
    "ord",
]

DEDUP_KEYS = ("track_id", "date", "market")
MEDIAN_KEYS = ("year", "market")


def select_markets(df: DataFrame, region_to_market: Mapping[str, str] = REGION_TO_MARKET) -> DataFrame:
    """Trim ``region`` of Unicode white space and keep the listed regions (case
    sensitive), adding their ``market`` code."""
    lookup = F.create_map(*[F.lit(x) for kv in region_to_market.items() for x in kv])
    trimmed = strip_unicode("region")
    return (
        df.withColumn("region", trimmed)
        .withColumn("market", F.try_element_at(lookup, F.col("region")))
        .where(F.col("market").isNotNull())
    )


def parse_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Parse ``YYYY-MM-DD`` text to a date (anything else is NULL) and add ``year``."""
    return df.withColumn(col, parse_iso_date(col)).withColumn("year", F.year(col))


def filter_years(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Inclusive year range; rows without a parsed date drop too."""
    return df.where(F.col("year").between(lo, hi))


def clean_numeric(
    df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Parse numeric text to doubles (junk is NULL), then clip; no row drops."""
    return with_parsed_numbers(df, bounds)


def with_track_id(df: DataFrame, source: str = "url") -> DataFrame:
    return df.withColumn("track_id", extract_track_id(source))


def dedup_first(df: DataFrame, keys: Sequence[str], order: str = "ord") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; NULL keys equal each other.

    Written as ``row_number() == 1`` so Spark plans a partial window group limit
    before the shuffle: every map task forwards at most one row per key, which
    also bounds the rows a hot key sends to a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (
        df.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def exact_median_table(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per key with value and NULL counts; see
    :func:`chartlens.operators.stats.exact_medians`."""
    return exact_medians(df, keys, value)


def approx_median_table(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median per key (rank error at most n / accuracy), exact counts."""
    return approx_medians(df, keys, value, accuracy)


def impute_group_median(
    df: DataFrame,
    col: str = "streams",
    keys: Sequence[str] = MEDIAN_KEYS,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill NULL ``col`` with the exact median of its group when that median is > 0.

    The median table has one row per group (years x markets), so it is broadcast
    back instead of shuffling the facts.
    """
    if medians is None:
        medians = exact_median_table(df, keys, col)
    fill = medians.select(*keys, F.col("median").alias("_median"))
    return (
        df.join(F.broadcast(fill), list(keys), "left")
        .withColumn(
            col,
            F.when(
                F.col(col).isNull() & (F.col("_median") > 0), F.col("_median")
            ).otherwise(F.col(col)),
        )
        .drop("_median")
    )


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows without track id, date or market, and rows without positive streams."""
    return df.dropna(subset=["track_id", "date", "market"]).where(F.col("streams") > 0)


def unwatched(step: str, df: DataFrame) -> DataFrame:
    return df


def prepare_chart_rows(
    charts: DataFrame,
    first_year: int = 2017,
    last_year: int = 2021,
    region_to_market: Mapping[str, str] = REGION_TO_MARKET,
    watch: Callable[[str, DataFrame], DataFrame] = unwatched,
) -> DataFrame:
    """Market filter, date parse, year filter, numeric cleaning and track ids:
    the row-local part of cleaning, before any shuffle.  ``watch`` may observe the
    rows that enter and those that each filter leaves."""
    df = watch("in markets", select_markets(watch("raw rows", charts), region_to_market))
    df = parse_dates(df)
    df = watch("in years", filter_years(df, first_year, last_year))
    df = clean_numeric(df, CHART_BOUNDS)
    df = with_track_id(df)
    return df.select(*CLEAN_COLUMNS)


def deduplicated_chart_rows(
    charts: DataFrame,
    first_year: int = 2017,
    last_year: int = 2021,
    region_to_market: Mapping[str, str] = REGION_TO_MARKET,
) -> DataFrame:
    """Cleaned rows, one per (track_id, date, market), before imputation."""
    rows = prepare_chart_rows(charts, first_year, last_year, region_to_market)
    return dedup_first(rows, DEDUP_KEYS)


def clean_chart_entries(
    charts: DataFrame,
    first_year: int = 2017,
    last_year: int = 2021,
    region_to_market: Mapping[str, str] = REGION_TO_MARKET,
) -> DataFrame:
    """The full cleaning chain, in order: markets, dates, years, numbers, track
    ids, keep-first dedup, median imputation of streams, drop invalid rows."""
    kept = deduplicated_chart_rows(charts, first_year, last_year, region_to_market)
    return drop_invalid(impute_group_median(kept)).select(*CLEAN_COLUMNS)


def imputation_medians(kept: DataFrame) -> DataFrame:
    """Per (year, market): exact median streams, missing count and whether the
    fill applies; computed over deduplicated rows before imputation."""
    table = exact_median_table(kept, MEDIAN_KEYS, "streams")
    return table.select(
        "year",
        "market",
        F.col("median").alias("median_streams"),
        "missing",
        F.coalesce(F.col("median") > 0, F.lit(False)).alias("filled"),
    )
