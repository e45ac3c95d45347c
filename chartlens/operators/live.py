"""Live chart feeds: landed API responses flattened to track rows, per-slot
snapshots, keyword genres, and the comparison of live genre shares with the
historical chart shares.

Responses land as rows ``(fetch_id, source, market, fetched_at, payload)``.
Payloads parse once into VARIANT, which handles the plays feed's artist field
being an object or a plain string.  Every per-slot computation groups by the
slot (a handful of tracks each) or joins on ``fetch_id``; the historical genre
shares are one row per genre category, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.config import MARKETS, OTHER

CATALOG = "catalog"
PLAYS = "plays"
FALLBACK = "fallback"
SLOT_SECONDS = 15 * 60

# Weights of the two feeds in the live genre mix.
FEED_WEIGHTS = {CATALOG: 1.0, PLAYS: 1.2}

INGEST_COLUMNS = [
    "fetch_id",
    "source",
    "market",
    "fetched_at",
    "pos",
    "name",
    "artist",
    "popularity",
    "playcount",
    "image",
    "weight",
]

def slot_start(ts: str | Column, seconds: int = SLOT_SECONDS) -> Column:
    """``ts`` floored to a clock-aligned slot of ``seconds`` (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def _items(v: Column, source: Column) -> Column:
    catalog = F.try_variant_get(v, "$.tracks.items", "array<variant>")
    plays = F.try_variant_get(v, "$.tracks.track", "array<variant>")
    return F.when(source == CATALOG, catalog).when(source == PLAYS, plays)


def parsed_fetches(raw: DataFrame) -> DataFrame:
    """One row per distinct fetch with its parsed body, track array and status.

    Repeated landings share a ``fetch_id`` and are identical, so one is kept.
    """
    return with_bodies(raw.dropDuplicates(["fetch_id"]))


def with_bodies(fetches: DataFrame) -> DataFrame:
    """Fetches with their parsed body, track array, slot and status, which is ``ok`` or
    the reason why the body yields no rows."""
    v = F.try_parse_json(F.col("payload"))
    df = fetches.withColumn("_v", v).withColumn("_items", _items(F.col("_v"), F.col("source")))
    error = F.try_variant_get(F.col("_v"), "$.error", "variant").isNotNull()
    status = (
        F.when(F.col("payload").isNull(), F.lit("null_body"))
        .when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(error, F.lit("error_body"))
        .when(F.coalesce(F.size("_items"), F.lit(-1)) <= 0, F.lit("no_tracks"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).withColumn("slot_start", slot_start("fetched_at"))


def feed_quarantine(raw: DataFrame) -> DataFrame:
    """Fetches whose body is NULL, not JSON, an error body or track-less."""
    return parsed_fetches(raw).where(F.col("status") != "ok").select(
        "fetch_id", "source", "market", "fetched_at", F.col("status").alias("reason")
    )


def _plays_artist(item: Column) -> Column:
    artist = F.try_variant_get(item, "$.artist", "variant")
    is_object = F.schema_of_variant(artist).startswith("OBJECT")
    return F.when(is_object, F.try_variant_get(item, "$.artist.name", "string")).otherwise(
        F.try_variant_get(item, "$.artist", "string")
    )


def _catalog_artists(item: Column) -> Column:
    artists = F.try_variant_get(item, "$.artists", "array<variant>")
    names = F.transform(artists, lambda a: F.try_variant_get(a, "$.name", "string"))
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def track_rows(parsed: DataFrame, limit: int | None = None, keep_failed: bool = False) -> DataFrame:
    """Flatten parsed fetches to one row per listed track (``pos`` from 1).

    With ``keep_failed`` each fetch without tracks has a row too, with its ``status``."""
    fields = ["fetch_id", "source", "market", "fetched_at", "slot_start"]
    if keep_failed:
        items = F.posexplode_outer(F.when(F.col("status") == "ok", F.col("_items")))
        exploded = parsed.select(*fields, "status", items.alias("_p", "_item"))
    else:
        exploded = parsed.where(F.col("status") == "ok").select(*fields, F.posexplode("_items").alias("_p", "_item"))
    exploded = exploded.withColumn("pos", (F.col("_p") + 1).cast("int"))
    if limit is not None:
        exploded = exploded.where(F.col("pos") <= limit)
    item = F.col("_item")
    is_catalog = F.col("source") == CATALOG
    name = F.try_variant_get(item, "$.name", "string")
    playcount = F.try_variant_get(item, "$.playcount", "string").try_cast("bigint")
    return exploded.select(
        "fetch_id",
        "source",
        "market",
        "fetched_at",
        "slot_start",
        "pos",
        F.when(is_catalog, F.coalesce(name, F.lit("Unbekannt"))).otherwise(F.coalesce(name, F.lit(""))).alias("name"),
        F.when(is_catalog, _catalog_artists(item)).otherwise(_plays_artist(item)).alias("artist"),
        F.when(is_catalog, F.coalesce(F.try_variant_get(item, "$.popularity", "int"), F.lit(0))).alias("popularity"),
        F.when(~is_catalog, playcount).alias("playcount"),
        F.when(is_catalog, F.try_variant_get(item, "$.album.images[0].url", "string")).alias("image"),
        F.when(is_catalog, F.lit(FEED_WEIGHTS[CATALOG])).otherwise(F.lit(FEED_WEIGHTS[PLAYS])).alias("weight"),
        *(["status"] if keep_failed else []),
    )


def live_feed_ingest(raw: DataFrame) -> DataFrame:
    """Every listed track of every distinct fetch, flattened."""
    return track_rows(parsed_fetches(raw)).select(*INGEST_COLUMNS)


def slot_snapshots(parsed: DataFrame) -> DataFrame:
    """Per (source, market, slot): the successful fetch with the smallest
    ``fetched_at``, ties to the smallest ``fetch_id``."""
    first = F.min(F.struct("fetched_at", "fetch_id")).alias("_first")
    return (
        parsed.where(F.col("status") == "ok")
        .groupBy("source", "market", "slot_start")
        .agg(first)
        .select("source", "market", "slot_start", "_first.fetch_id", "_first.fetched_at")
    )


def snapshot_tracks(parsed: DataFrame, source: str | None = None, limit: int = 10) -> DataFrame:
    """Track rows (pos <= limit) of the chosen snapshot of each market and slot, of
    one source or of both.  The choice is that of :func:`slot_snapshots`."""
    rows = parsed.where(F.col("status") == "ok")
    if source is not None:
        rows = rows.where(F.col("source") == source)
    first = Window.partitionBy("source", "market", "slot_start").orderBy("fetched_at", "fetch_id")
    chosen = rows.withColumn("_place", F.row_number().over(first)).where(F.col("_place") == 1).drop("_place")
    return track_rows(chosen, limit)


def catalog_feed_tracks(parsed: DataFrame, limit: int = 10) -> DataFrame:
    return snapshot_tracks(parsed, CATALOG, limit).select(
        "slot_start", "market", "pos", "name", "artist", "popularity", "image"
    )


def plays_feed_tracks(parsed: DataFrame, limit: int = 10) -> DataFrame:
    return snapshot_tracks(parsed, PLAYS, limit).select(
        "slot_start", "market", "pos", "name", "artist", "playcount", "weight"
    )


def _chosen(markets: Sequence[str] | None) -> list[str]:
    return list(markets) if markets else list(MARKETS)


def live_feed_union(parsed: DataFrame, markets: Sequence[str] | None = None, limit: int = 10) -> DataFrame:
    """Catalog and plays snapshot tracks of the chosen markets, stacked per slot
    with their feed weights; duplicates stay."""
    rows = snapshot_tracks(parsed.where(F.col("market").isin(_chosen(markets))), limit=limit)
    return rows.select("slot_start", "source", "market", "pos", "name", "artist", "weight")


def filled_live_feed(tracks: DataFrame, slots: DataFrame, markets: Sequence[str] | None = None) -> DataFrame:
    """The stacked feeds of each slot; where no chosen market has catalog tracks, each
    market's latest earlier ones stand in, as source ``fallback`` with weight 1.

    ``tracks`` are snapshot tracks of both sources, ``slots`` has one ``slot_start`` for
    every slot with a fetch, successful or not.  ``taken_from`` is the slot in which a
    track was fetched.  Looking back takes one task per market, over slots alone: 96 a day.
    """
    chosen = _chosen(markets)
    tracks = tracks.where(F.col("market").isin(chosen))
    columns = ["slot_start", "source", "market", "pos", "name", "artist", "weight", "taken_from"]
    listed = tracks.withColumn("taken_from", F.col("slot_start")).select(*columns)

    catalog = tracks.where(F.col("source") == CATALOG)
    good = catalog.select("slot_start", "market").distinct().withColumn("good", F.col("slot_start"))
    empty = slots.join(good, "slot_start", "left_anti").withColumn("empty", F.lit(True))
    every = slots.select("slot_start", F.explode(F.array(*[F.lit(m) for m in chosen])).alias("market"))
    upto = Window.partitionBy("market").orderBy("slot_start").rowsBetween(Window.unboundedPreceding, 0)
    seen = every.join(good, ["slot_start", "market"], "left").withColumn("taken_from", F.last("good", ignorenulls=True).over(upto))
    gaps = seen.where(F.col("taken_from").isNotNull()).join(empty, "slot_start", "left_semi").select("slot_start", "market", "taken_from")
    earlier = catalog.select(F.col("slot_start").alias("taken_from"), "market", "pos", "name", "artist")
    stand_in = gaps.join(earlier, ["taken_from", "market"]).withColumns({"source": F.lit(FALLBACK), "weight": F.lit(FEED_WEIGHTS[CATALOG])})
    return listed.unionByName(stand_in.select(*columns))


def with_keyword_genre(tracks: DataFrame, rules: Column) -> DataFrame:
    """``tracks`` with ``genre``: the category of the first rule (by priority) with a
    keyword inside ``lower(name + ' ' + artist)``; else ``Other``.  No word
    boundaries.  ``rules`` comes from ``dimensions.ordered_rules``."""
    text = F.lower(F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.coalesce("artist", F.lit(""))))
    hits = F.filter("_rules", lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("_text"), k)))
    genre = F.coalesce(F.get(hits, F.lit(0))["category"], F.lit(OTHER))
    return tracks.withColumns({"_rules": rules, "_text": text}).withColumn("genre", genre).drop("_rules", "_text")


def feed_track_keyword_genres(tracks: DataFrame, rules: Column) -> DataFrame:
    return with_keyword_genre(tracks, rules).select("fetch_id", "pos", "name", "artist", "genre")


MARKET_ORDER = {m: i for i, m in enumerate(MARKETS)}


def live_top_tracks(parsed: DataFrame, markets: Sequence[str] | None = None, k: int = 20) -> DataFrame:
    """Per slot: catalog snapshot tracks of the chosen markets (7 each for all
    three, else ``10 // n + 2``), first of each (name, artist) in market then
    position order, sorted by popularity (stable), numbered 1..k."""
    chosen = _chosen(markets)
    per_market = 7 if set(chosen) == set(MARKETS) else 10 // len(chosen) + 2
    order_map = F.create_map(*[F.lit(x) for m in chosen for x in (m, MARKET_ORDER.get(m, len(MARKET_ORDER)))])
    rows = snapshot_tracks(parsed.where(F.col("market").isin(chosen)), CATALOG, per_market).withColumn(
        "_mo", F.try_element_at(order_map, F.col("market"))
    )
    first = Window.partitionBy("slot_start", "name", "artist").orderBy("_mo", "pos")
    kept = rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
    rank = Window.partitionBy("slot_start").orderBy(F.col("popularity").desc(), "_mo", "pos")
    return (
        kept.withColumn("position", F.row_number().over(rank).cast("int"))
        .where(F.col("position") <= k)
        .select("slot_start", "position", "market", "name", "artist", "popularity")
    )


def live_genre_weighted_share(
    parsed: DataFrame,
    rules: Column,
    markets: Sequence[str] | None = None,
    by_market: bool = False,
) -> DataFrame:
    """Per slot (and market if ``by_market``): each keyword genre's percent of
    the slot's summed feed weights."""
    union = live_feed_union(parsed, markets)
    classified = with_keyword_genre(union, rules)
    keys = (["market"] if by_market else []) + ["slot_start"]
    sums = classified.groupBy(*keys, "genre").agg(F.sum("weight").alias("weight_sum"))
    total = F.sum("weight_sum").over(Window.partitionBy(*keys))
    return sums.withColumn("current_share", F.lit(100.0) * F.col("weight_sum") / total)


def historical_genre_shares(kpis: DataFrame, markets: Sequence[str] | None = None, by_market: bool = False) -> DataFrame:
    """Mean market share per genre over the KPI rows of the chosen markets."""
    chosen = _chosen(markets)
    keys = (["market"] if by_market else []) + ["genre_harmonized"]
    return (
        kpis.where(F.col("market").isin(chosen))
        .groupBy(*keys)
        .agg(F.avg("market_share_percent").alias("historical_share"))
        .withColumnRenamed("genre_harmonized", "genre")
    )


def _status(deviation: Column, band: float) -> Column:
    return (
        F.when(deviation > band, F.lit("BOOMING"))
        .when(deviation < -band, F.lit("DECLINING"))
        .otherwise(F.lit("STABLE"))
    )


def compare_with_history(shares: DataFrame, history: DataFrame, band: float = 2.0, by_market: bool = False) -> DataFrame:
    """Inner match of live and historical shares per genre with status labels.

    The history has one row per genre category (per market), a size bounded by
    the rule table, so it is broadcast."""
    keys = (["market"] if by_market else []) + ["genre"]
    dev = F.col("current_share") - F.col("historical_share")
    joined = shares.join(F.broadcast(history), keys, "inner").withColumn("deviation", dev)
    cols = (["market"] if by_market else []) + [
        "slot_start", "genre", "historical_share", "current_share", "deviation",
    ]
    return joined.select(*cols, _status(F.col("deviation"), band).alias("status"))


def live_genre_deviation(
    parsed: DataFrame,
    kpis: DataFrame,
    rules: Column,
    markets: Sequence[str] | None = None,
    band: float = 2.0,
) -> DataFrame:
    shares = live_genre_weighted_share(parsed, rules, markets)
    history = historical_genre_shares(kpis, markets)
    return compare_with_history(shares, history, band).orderBy(
        "slot_start", F.abs(F.col("deviation")).desc(), "genre"
    )


def live_genre_deviation_by_market(
    parsed: DataFrame,
    kpis: DataFrame,
    rules: Column,
    markets: Sequence[str] = MARKETS,
    band: float = 2.0,
) -> DataFrame:
    """Each market's live mix against its own history, all markets in one plan."""
    frames = parsed.where(F.col("market").isin(list(markets)))
    union = live_feed_union(frames, markets)
    classified = with_keyword_genre(union, rules)
    sums = classified.groupBy("market", "slot_start", "genre").agg(F.sum("weight").alias("weight_sum"))
    total = F.sum("weight_sum").over(Window.partitionBy("market", "slot_start"))
    shares = sums.withColumn("current_share", F.lit(100.0) * F.col("weight_sum") / total)
    history = historical_genre_shares(kpis, markets, by_market=True)
    return compare_with_history(shares, history, band, by_market=True)


def deviation_summary(deviation: DataFrame) -> DataFrame:
    """Per slot: mean absolute deviation and the strongest booming and
    declining genres (``Keines`` and 0 when there is none)."""
    boom = F.col("status") == "BOOMING"
    decline = F.col("status") == "DECLINING"
    top_boom = F.min_by(F.col("genre"), F.when(boom, F.struct(-F.col("deviation"), F.col("genre"))))
    top_decline = F.min_by(F.col("genre"), F.when(decline, F.struct(F.col("deviation"), F.col("genre"))))
    return deviation.groupBy("slot_start").agg(
        F.avg(F.abs("deviation")).alias("deviation_index"),
        F.coalesce(top_boom, F.lit("Keines")).alias("top_booming"),
        F.coalesce(F.max(F.when(boom, F.col("deviation"))), F.lit(0.0)).alias("top_booming_value"),
        F.coalesce(top_decline, F.lit("Keines")).alias("top_declining"),
        F.coalesce(F.min(F.when(decline, F.col("deviation"))), F.lit(0.0)).alias("top_declining_value"),
    )
