"""Live feed operators on small landed responses.

All payloads below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartlens.operators import live
from chartlens.operators.dimensions import ordered_rules

RULES_DDL = "priority int, category string, keywords array<string>"
RAW_DDL = "fetch_id bigint, source string, market string, fetched_at timestamp, payload string"


def catalog(items):
    return json.dumps({"tracks": {"items": items}})


def plays(tracks):
    return json.dumps({"tracks": {"track": tracks}})


T0 = dt.datetime(2026, 11, 2, 10, 14, 59)
T1 = dt.datetime(2026, 11, 2, 10, 15, 0)

ROWS = [
    (1, "catalog", "DE", T0, catalog([
        {"name": "Velvet Kiss", "popularity": 50, "artists": [{"name": "Lil Ora"}, {"name": "B"}],
         "album": {"images": [{"url": "u1", "height": 1}, {"url": "u2"}]}},
        {"artists": [], "album": {"images": []}},
    ])),
    (1, "catalog", "DE", T0, catalog([])),  # never used: fetch 1 lands twice identically below
    (2, "plays", "DE", T1, plays([
        {"name": "Riot", "playcount": "12", "artist": {"name": "MC X", "mbid": "m"}},
        {"name": "Slow", "playcount": "1,2", "artist": "plain text"},
    ])),
    (3, "plays", "DE", T1, json.dumps({"error": 29, "message": "rate limit"})),
    (4, "catalog", "UK", T1, '{"tracks": {"items": [ {"name": "cut'),
    (5, "catalog", "UK", T1, None),
    (6, "catalog", "DE", T0 - dt.timedelta(minutes=1), catalog([{"name": "Earlier", "popularity": 1}])),
]


@pytest.fixture()
def raw(spark):
    rows = [r for r in ROWS if not (r[0] == 1 and r[4] == catalog([]))]
    rows.append(rows[0])  # a fetch landed twice
    return spark.createDataFrame(rows, RAW_DDL)


def test_ingest_flattens_and_defaults(spark, raw):
    out = {(r.fetch_id, r.pos): r for r in live.live_feed_ingest(raw).collect()}
    assert set(out) == {(1, 1), (1, 2), (2, 1), (2, 2), (6, 1)}
    a = out[(1, 1)]
    assert (a.name, a.artist, a.popularity, a.image, a.weight) == ("Velvet Kiss", "Lil Ora, B", 50, "u1", 1.0)
    b = out[(1, 2)]
    assert (b.name, b.artist, b.popularity, b.image) == ("Unbekannt", "", 0, None)
    c, d = out[(2, 1)], out[(2, 2)]
    assert (c.artist, c.playcount, c.weight) == ("MC X", 12, 1.2)
    assert (d.artist, d.playcount) == ("plain text", None)


def test_quarantine_reasons(spark, raw):
    got = {r.fetch_id: r.reason for r in live.feed_quarantine(raw).collect()}
    assert got == {3: "error_body", 4: "invalid_json", 5: "null_body"}


def test_slots_split_at_boundary_and_take_first(spark, raw):
    snaps = live.slot_snapshots(live.parsed_fetches(raw)).collect()
    got = {(r.source, r.market, r.slot_start): r.fetch_id for r in snaps}
    assert got == {
        ("catalog", "DE", dt.datetime(2026, 11, 2, 10, 0)): 6,
        ("plays", "DE", dt.datetime(2026, 11, 2, 10, 15)): 2,
    }


def test_keyword_priority(spark):
    rules = [(1, "Pop", ["pop", "kiss"]), (2, "Hip-Hop", ["lil ", "mc "]), (3, "Rock", ["rock", "riot"])]
    df = spark.createDataFrame([("Velvet Kiss", "Lil Ora"), ("Riot", "MC X"), ("Nada", None)], "name string, artist string")
    got = [r.genre for r in live.with_keyword_genre(df, ordered_rules(spark.createDataFrame(rules, RULES_DDL))).collect()]
    assert got == ["Pop", "Hip-Hop", "Other"]


def test_weighted_share_and_status(spark):
    rules = ordered_rules(spark.createDataFrame([(1, "Pop", ["pop"]), (2, "Rock", ["rock"])], RULES_DDL))
    rows = [
        (10, "catalog", "DE", T1, catalog([{"name": "pop song", "popularity": 3}])),
        (11, "plays", "DE", T1, plays([{"name": "rock song", "playcount": "3", "artist": "x"}])),
    ]
    parsed = live.parsed_fetches(spark.createDataFrame(rows, RAW_DDL))
    shares = {r.genre: r.current_share for r in live.live_genre_weighted_share(parsed, rules).collect()}
    assert shares["Pop"] == pytest.approx(45.4545, abs=1e-3) and shares["Rock"] == pytest.approx(54.5454, abs=1e-3)
    hist = spark.createDataFrame(
        [("DE", 2018, "Pop", 44.0), ("DE", 2018, "Rock", 56.0)],
        "market string, year int, genre_harmonized string, market_share_percent double")
    dev = {r.genre: r.status for r in live.live_genre_deviation(parsed, hist, rules).collect()}
    assert dev == {"Pop": "STABLE", "Rock": "STABLE"}


@pytest.mark.parametrize("d,status", [(2.0, "STABLE"), (2.01, "BOOMING"), (-2.0, "STABLE"), (-2.01, "DECLINING")])
def test_status_band(spark, d, status):
    df = spark.createDataFrame([(d,)], "d double")
    assert df.select(live._status(F.col("d"), 2.0).alias("s")).first().s == status


def test_summary_defaults_when_no_movers(spark):
    dev = spark.createDataFrame(
        [(T1, "Pop", 1.0, "STABLE"), (T1, "Rock", -1.5, "STABLE")],
        "slot_start timestamp, genre string, deviation double, status string")
    r = live.deviation_summary(dev).first()
    assert (r.deviation_index, r.top_booming, r.top_booming_value, r.top_declining) == (1.25, "Keines", 0.0, "Keines")


def test_top_tracks_dedup_and_stable_order(spark):
    items_de = [{"name": "A", "popularity": 5, "artists": [{"name": "x"}]},
                {"name": "B", "popularity": 9, "artists": [{"name": "y"}]}]
    items_uk = [{"name": "A", "popularity": 7, "artists": [{"name": "x"}]},
                {"name": "C", "popularity": 5, "artists": [{"name": "z"}]}]
    rows = [(20, "catalog", "DE", T1, catalog(items_de)), (21, "catalog", "UK", T1, catalog(items_uk))]
    out = live.live_top_tracks(live.parsed_fetches(spark.createDataFrame(rows, RAW_DDL)), ["DE", "UK"]).orderBy("position").collect()
    assert [(r.position, r.market, r.name, r.popularity) for r in out] == [
        (1, "DE", "B", 9), (2, "DE", "A", 5), (3, "UK", "C", 5)]


def test_last_catalog_tracks_fill_an_empty_slot(spark):
    import datetime as dt

    from chartlens.operators import live

    at = lambda minute: dt.datetime(2026, 11, 2, 10, minute)
    tracks = spark.createDataFrame(
        [(at(0), "catalog", "DE", 1, "a", "x", 1.0), (at(0), "plays", "DE", 1, "p", "x", 1.2), (at(15), "plays", "UK", 1, "q", "x", 1.2),
         (at(30), "catalog", "UK", 1, "b", None, 1.0)],
        "slot_start timestamp, source string, market string, pos int, name string, artist string, weight double",
    )
    slots = spark.createDataFrame([(at(m),) for m in (0, 15, 30, 45)], "slot_start timestamp")
    got = live.filled_live_feed(tracks, slots).where("source = 'fallback'").collect()
    # 10:15 has plays only, 10:45 nothing at all; 10:30 has catalog tracks of one market, which is enough.
    assert sorted((r.slot_start.minute, r.market, r.name, r.weight, r.taken_from.minute) for r in got) == [
        (15, "DE", "a", 1.0, 0), (45, "DE", "a", 1.0, 0), (45, "UK", "b", 1.0, 30),
    ]
    assert live.filled_live_feed(tracks, slots, ["UK"]).where("slot_start = taken_from").count() == 2
