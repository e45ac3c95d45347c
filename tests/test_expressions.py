from pyspark.sql import functions as F

from chartlens.functions import expressions as X


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        " 17 ": 17.0, "17.0": 17.0, "1e2": 100.0, "-3": -3.0, "12.5": 12.5, ".5": 0.5,
        "x": None, "abc": None, "NaN": None, "inf": None, "1,234": None, "": None,
        "1e999": None, "1d": None, "\t42 ": 42.0, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", X.parse_number("v").alias("r")).collect()
    got = {r["v"]: r["r"] for r in rows}
    assert got == cases


def test_clamp_keeps_null(spark):
    rows = spark.createDataFrame([(0.0,), (250.0,), (None,), (7.0,)], "v double").select(
        X.clamp("v", 1.0, 200.0).alias("r")).collect()
    assert [r["r"] for r in rows] == [1.0, 200.0, None, 7.0]


def test_strip_unicode_white_space(spark):
    assert one(spark, X.strip_unicode("v"), " \t Germany 　") == "Germany"
    assert one(spark, X.strip_unicode("v"), "United  Kingdom ") == "United  Kingdom"


def test_strip_and_dates_read_a_text_once(spark):
    df = spark.createDataFrame([("\u2003 2020-02-29\r\n",), ("2020-02-29\n",), ("0000-01-01",), ("0001-01-01",), ("\x1f2020-02-29",), (" \u3000",)], "v string")
    got = df.select(X.strip_unicode("v").alias("text"), X.parse_iso_date("v").cast("string").alias("day"))
    assert [tuple(r) for r in got.collect()] == [
        ("2020-02-29", None), ("2020-02-29", None), ("0000-01-01", "0000-01-01"), ("0001-01-01", "0001-01-01"), ("\x1f2020-02-29", None), ("", None),
    ]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "gettimestamp" not in plan


def test_track_id_extraction(spark):
    assert one(spark, X.extract_track_id("v"), "https://x.example/track/Ab1?x=2") == "Ab1"
    assert one(spark, X.extract_track_id("v"), "https://x.example/intl-de/track/Zz9") == "Zz9"
    assert one(spark, X.extract_track_id("v"), "tunestream:track:Ab1") is None
    assert one(spark, X.extract_track_id("v"), None) is None


def test_round_half_even_on_double_value(spark):
    rows = spark.createDataFrame([(1.015,), (2.345,), (0.125,), (41.3849,)], "v double").select(
        X.round_half_even("v", 2).alias("r")).collect()
    assert [r["r"] for r in rows] == [1.01, 2.35, 0.12, 41.38]


def test_iso_dates_only(spark):
    df = spark.createDataFrame([("2019-02-28",), ("2019-02-30",), ("2019/05/01",), ("31.12.2018",), ("n/a",), ("",)], "v string")
    got = [r["r"] for r in df.select(X.parse_iso_date("v").cast("string").alias("r")).collect()]
    assert got == ["2019-02-28", None, None, None, None, None]


def test_percent_encoding_keeps_path_characters(spark):
    assert one(spark, X.percent_encode_path("v"), "a b/~*_.-ü") == "a%20b/~%2A_.-%C3%BC"


def test_shorten(spark):
    assert one(spark, X.shorten("v", 5), "abcdef") == "abcde..."
    assert one(spark, X.shorten("v", 5), "abcde") == "abcde"
