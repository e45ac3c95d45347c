from pyspark.sql import functions as F

from chartlens.operators import cleaning
from chartlens.operators.stats import exact_medians

CHART_DDL = ("title string, artist string, rank string, date string, url string, region string, "
             "chart string, trend string, streams string, ord bigint")


def chart(title="t", rank="5", date="2018-03-01", url="https://h.example/track/A1", region="Germany",
          streams="100", ord_=0):
    return (title, "a", rank, date, url, region, "top200", "SAME", streams, ord_)


def test_market_selection_trims_and_is_case_sensitive(spark):
    df = spark.createDataFrame([chart(region=" Germany "), chart(region="germany"), chart(region="France")], CHART_DDL)
    out = cleaning.select_markets(df).select("region", "market").collect()
    assert [(r.region, r.market) for r in out] == [("Germany", "DE")]


def test_numeric_clipping_keeps_rows(spark):
    df = spark.createDataFrame([chart(rank=r, ord_=i) for i, r in enumerate(["0", "250", "x", None])], CHART_DDL)
    got = [r["rank"] for r in cleaning.clean_numeric(df, {"rank": (1.0, 200.0)}).orderBy("ord").collect()]
    assert got == [1.0, 200.0, None, None]


def test_first_row_wins_then_imputed(spark):
    rows = [
        chart(streams=None, ord_=1), chart(streams="500", ord_=2),
        chart(url="https://h.example/track/B2", streams="10", ord_=3),
        chart(url="https://h.example/track/C3", streams="21", ord_=4),
    ]
    out = cleaning.clean_chart_entries(spark.createDataFrame(rows, CHART_DDL)).orderBy("ord").collect()
    assert [(r.track_id, r.ord, r.streams) for r in out] == [("A1", 1, 15.5), ("B2", 3, 10.0), ("C3", 4, 21.0)]


def test_zero_median_does_not_fill(spark):
    rows = [chart(url=f"https://h.example/track/T{i}", streams=s, ord_=i) for i, s in enumerate(["-5", "0", "9", None])]
    out = cleaning.clean_chart_entries(spark.createDataFrame(rows, CHART_DDL)).collect()
    assert [(r.track_id, r.streams) for r in out] == [("T2", 9.0)]


def test_null_keys_are_equal_in_dedup(spark):
    rows = [chart(url=None, ord_=5), chart(url=None, ord_=3), chart(url="x", ord_=4)]
    out = cleaning.deduplicated_chart_rows(spark.createDataFrame(rows, CHART_DDL)).collect()
    assert sorted(r.ord for r in out) == [3]


def test_exact_medians_match_brute_force(spark):
    import random
    import statistics

    rnd = random.Random(7)
    data = []
    for g in range(5):
        n = rnd.randint(1, 300)
        # a hot value repeated by a third of the group, plus odd rows
        for i in range(n):
            v = 42.0 if i % 3 == 0 else float(rnd.randint(-50, 5000))
            data.append((g, v))
        data.append((g, None))
    data.append((9, None))
    df = spark.createDataFrame(data, "g int, v double")
    got = {r.g: (r.n, r.missing, r.median) for r in exact_medians(df, ["g"], "v").collect()}
    for g in set(x for x, _ in data):
        vals = [v for x, v in data if x == g and v is not None]
        miss = sum(1 for x, v in data if x == g and v is None)
        want = statistics.median(vals) if vals else None
        assert got[g] == (len(vals), miss, want)
    overall = exact_medians(df, [], "v").first()
    assert overall.median == statistics.median([v for _, v in data if v is not None])
