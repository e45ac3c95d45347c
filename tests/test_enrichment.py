import pytest
from pyspark.sql import functions as F

from chartlens.operators import dimensions, enrich, kpis

RULES = [(1, "pop", "Pop"), (2, "hip hop", "Hip-Hop"), (3, "rap", "Hip-Hop"), (12, "rock", "Rock"),
         (19, "funk", "R&B"), (27, "funk carioca", "Latin"), (28, "country", "Country"),
         (38, "country pop", "Country")]


@pytest.mark.parametrize(
    "genre,expected",
    [(" Country Pop ", "Country"), ("uk country pop", "Pop"), ("trap latino", "Hip-Hop"),
     ("latin rock", "Rock"), ("hip-hop", "Other"), (None, "Other"), ("FUNK CARIOCA", "Latin"),
     ("dance pop", "Pop"), ("unknown", "Other"), ("country  pop", "Pop")],
)
def test_genre_rules(spark, genre, expected):
    df = spark.createDataFrame([(genre,)], "g string")
    rules = dimensions.ordered_rules(spark.createDataFrame(RULES[::-1], "priority int, key string, category string"))
    got = df.withColumn("r", rules).select(dimensions.harmonize_expression(F.col("g"), F.col("r")).alias("c")).first()["c"]
    assert got == expected


def scored(spark, rows):
    ddl = ("rank double, streams double, danceability double, energy double, "
           "artist_followers double, top10_dummy double")
    return enrich.success_score(spark.createDataFrame(rows, ddl)).select("success_score").collect()


def test_score_maximum(spark):
    rows = [(1.0, 1e6, 1.0, 1.0, 5e5, 1.0), (200.0, 10.0, None, None, 10.0, 0.0)]
    got = [r[0] for r in scored(spark, rows)]
    assert got[0] == pytest.approx(99.875)


def test_score_without_metadata(spark):
    rows = [(1.0, 1e6, None, None, None, None), (100.0, 10.0, None, None, None, None)]
    assert scored(spark, rows)[0][0] == pytest.approx(39.875)


def test_diversity_two_equal_genres(spark):
    df = spark.createDataFrame([(2018, "DE", "Pop", 5.0), (2018, "DE", "Rock", 999.0)],
                               "year int, market string, genre_harmonized string, streams double")
    assert kpis.genre_diversity(df).first()["shannon_diversity"] == 0.693


def test_growth_index_golden(spark):
    df = spark.createDataFrame([("BR", 2017, "Country", 672700.0), ("BR", 2018, "Country", 3002835.0)],
                               "market string, year int, genre_harmonized string, streams double")
    got = {r.year: r.growth_index for r in kpis.genre_growth_index(df, 2017).collect()}
    assert got[2017] == 100.0 and round(got[2018], 2) == 446.39


def test_market_trend_shares(spark):
    df = spark.createDataFrame([(2017, "BR", 7369407054.0), (2017, "DE", 6426720044.0), (2017, "UK", 7611507584.0)],
                               "year int, market string, streams double")
    got = {r.market: r.market_share_percent for r in kpis.market_trends(df).collect()}
    assert got == {"BR": 34.42, "DE": 30.02, "UK": 35.56}


def test_high_potential_threshold(spark):
    ddl = ("track_id string, market string, year int, streams double, rank double, success_score double, "
           "title string, artist string, genre_harmonized string, danceability double, energy double, "
           "valence double, ord bigint")
    rows = [("A", "DE", 2021, 999.0, 1.0, 50.0, None, "x", "Pop", None, 0.5, 0.1, 1),
            ("B", "DE", 2021, 600.0, 1.0, 60.0, None, "y", "Pop", 0.2, 0.5, 0.1, 2),
            ("B", "DE", 2020, 400.0, 3.0, 40.0, "late title", "y", "Pop", 0.3, 0.5, 0.1, 3)]
    out = kpis.high_potential_tracks(spark.createDataFrame(rows, ddl)).collect()
    assert [(r.track_id, r.total_streams, r.track_name, r.danceability, r.year) for r in out] == [
        ("B", 1000.0, "late title", 0.2, 2021)]
