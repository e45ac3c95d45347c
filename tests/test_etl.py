import os

import pytest
from pyspark.sql import functions as F
from chartlens.plans import chart_queries
from chartlens.plans.etl import run_chart_etl


def test_etl_publishes_all_outputs_and_journal(spark, sf001, scratch):
    res = run_chart_etl(spark, sf001, scratch)
    journal = res.table("journal").orderBy("step").collect()
    assert [r.step for r in journal] == list(range(1, 24))
    assert all(a.timestamp < b.timestamp for a, b in zip(journal, journal[1:]))
    for r in journal:
        if r.rows_before is not None:
            assert r.rows_removed == r.rows_before - r.rows_after
    assert res.table("genre_kpis").count() == chart_queries.genre_kpis(spark, sf001).count()
    assert res.table("enriched_facts").count() == journal[6].rows_after


def test_csv_round_trip_keeps_text(spark, scratch):
    from chartlens.plans.etl import CSV_READ_OPTIONS, EXPORT_COLUMNS, write_enriched_csv

    ddl = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    base = [None] * len(EXPORT_COLUMNS)
    odd_texts = ['a,b', 'say "hi"', "two\nlines", "", None, "  padded  ", "ü 星 🔥"]
    rows = []
    for i, t in enumerate(odd_texts):
        r = list(base)
        r[0] = f"id{i}"
        r[EXPORT_COLUMNS.index("title")] = t
        rows.append(tuple(r))
    df = spark.createDataFrame(rows, ddl)
    path = os.path.join(scratch, "csv")
    write_enriched_csv(df, path)
    back = spark.read.options(**CSV_READ_OPTIONS).schema(df.schema).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
