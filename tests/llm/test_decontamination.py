"""Benchmark passages against a plain search for every window in every text."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from chartlens.llm import decontamination, queries

# All texts below are made up for the tests.


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, size=10):
    """Hit words and items of each text, by trying every window at every word."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def found(spark, docs, items, **names):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("n_words", F.lit("another column"))
    items = spark.createDataFrame(items, "item_id bigint, text string").withColumn("window", F.lit(1))
    return decontamination.benchmark_passages(docs, items).collect()


def test_passages_equal_a_plain_search(spark):
    draw = random.Random(5)
    letters = ["a", "b", "É", "7", "A"]  # few words, so that shingles repeat within windows
    sep = [" ", ", ", "\n", " - "]
    text = lambda n: "".join(draw.choice(letters) + draw.choice(sep) for _ in range(n))
    items = [(i, text(draw.choice([1, 4, 9, 10, 11, 30]))) for i in range(4, 16)] + [(1, None), (2, ""), (3, "a " * 14), (10, "a " * 14), (None, "b " * 12)]
    docs = [(i, text(draw.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (62, "?!"), (3, "b " * 40), (3, "b " * 40)]
    docs += [(70 + i, "é 7 " * i + items[i][1] + text(5)) for i in range(12)]
    items = [i for i in items if i[1] is None or len(words_of(i[1])) != 1]
    got = found(spark, docs, items)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == plain(docs, items)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)


def test_spans_and_short_items(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"x {passage} y z, {passage}"), (2, " ".join(f"w{i}" for i in range(9))), (3, "so Hello World!")]
    got = {r.doc_id: r for r in found(spark, docs, [(8, passage.upper()), (9, "hello, world"), (8, "unused words")])}
    assert [tuple(s) for s in got[1].spans] == [(1, 13), (15, 27)] and got[1]["items"] == ["8"]
    assert got[2].spans == [] and [tuple(s) for s in got[3].spans] == [(1, 3)] and got[3]["items"] == ["9"]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert [tuple(r) for r in found(spark, [(1, "a b")], [])] == [(1, 2, 0, [], [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_a_plain_search(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(key, "text").collect()]
    got = queries.contaminated_documents(spark, path).collect()
    want = plain(rows("documents", "doc_id"), rows("benchmark", "item_id"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in got) == sorted((d, n, h, len(i)) for d, n, h, i in want)
    assert any(r.contaminated for r in got)
