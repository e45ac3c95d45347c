"""Corpus operators on small tables, odd rows included."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartlens.llm import archives, chat, components, langid, licences, mixing, neighbours, packing, phrases, pii, simhash
from chartlens.llm.components import connected_components
from chartlens.llm.licence_notices import NOTICES

# All texts, pages and conversations below are made up for the tests.

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and a column
    that is named like an operator's."""
    long = "the cat and the dog went home. " * 2000
    rows = [
        (1, "the cat and the dog", "en", "a", 19, "x"), (1, "the cat and the dog", "en", "a", 19, "x"),
        (2, None, "en", "a", None, None), (3, "", None, "b", 0, "y"), (None, "the dog and the cat", "en", None, 19, "z"),
        (4, long, "en", None, len(long), "x"), (5, "der hund und die katze", "de", "b", 22, "x"), (6, "12 34 !", "de", None, 7, None),
        (7, "write to ann@mail.example", None, "c", 25, "x"),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def test_components_of_random_graphs(spark):
    draw = random.Random(1)
    links = [(draw.randrange(-200, 200), draw.randrange(-200, 200)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, 5), (None, 3)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        if a is not None and a != b:
            root[max(find(a), find(b))] = min(find(a), find(b))
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted((x, find(x)) for x in root)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_link_between_fingerprints_is_found(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1}
    for p in list(prints)[:100]:  # neighbours at every distance near the limit
        for bits in range(1, 5):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), distance).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_near_duplicate_groups(docs, no_docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([1, 1, 2, 3, None, 4, 5, 6, 7])
    empty = {r["doc_id"]: r for r in rows if r["doc_id"] in (2, 3)}
    assert all(r["fingerprint"] == "0" * 16 and r["component_id"] == 2 for r in empty.values())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 2, None, 4, 5, 6, 7])
    assert simhash.near_duplicate_groups(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0


def test_texts_under_one_id_are_kept_apart(spark):
    one, other = "the quick brown fox jumps over the lazy dog", "many rivers flow slowly to the northern sea"
    rows = [(5, one), (5, other), (5, one), (7, one), (None, other), (None, "a third text about nothing at all"), (None, None), (9, "")]
    found = simhash.drop_near_duplicates(spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row_key int"))
    assert found.columns == ["doc_id", "text", "row_key"]
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, rows[5][1]), (5, other), (5, one), (9, "")]


def test_language_prediction_over_a_table(docs, no_docs):
    trees = langid.train_context_trees(docs)
    rows = langid.predict_language(docs, trees).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == {1: "en", 2: "und", 3: "und", None: "en", 4: "en", 5: "de", 6: "und", 7: rows[-1]["lang_pred"]}
    assert all(0 <= r["score"] <= 1 for r in rows)  # replaces the column of that name
    nothing = langid.train_context_trees(no_docs)
    assert {r["lang_pred"] for r in langid.predict_language(docs, nothing).collect()} == {"und"}
    assert langid.predict_language(no_docs, trees).count() == 0


def test_personal_data_over_a_table(docs, no_docs):
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data_spans(docs).collect()}
    assert [tuple(s) for s in found[7]] == [("email", 9, 25)] and not any(v for k, v in found.items() if k != 7)
    clean = pii.redact_personal_data(docs)
    assert clean.columns == docs.columns and clean.where("doc_id = 7").first()["n_chars"] == len("write to [EMAIL]")
    assert clean.where("doc_id <> 7 or doc_id is null").exceptAll(docs).count() == 0
    assert pii.redact_personal_data(no_docs).count() == 0


def test_fingerprints_over_a_table(docs, no_docs):
    made = phrases.add_phrase_fingerprints(docs, {"score": "text"})
    same = made.select("doc_id", phrases.likeness(F.col("score"), F.col("score")).alias("near")).collect()
    assert len(same) == 9 and all(r["near"] == 1 for r in same)
    assert phrases.add_phrase_fingerprints(no_docs, {"f": "text"}).count() == 0


def test_targets_share_the_total_up_to_their_limits(spark):
    def shared_in_rounds(sizes, weights):
        targets, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
        while free:
            unit = left / sum(weights[s] for s in free)
            over = {s for s in free if unit * weights[s] > 3 * sizes[s]}
            if not over:
                return targets | {s: unit * weights[s] for s in free}
            targets |= {s: 3.0 * sizes[s] for s in over}
            left -= sum(3.0 * sizes[s] for s in over)
            free -= over
        return targets

    draw = random.Random(2)
    for _ in range(5):
        sizes = {f"s{i}": draw.choice([0, 1, 10, 100, 5000]) for i in range(9)}
        weights = {s: draw.choice([5.0, 2.0, 1.0]) for s in sizes}
        table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size bigint, weight double")
        got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
        assert got == pytest.approx(shared_in_rounds(sizes, weights))


def test_mixing_over_a_table(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i % 40), "en", f"s{i % 4}" if i % 3 else None, 1, None) for i in range(3000)]
    many = spark.createDataFrame(rows, DOC_SCHEMA)
    plan = mixing.mixing_plan(many)
    sums = plan.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for r in sums.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02) and r["most"] <= 3
    assert sorted(mixing.mix_sources(many).collect()) == sorted(mixing.mix_sources(many.repartition(7)).collect())
    assert mixing.mixing_plan(docs).count() == 9 and mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_packing_over_a_table(docs, no_docs):
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity=256).collect()
    tokens = packing.WordTokens(packing.default_tokenizer())
    own = defaultdict(list)
    for r in rows:
        own[r["doc_id"]].append(r)
    for doc in docs.where("doc_id > 1").collect():
        pieces = sorted(own[doc["doc_id"]], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in pieces) == tokens.encode(doc["text"]) + b"\2\0\0\0"
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == list(np.cumsum([0, *[p[1] for p in parts]])[:-1])
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_vector_search_finds_the_nearest(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(6000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:200] = x[100]  # copies
    table = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (None, x[0].tolist()), (5, table[5][1])]
    vectors = spark.createDataFrame(table + odd, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    exact = np.array([v for _, v in table], np.float64)
    hits = 0
    for q in range(0, 6000, 100):
        score = exact @ exact[q]
        want = [i for i in np.lexsort((np.arange(6000), -score)) if i != q][:10]
        hits += len(set(want) & set(got[q]))
    assert len(got) == 60 and hits >= 0.9 * 600
    assert got[100] == list(range(101, 111))
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vector_search_reaches_groups_of_near_copies(spark):
    draw = np.random.default_rng(5)
    sizes = [20, 25, 50, 100, 200] * 10
    x = np.repeat(draw.normal(size=(len(sizes), 32)), sizes, axis=0)
    x += 0.02 * draw.normal(size=x.shape)
    x = draw.permutation(x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    got = defaultdict(set)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got[r["query_id"]].add(r["vec_id"])
    exact, recall = x.astype(np.float64), []
    for q in range(0, len(x), 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        recall.append(len(got[q] & set(np.argsort(-score)[:20].tolist())) / 20)
    assert np.mean(recall) >= 0.9


def test_chat_examples_restore_every_conversation(spark):
    marks = [r"\### Assistant: </turn> ok", "#####", "\\", "</turn>\n### user: x", ": ", "", None, "ü漢"]
    draw = random.Random(3)
    turns = [(c if c else None, t, draw.choice(["user", "assistant", "assistant", "system", ": a:\\", None]), draw.choice(marks)) for c in range(40) for t in range(c % 9 + 1)]
    turns += [(50, None, "user", "a"), (50, 1, "assistant", "b"), (50, 1, "assistant", "b")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn bigint, role string, text string, example int")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.chat_examples(table)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    own = defaultdict(list)
    for c, t, role, text in turns:
        own[c].append((-1 if t is None else t, role or "", text or ""))
    assert len(got) == len(own)
    for c, rows in own.items():
        rows.sort()
        learned = "".join(text for _, role, text in rows if role == "assistant")
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(rows), sha("".join(f"{r}\n{t}\n" for _, r, t in rows)))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))
    assert chat.chat_examples(table.limit(0)).count() == 0


def _arc(version, records):
    names = b"URL IP-address Archive-date Content-type Archive-length\n"
    middle = b"" if version == 1 else b" 200 - - 0 x.arc"
    about = b"%d 0 test\n%s" % (version, names)
    out = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain%s %d\n%s\n" % (middle, len(about), about)
    for address, body in records:
        out += b"%s 1.2.3.4 20200102030405 text/html; charset=x%s %d\n%s\n" % (address, middle, len(body), body)
    return out


def test_archives_are_converted_whole(spark, scratch):
    import gzip
    import os

    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    page = b"<p>" + bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.1\r\n\r\n\n\n"  # any bytes, marks of the formats included
    os.makedirs(f"{scratch}/arc")
    for version, records in ((1, [(b"http://a/1", http + page), (b"http://a/2", page), (b"http://a/3", http)]), (2, [(b"http://a/0", http + page), (b"http://a/4", b"short")])):
        with gzip.open(f"{scratch}/arc/v{version}.arc.gz", "wb") as f:
            f.write(_arc(version, records))
    archives.arc_to_warc(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = {r["target_uri"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(rows) == 5
    assert rows["http://a/0"]["record_type"] == "response" and bytes(rows["http://a/0"]["payload"]) == page
    for uri in ("http://a/1", "http://a/2"):
        assert (rows[uri]["record_type"], rows[uri]["refers_to"], rows[uri]["payload_bytes"]) == ("revisit", "http://a/0", len(page))
        assert rows[uri]["payload_digest"] == hashlib.sha256(page).hexdigest()
    assert bytes(rows["http://a/3"]["payload"]) == b"" and bytes(rows["http://a/4"]["payload"]) == b"short"
    assert rows["http://a/4"]["date"] == "2020-01-02T03:04:05Z"


def test_broken_archives_are_reported():
    batch = lambda data: iter([pa.RecordBatch.from_pydict({"file": ["f"] * len(data), "line": pa.array(data, pa.binary())})])
    good = _arc(1, [(b"u", b"x\ny")]).split(b"\n")
    assert [r["body"] for r in archives._records(batch(good), b"\n", archives._parse_arc)] == [b"x\ny"]
    with pytest.raises(archives.ArchiveError):
        list(archives._records(batch(good[:-2]), b"\n", archives._parse_arc))
    with pytest.raises(archives.ArchiveError):
        list(archives._records(batch([b"no header"]), b"\n", archives._parse_arc))


def test_licence_notices_are_found(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choices(["ta", "ri", "on", "es", "lu"], k=draw.randint(1, 4)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    plain = [(1000 + i, sentence(30)) for i in range(200)]
    notices = [(i, f"{sentence(9)}\n{texts[0]}\n{sentence(9)}") for i, texts in enumerate(NOTICES.values())]
    others = [(500, "The license of the taxi driver was lost."), (501, None), (502, ""), (503, sentence(20) + " copyright " + sentence(20))]
    table = spark.createDataFrame(plain + notices + others, "doc_id bigint, text string")
    model = licences.train_licence_model(table)
    found = licences.find_licences(table, model).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(i, 1, family) for i, family in enumerate(NOTICES)}
    assert licences.find_licences(table.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up sentences, and a licence model trained among them."""
    draw = random.Random(13)
    word = lambda: "".join(draw.choices(["ta", "ri", "on", "es", "lu", "mo", "ken"], k=draw.randint(1, 4)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    return sentence, licences.train_licence_model(spark.createDataFrame([(sentence(80),) for _ in range(1500)], "text string"))


def test_licence_notices_amid_long_paragraphs_are_found(spark, prose):
    sentence, model = prose
    cases = [(family, text) for family, texts in NOTICES.items() for text in texts]
    table = spark.createDataFrame([(i, f"{sentence(100)} {text} {sentence(100)}") for i, (_, text) in enumerate(cases)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(table, model).collect()}
    assert {text: found.get(i) for i, (_, text) in enumerate(cases)} == {text: family for family, text in cases}


def test_short_licence_declarations_are_found(spark, prose):
    sentence, model = prose
    cases = {
        "Released under the GPLv3.": "gpl", "Distributed under the LGPL, version 2.1.": "lgpl", "Released under MPL 2.0.": "mpl",
        "Available under the terms of Apache 2.0.": "apache", "License: MIT": "mit", "MIT License": "mit", '"license": "MIT"': "mit",
        "Licensed under BSD": "bsd", "Students at MIT built a small robot.": None, "The Apache helicopter landed behind the base.": None,
    }
    texts = [*cases, *(f"{sentence(40)} {text} {sentence(40)}" for text in cases)]
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model).collect()}
    assert {text: found.get(i) for i, text in enumerate(texts)} == dict(zip(texts, [*cases.values()] * 2))


def test_licence_notices_of_more_families_and_wrapped_lines(spark, prose):
    sentence, model = prose
    cases = {
        "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
        "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.": ["apache"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted.": ["isc"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["epl"],
        "Licensed under the EUPL, Version 1.2 or later": ["eupl"],
        "Released under the GNU Affero General Public License, version 3.": ["agpl"],
        "Dieses Programm steht unter der GNU General Public License.": ["gpl"],
        "License: MIT\nLicense: Apache 2.0": ["mit", "apache"],
        "The recording is not in the public domain.": [],
        "We chose not to release it under the MIT License.": [],
        "The MIT License is much shorter than the Apache License.": [],
    }
    table = spark.createDataFrame([(i, text, i) for i, text in enumerate(cases)], "doc_id bigint, text string, probability int")
    found = licences.find_licences(table, model).orderBy("doc_id", "paragraph").collect()
    assert {text: [r["family"] for r in found if r["doc_id"] == i] for i, text in enumerate(cases)} == cases


def test_licence_scan_leaves_out_only_what_no_notice_confirms(spark):
    draw, rows = random.Random(14), []
    for notice in licences._known_notices():
        for _ in range(3):
            parts = draw.sample(notice["parts"], notice["least"])
            rows.append(("\n".join(["Ta", *(p.upper().replace(" ", " - ") for p in parts), "ri"]),))
    table = spark.createDataFrame([*rows, ("Students met in the park.",)], "text string")
    assert table.where(~licences.confirmable(F.col("text"))).collect() == [("Students met in the park.",)]


def test_licence_scan_of_odd_rows(spark, prose):
    sentence, model = prose
    notice = "Released under the MIT License."
    rows = [(1, notice), (1, notice), (None, notice), (2, None), (3, ""), (4, "\n\n \n"), (5, f"{sentence(30000)} {notice} {sentence(30000)}")]
    found = licences.find_licences(spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, family string, words string"), model)
    assert sorted((r["doc_id"] or 0, r["family"]) for r in found.collect()) == [(0, "mit"), (1, "mit"), (1, "mit"), (5, "mit")]


def test_each_step_of_the_components_joins_once(spark, monkeypatch):
    plans, staged = [], components.staged
    monkeypatch.setattr(components, "staged", lambda df, name: plans.append(df._jdf.queryExecution().analyzed().toString()) or staged(df, name))
    chain = spark.createDataFrame([(i, i + 1) for i in range(9)], "a bigint, b bigint")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(10)}
    assert max(plan.count("Join ") for plan in plans) == 1
