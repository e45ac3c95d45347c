"""Row-level text operators against plain, slow versions of the same rules."""

import os
import random
import re
import struct

import numpy as np
import pytest

from chartlens.llm import langid, packing, phrases, pii

# All texts below are made up for the tests.


def plain_spans(text):
    """The four base kinds, straight from their patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), i, (kind, m.start(), m.end())) for i, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return [span for _, _, span in sorted(found)]


def test_personal_data_matches_the_patterns():
    draw = random.Random(3)
    parts = ["a", "@", ".", "-", "1", "25", "256", "+", "(", ")", " ", "%", "b.c", "4111111111111111", ":", "1.2.3.4", "é"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 22)))
        assert [s for s in pii.find_personal_data(text) if s[0] in pii.BASE_KINDS] == plain_spans(text), text


def test_further_kinds_are_checked():
    found = lambda text: [(k, text[a:b]) for k, a, b in pii.find_personal_data(text) if k not in pii.BASE_KINDS]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 ok") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("IBAN: GB83 WEST 1234 5698 7654 32 ok") == []
    assert found("see http://ann:pw1@host.example/x") == [("login", "ann:pw1")]
    assert found('token = "0123456789abcdef0123"') == [("secret", "0123456789abcdef0123")]
    assert found("the token was lost on the way home") == []


@pytest.mark.parametrize(("text", "values"), [  # made-up credentials and published sample account numbers
    ("password: hunter2024", ["hunter2024"]), ('password = "S3cret-Pass99"', ["S3cret-Pass99"]), ("Password: a$b!c, then", ["a$b!c"]),
    ('{"password": "correct horse"}', ["correct horse"]), ("secret='x9%(]y'", ["x9%(]y"]), ("PASSWORD=pa55;word!", ["pa55;word!"]),
    ("password: required. See page 12", []), ("Lost password: https://a.example/r/12", []), ("the secret: nobody knew!", []), ('password: "abc123', ["abc123"]),
    ("IBAN is DE89370400440532013000", ["DE89370400440532013000"]), ("IBAN number: DE89 3704 0044 0532 0130 00.", ["DE89 3704 0044 0532 0130 00"]),
    ("IBAN of the account:\nAT61 1904 3002 3457 3201 BIC", ["AT61 1904 3002 3457 3201"]),
    ("IBANs: DE89370400440532013000 and GB82WEST12345698765432", ["DE89370400440532013000", "GB82WEST12345698765432"]),
    ("IBAN is DE88370400440532013000", []),
])
def test_passwords_and_account_numbers_after_their_names(text, values):
    assert [text[a:b] for k, a, b in pii.find_personal_data(text) if k in ("iban", "secret")] == values


@pytest.mark.parametrize("text", [None, "", "9" * 200_000, "a" * 200_000 + "@", "256." * 50_000, "+1" + " " * 100_000])
def test_personal_data_in_odd_texts(text):
    assert pii.find_personal_data(text) == []


def test_redaction_joins_overlapping_spans():
    text = "write to x@y.org or +1 (377) 555-0271."
    assert pii.redact(text, pii.find_personal_data(text)) == "write to [EMAIL] or [PHONE]."
    assert pii.redact("abcdef", [("ip", 1, 4), ("card", 2, 5)]) == "a[IP]f"
    assert pii.redact(None, []) is None


def test_phrases_are_the_shortest_new_ones():
    def plain(text):
        known, at = set(), 0
        for end in range(1, len(text) + 1):
            if text[at:end] not in known:
                known.add(text[at:end])
                at = end
        return known

    draw = random.Random(5)
    for size in (0, 1, 5, 300, 3000):
        text = "".join(draw.choices("abé 漢", k=size))
        lengths = phrases.phrase_lengths(text)
        ends = np.cumsum(lengths, dtype=int)
        assert {text[e - n : e] for e, n in zip(ends, lengths)} == plain(text)


def test_signatures_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    draw = random.Random(6)
    texts = [None, "", "x", *("".join(draw.choices("abcdef ", k=n)) for n in (10, 500, 5000, 40_000))]
    together = phrases.signatures(texts)
    alone = np.concatenate([phrases.signatures([t]) for t in texts])
    assert (together == alone).all()
    monkeypatch.setattr(phrases, "BLOCK", 100)
    assert (phrases.signatures(texts) == alone).all()
    assert not together[0].any() and not together[1].any()


def slow_bits(counts, text):
    """The code length of ``text`` by the definition, one byte at a time."""
    data, total = langid.START + text, 0.0
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            context = int.from_bytes(data[i - order : i], "big")
            after = {b: counts[order][context << 8 | b] for b in range(256) if context << 8 | b in counts[order]}
            if not after:
                continue
            seen = sum(after.values())
            if data[i] in after:
                total += np.log2((seen + len(after)) / after[data[i]])
                break
            total += np.log2((seen + len(after)) / len(after))
        else:
            total += 8
    return total


@pytest.fixture(scope="module")
def trees():
    texts = {"aa": [b"the cat and the dog", b"that then", b"the end\n"], "bb": [b"der hund und die katze", "über die".encode(), b"und der"]}
    counts = {}
    for lang, own in texts.items():
        counts[lang] = []
        for size in range(1, 5):
            codes, n = langid._grams(own, size)
            counts[lang].append((codes.astype(np.int64), n.astype(np.int64)))
    return langid._freeze(counts, 1 << 15), {k: [dict(zip(c.tolist(), n.tolist())) for c, n in v] for k, v in counts.items()}


def test_code_lengths_are_exact(trees, monkeypatch):
    model, counts = trees
    texts = [b"the hund", b"", b"x", "ü 漢".encode(), b"und the " * 40]
    want = np.array([[slow_bits(counts[lang], t) for lang in model.languages] for t in texts])
    np.testing.assert_allclose(model.bits(texts), want, rtol=1e-5)
    monkeypatch.setattr(langid, "BLOCK", 7)  # texts in many pieces
    np.testing.assert_allclose(model.bits(texts), want, rtol=1e-5)


def test_language_of_odd_texts(trees):
    names, score = langid.classify(trees[0], [None, b"", b"123 !", b"the dog", b"und die"])
    assert names == ["und", "und", "und", "aa", "bb"]
    assert (score[:3] == 0).all() and (score[3:] > 0.5).all()


def test_best_fill_is_the_best_subset_sum():
    from collections import Counter
    from itertools import product

    draw = random.Random(7)
    for _ in range(300):
        counts = Counter(draw.choices(range(1, 40), k=draw.randint(0, 6)))
        room = draw.randint(0, 90)
        lengths = sorted(counts)
        picked = packing.best_fill(lengths, counts, room)
        sums = [sum(n * k for n, k in zip(lengths, take)) for take in product(*(range(counts[n] + 1) for n in lengths))]
        assert all(picked[n] <= counts[n] for n in picked)
        assert sum(n * k for n, k in picked.items()) == max(s for s in sums if s <= room)


def test_packed_rests_are_whole_and_need_no_padding():
    draw = random.Random(8)
    rests = [(row, 0, draw.randint(1, 63)) for row in range(200)]
    groups = packing.pack_rests(rests, 64)
    sizes = [sum(p[2] for p in g) for g in groups]
    assert all(s == 64 or s & (s - 1) == 0 for s in sizes)
    pieces = sorted(p for g in groups for p in g)
    for row, _, length in rests:
        own = [p for p in pieces if p[0] == row]
        assert [p[1] for p in own] == list(np.cumsum([0, *[p[2] for p in own]])[:-1]) and sum(p[2] for p in own) == length


@pytest.mark.parametrize("lengths", [[3001] * 1000 + [150 + 7 * i % 3900 for i in range(2000)], [2100 + 19 * i % 1900 for i in range(1000)]])
def test_all_but_the_last_rests_fill_whole_sequences(lengths):
    sizes = [sum(p[2] for p in g) for g in packing.pack_rests([(row, 0, n) for row, n in enumerate(lengths)], 4096)]
    full, left = divmod(sum(lengths), 4096)
    assert sizes.count(4096) == full and len(sizes) == full + left.bit_count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_remembered_words_give_the_tokenizers_ids():
    tokens = packing.WordTokens(packing.default_tokenizer())
    draw = random.Random(9)
    signs = " \n\t\x85\xa0'''stremvld.,!?-5²½µªßÀàÿXYZabc\x1c\\\"#€ñḱΣ"
    texts = ["", "<|endoftext|> a", "it's 25's!'s", *("".join(draw.choices(signs[: -4 if i % 4 else None], k=30)) for i in range(3000))]
    want = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [tokens.encode(t) for t in texts] == want
    assert tokens.encode(None) == b""


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_training_documents_have_the_smallest_hashes(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 50 = 0, 'rare', 'common') as lang")
    got = {r[0] for r in langid.training_ids(docs, 700).collect()}
    rows = docs.selectExpr("doc_id", "lang", "xxhash64(doc_id) as h").orderBy("h").collect()
    want = [[r.doc_id for r in rows if r.lang == lang][:700] for lang in ("rare", "common")]
    assert got == {i for ids in want for i in ids} and len(got) == 1300
