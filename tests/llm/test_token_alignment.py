"""Token alignment against plain tokenisation and a comparison of all byte ranges."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chartlens.llm import token_alignment

# All texts below are made up for the tests.
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def spelled(ids, tokens):
    """Tokens as (id, first byte, end)."""
    at, out = 0, []
    for i, token in zip(ids, tokens):
        out.append((i, at, at + len(token)))
        at += len(token)
    return out, b"".join(tokens)


def plain(text, a, b):
    """Tokens of both, groups and links of a text, from whole tokenised texts."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as they are
    byte = {chr(c): c for c in shown} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in shown)}
    found = a.encode(" " + text, add_special_tokens=False) if text else None
    if not found:
        return [], [], "", []
    left, spelled_a = spelled(found.ids, [bytes(byte[c] for c in token) for token in found.tokens])
    ids = b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    right, spelled_b = spelled(ids, pieces)
    if not spelled_a == spelled_b == (" " + text).encode():
        return [], [], "", []
    cuts = [0, *sorted({e for _, _, e in left} & {e for _, _, e in right})]
    within = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
    groups = ";".join(f"{within(left, lo, hi)}|{within(right, lo, hi)}" for lo, hi in zip(cuts, cuts[1:]))
    return left, right, groups, [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]


def expected(docs, tokenizers):
    found = [(doc_id, *plain(text, *tokenizers)) for doc_id, text in docs]
    times = Counter(link for *_, links in found for link in links)
    highest = Counter()
    for (_, j), n in times.items():
        highest[j] = max(highest[j], n)
    return sorted([
        (doc_id, len(left), len(right), groups.count("|"), len(links),
         sum(times[k] == highest[k[1]] for k in links), sum(times[k] for k in links), groups)
        for doc_id, left, right, groups, links in found
    ], key=str)


PARTS = ["the", "Band", "it's", "é", "中文字", "  ", " ", " ", " ", "\n", "\n\n", "\t", "\x85", "\x00", " ", "▁", "<s>", "<|endoftext|>", "12", "?!", "🔥", "<0x41>", "ﬁ", "unbelievably"]


@pytest.mark.parametrize("pairs_at_once", [1 << 22, 50])
def test_alignment_equals_a_comparison_of_all_bytes(spark, tokenizers, pairs_at_once):
    draw = random.Random(2)
    docs = [(i, "".join(draw.choices(PARTS, k=draw.randint(1, 25)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " "), (203, "the band " * 400), (3, "twice"), (3, "twice"), (None, "no id")]
    df = spark.createDataFrame([(*d, "a clashing column") for d in docs], "doc_id bigint, text string, groups string").repartition(3)
    got = token_alignment.align_documents(df, *FILES, pairs_at_once=pairs_at_once).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, tokenizers)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_documents(df, *FILES).collect() == []
    df = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in token_alignment.align_documents(df, *FILES).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
