"""Language identification by prediction by partial matching (PPM).

One context tree per language predicts the next byte from up to three bytes
before it.  A byte that a context has not seen costs an escape, and the next
shorter context is asked, down to an even choice among 256 bytes.  The trees
are frozen after training, so the exact code length of a text under each
language is a sum of table entries; the language with the shortest code wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import add_fields

#: Bytes before each text, so that its first bytes have a context.
START = b"\n\n\n"
#: Bytes that are scored at once.
BLOCK = 1 << 18
UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class ContextTrees:
    """Frozen code lengths in bits for all languages.

    ``pairs``, ``triples`` and ``quads`` turn a known context and the next byte
    into a number (0: never seen).  ``costs[k]`` has the code length of a byte
    after ``k`` known bytes, by that number and language, and ``escapes[k]`` the
    price of leaving such a context.
    """

    languages: list[str]
    pairs: np.ndarray
    triples: np.ndarray
    quads: np.ndarray
    costs: list[np.ndarray]
    escapes: list[np.ndarray]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text under each language."""
        total = np.zeros((len(texts), len(self.languages)))
        parts: list[bytes] = []
        owners: list[int] = []
        held = 0
        for i, text in enumerate(texts):
            for at in range(0, len(text), BLOCK):
                before = START if at == 0 else text[at - 3 : at]
                parts.append(before + text[at : at + BLOCK])
                owners.append(i)
                held += len(parts[-1])
                if held >= BLOCK:
                    np.add.at(total, owners, self._bits_of_parts(parts))
                    parts, owners, held = [], [], 0
        if parts:
            np.add.at(total, owners, self._bits_of_parts(parts))
        return total

    def _bits_of_parts(self, parts: list[bytes]) -> np.ndarray:
        """Code lengths without the first three bytes of each part."""
        x = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
        one = x[2:-1]
        two = self.pairs[x[1:-2] << 8 | one]
        three = self.triples[self.pairs[x[:-3] << 8 | x[1:-2]] << 8 | one]
        three[three >= len(self.quads) >> 8] = 0  # seen, but without predictions
        nxt = x[3:]
        quad = self.quads[three << 8 | nxt]
        cost = self.costs[3][quad]
        rest = np.flatnonzero(quad == 0)
        if len(rest):
            cost[rest] = self._shorter(one[rest], two[rest], three[rest], nxt[rest])
        # Sums over each part's own positions; the joints between parts drop out.
        ends = np.cumsum([len(p) for p in parts])
        starts = ends - [len(p) for p in parts]
        edges = np.stack([starts, ends - 3], axis=1).ravel()
        sums = np.add.reduceat(np.concatenate([cost, np.zeros((1, cost.shape[1]), cost.dtype)]), edges, axis=0, dtype=np.float64)
        return sums[::2]

    def _shorter(self, one, two, three, nxt) -> np.ndarray:
        triple = self.triples[two << 8 | nxt]
        pair = self.pairs[one << 8 | nxt]
        cost = self.escapes[3][three] + self.costs[2][triple]
        rest = np.flatnonzero(triple == 0)
        cost[rest] = self.escapes[3][three[rest]] + self.escapes[2][two[rest]] + self.costs[1][pair[rest]]
        rest = rest[pair[rest] == 0]
        cost[rest] = (
            self.escapes[3][three[rest]] + self.escapes[2][two[rest]] + self.escapes[1][one[rest]] + self.costs[0][nxt[rest]]
        )
        return cost


def _grams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` bytes, as big-endian numbers, and their counts.
    Only runs that end inside a text count, not those in the start bytes."""
    x = np.frombuffer(b"".join(START + t for t in texts), np.uint8).astype(np.uint32)
    code = np.zeros(len(x) - 3, np.uint32)
    for back in range(size - 1, -1, -1):
        code = code << np.uint32(8) | x[3 - back : len(x) - back]
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 3) - 3
    keep = np.ones(len(code), bool)
    for back in range(3):  # the start bytes of the following texts
        keep[ends[:-1] + back] = False
    return np.unique(code[keep], return_counts=True)


def _count_batches(batches):
    """Byte runs of one to four bytes by language, summed within each batch."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        texts = batch.column("body").to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, other in zip(texts, langs) if other == lang and t]
            while own:
                block, held = [], 0
                while own and held < 8 * BLOCK:
                    block.append(own.pop())
                    held += len(block[-1])
                for size in range(1, 5):
                    codes, counts = _grams(block, size)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(codes), pa.string()), "size": pa.array(np.full(len(codes), size, np.int32)),
                         "code": pa.array(codes.astype(np.int64)), "n": pa.array(counts.astype(np.int64))}
                    )


def _freeze(counts: dict[str, list[tuple[np.ndarray, np.ndarray]]], max_contexts: int) -> ContextTrees:
    languages = sorted(counts)
    width = max(1, len(languages))
    known = [np.unique(np.concatenate([counts[lang][size][0] for lang in languages] or [np.empty(0, np.int64)])) for size in range(4)]
    for size in (3, 2, 1):  # what a run starts and ends with is known too, if only from the start bytes
        known[size - 1] = np.unique(np.concatenate([known[size - 1], known[size] >> 8, known[size] & (1 << 8 * size) - 1]))
    per_size = []
    for codes, size in zip(known, range(4)):
        table = np.zeros((len(codes), width))
        for k, lang in enumerate(languages):
            own, n = counts[lang][size]
            table[np.searchsorted(codes, own), k] = n
        per_size.append(table)
    # Only the most frequent three-byte contexts keep predictions of their own.
    if len(known[2]) > max_contexts:
        total = per_size[2].sum(axis=1)
        top = np.sort(known[2][np.argsort(-total, kind="stable")[:max_contexts]])
        inside = np.isin(known[3] >> 8, top)
        known[3], per_size[3] = known[3][inside], per_size[3][inside]
        context3 = top
    else:
        context3 = known[2]
    costs, escapes = [], []
    below = np.full((1, width), 8.0)
    for size in range(4):
        codes, n = known[size], per_size[size]
        context = codes >> 8
        heads, at = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((len(heads), width)), np.zeros((len(heads), width))
        np.add.at(total, at, n)
        np.add.at(kinds, at, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            own = np.log2((total[at] + kinds[at]) / n)
        if size:
            shorter = costs[-1][1:][np.searchsorted(known[size - 1], codes & (1 << 8 * size) - 1)]
        else:
            shorter = np.broadcast_to(below, n.shape)
        cost = np.where(n > 0, own, leave[at] + shorter)
        costs.append(np.concatenate([np.zeros((1, width)), cost]))
        escapes.append((heads, leave))
    pairs = np.zeros(1 << 16, np.int64)
    pairs[known[1]] = np.arange(1, len(known[1]) + 1)
    triples = np.zeros((len(known[1]) + 1) << 8, np.int32)
    number = pairs[known[2] >> 8] << 8 | known[2] & 255
    # Numbers of triples: contexts with predictions first, as they index the quads.
    order = np.argsort(~np.isin(known[2], context3), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    triples[number] = rank
    quads = np.zeros((len(context3) + 1) << 8, np.int32)
    of_triple = np.zeros(len(known[3]), np.int64)
    if len(known[3]):
        of_triple = rank[np.searchsorted(known[2], known[3] >> 8)].astype(np.int64)
    quads[of_triple << 8 | known[3] & 255] = np.arange(1, len(known[3]) + 1)
    byte_cost = np.tile(8.0 + escapes[0][1].sum(axis=0), (256, 1)) if len(known[0]) else np.full((256, width), 8.0)
    byte_cost[known[0]] = costs[0][1:]
    triple_cost = np.concatenate([np.zeros((1, width)), costs[2][1:][order]])

    def by_number(size: int, numbers: np.ndarray, length: int) -> np.ndarray:
        heads, leave = escapes[size]
        out = np.zeros((length, width))
        out[numbers] = leave
        return out

    leave_one = by_number(1, escapes[1][0], 256)
    leave_two = by_number(2, pairs[escapes[2][0]], len(known[1]) + 1)
    leave_three = np.zeros((len(known[2]) + 1, width))
    if len(known[3]):
        leave_three[rank[np.searchsorted(known[2], escapes[3][0])]] = escapes[3][1]
    small = lambda tables: [t.astype(np.float32) for t in tables]
    return ContextTrees(
        languages, pairs, triples, quads,
        small([byte_cost, costs[1], triple_cost, costs[3]]), small([np.zeros((1, width)), leave_one, leave_two, leave_three]),
    )


def training_ids(labelled: DataFrame, most: int) -> DataFrame:
    """The ``most`` ids of each language with the smallest hashes.

    Hashes spread evenly, so the size of a language tells below which one these lie.
    Only rows below twice that and some more are ranked, however common the language.
    """
    place = F.xxhash64("doc_id")
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))  # one row for each language
    small = labelled.select("doc_id", "lang").join(sizes, "lang").where((place / 2.0**64 + 0.5) * F.col("size") < 2 * most + 1000)
    ranked = small.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id")))
    return ranked.where(F.col("place") <= most).select("doc_id").distinct()


def train_context_trees(
    docs: DataFrame, docs_per_language: int = 2000, min_count: int = 2, max_contexts: int = 1 << 15
) -> ContextTrees:
    """Learn one context tree per value of ``lang`` from ``text``.

    At most ``docs_per_language`` documents of each language are read, chosen by
    a hash of their id; each counts with its whole text.  Rows without a text,
    language or id are left out.  Byte runs seen fewer than ``min_count`` times
    in a language are forgotten, except single bytes.  Only the model's counts
    reach the driver; their number depends on the alphabets, not on the corpus.
    """
    labelled = docs.where("text is not null and lang is not null and doc_id is not null")
    chosen = training_ids(labelled, docs_per_language)
    # Bounded by docs_per_language ids for each language.
    bodies = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", F.col("text").cast("binary").alias("body"))
    grams = (
        bodies.mapInArrow(_count_batches, "lang string, size int, code bigint, n bigint")
        .groupBy("lang", "size", "code").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 1))
    ).toArrow()
    langs, sizes = np.array(grams["lang"].to_pylist(), object), grams["size"].to_numpy()
    codes, n = grams["code"].to_numpy(), grams["n"].to_numpy()
    counts = {}
    for lang in sorted(set(langs)):
        counts[lang] = []
        for size in range(1, 5):
            own = (langs == lang) & (sizes == size)
            order_ = np.argsort(codes[own])
            counts[lang].append((codes[own][order_], n[own][order_]))
    return _freeze(counts, max_contexts)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def classify(trees: ContextTrees, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
    """The language with the shortest code for each text, and its probability when
    all languages are equally likely beforehand."""
    if not trees.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    usable = [t is not None and has_letter(t) for t in texts]
    bits = trees.bits([t if u else b"" for t, u in zip(texts, usable)])
    best = bits.argmin(axis=1)
    odds = np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits))
    score = np.where(usable, 1 / odds.sum(axis=1), 0.0)
    return [trees.languages[b] if u else UNKNOWN for b, u in zip(best, usable)], score


def predict_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text alone.

    A null text, and one without any letter, gets ``und`` and 0.  Equal code
    lengths go to the language that comes first by name.  Columns of these two
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(texts: pa.Array) -> pa.Array:
        langs, score = classify(shared.value, texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], names=["lang_pred", "score"])

    return add_fields(docs, run, {"lang_pred": "string", "score": "double"}, docs[text].cast("binary"))
