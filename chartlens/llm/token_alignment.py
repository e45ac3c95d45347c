"""Align the tokens that two tokenizers make of the same texts, byte for byte.

Both cut a text into tokens that follow each other without gaps.  Where a token of
each ends at the same byte, one group of tokens ends and the next begins; within a
group, every token is linked to those of the other tokenizer that it shares bytes
with.  How often two ids are linked in the whole corpus tells which belong together.

Neither tokenizer joins a word with the space or line break before it to what comes
earlier, so texts are cut there, and each distinct stretch of a lot of documents is
tokenised and aligned only once.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import staged

#: Characters of text that a task holds before it aligns them.
LOT_CHARS = 1 << 21
#: Stretches that are aligned at once.
ALIGNED_STRETCHES = 1 << 14
#: Pairs of linked ids whose counts are sent to the executors at once: 96 MB.
PAIRS_AT_ONCE = 1 << 22
#: Documents that are handed on together, as their groups are several times as long as their texts.
DOCS_AT_ONCE = 1 << 8

#: Stretches that are tokenised in one go.
RUN_STRETCHES = 1 << 12

_STRETCH = re.compile(r"(?<=\S)(?=[ \n]\S)")
_LOOSE_SPACE = re.compile(r"\s\s|\s\Z|\x00")
_RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenPair:
    """A byte-level BPE (A, a file of ranks) and a sentencepiece model with byte
    fallback (B).  Both see a text with a space before it."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=_RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        #: Every id as text with each of the signs that may follow it.
        self.names = np.array([f"{i}{sign}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for sign in ",|;"], object)

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that begins with a space or line break, or none if the tokens
        of B don't spell it.  An ``x`` stands before it, as a word would."""
        a, b = self.a.encode_ordinary("x" + text)[1:], self.b.encode("x" + text)[1:]
        return (a, b) if b"".join(map(self.b_bytes.__getitem__, b)) == text.encode() else None


@lru_cache(maxsize=1)
def token_pair(ranks_path: str, model_path: str) -> TokenPair:
    """One copy of both vocabularies for all tasks of a Python worker."""
    return TokenPair(ranks_path, model_path)


def cut_stretches(text: str) -> list[str]:
    """A text, with a space before it, cut before each space or line break that stands
    alone between two words."""
    text = " " + text
    if _LOOSE_SPACE.search(text):
        return _STRETCH.split(text)
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")[1:]


def _runs(stretches: list[str]) -> Iterator[list[str]]:
    """Neighbours that can be tokenised together.  Those with white space at an end, or
    more than one at the start, stand alone."""
    alone = [i for i, s in enumerate(stretches) if s[1:2].isspace() or s[-1].isspace()]
    begin = 0
    for stop in [*alone, len(stretches)]:
        for i in range(begin, stop, RUN_STRETCHES):
            yield stretches[i : min(stop, i + RUN_STRETCHES)]
        if stop < len(stretches):
            yield stretches[stop : stop + 1]
        begin = stop + 1


def _encoded(pair: TokenPair, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids by A and by B of all stretches in a row, the bytes of each stretch, and which
    of them B spells otherwise: these have no tokens and no bytes."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes, broken = [], []
    for run in _runs(stretches):
        found = [pair.encode("".join(run))]
        if found[0] is None and len(run) > 1:
            found = [pair.encode(stretch) for stretch in run]
        for ids in filter(None, found):
            a.append(np.array(ids[0], np.int64))
            b.append(np.array(ids[1], np.int64))
        lost = [ids is None for ids in found] if len(found) == len(run) else [False] * len(run)
        sizes += [0 if none else len(stretch.encode()) for none, stretch in zip(lost, run)]
        broken += lost
    return np.concatenate(a), np.concatenate(b), np.array(sizes, np.int64), np.array(broken, bool)


def align_stretches(pair: TokenPair, stretches: list[str]) -> dict[str, np.ndarray]:
    """For each stretch: its groups as text (``groups``), numbers of tokens and groups,
    and whether it is ``broken``; and all ``links`` as numbers made of both ids, with
    the stretch each belongs to (``owner``)."""
    a, b, sizes, broken = _encoded(pair, stretches)
    edges = np.cumsum(sizes)
    ends = [np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])]
    starts = [ends[0] - pair.a_sizes[a], ends[1] - pair.b_sizes[b]]
    owners = [np.searchsorted(edges, s, "right") for s in starts]

    start, end, ids = np.concatenate(starts), np.concatenate(ends), np.concatenate([a, b])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens)

    # Groups as text: ids in order, each with the sign that separates it from the next.
    line = np.lexsort((start, side, group))
    sign = np.full(len(line), 2)
    sign[:-1] = np.where(group[line][1:] != group[line][:-1], 2, side[line][1:] != side[line][:-1])
    names = pair.names[3 * ids[line] + sign].tolist()
    n_a, n_b = (np.bincount(o, minlength=len(stretches)) for o in owners)
    cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = np.array(["".join(names[i:j])[:-1] for i, j in zip(cuts, cuts[1:])], object)

    # The tokens of B that share bytes with each one of A stand side by side.
    first, last = np.searchsorted(ends[1], starts[0], "right"), np.searchsorted(starts[1], ends[0], "left")
    width = last - first
    partner = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    return {
        "groups": groups, "broken": broken, "n_a": n_a, "n_b": n_b,
        "n_groups": np.bincount(np.concatenate(owners)[order][opens], minlength=len(stretches)),
        "links": np.repeat(a, width) << 32 | b[partner], "owner": np.repeat(owners[0], width),
    }


NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


class Lot(NamedTuple):
    """Documents that a task aligns together, each as the numbers of its stretches, and
    what ``align_stretches`` found for these."""

    keys: list[tuple]
    bodies: list[np.ndarray]
    found: dict[str, np.ndarray]


def _lot(pair: TokenPair, keys: list[tuple], bodies: list[np.ndarray], stretches: list[str]) -> Lot:
    parts = []
    for i in range(0, len(stretches) or 1, ALIGNED_STRETCHES):
        parts.append(align_stretches(pair, stretches[i : i + ALIGNED_STRETCHES]))
        parts[-1]["owner"] += i
    found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    found["n_links"] = np.bincount(found["owner"], minlength=len(found["broken"]))
    return Lot(keys, [np.empty(0, np.int32) if found["broken"][body].any() else body for body in bodies], found)


def _lots(pair: TokenPair, batches: Iterator[pa.RecordBatch]) -> Iterator[Lot]:
    """Lots of the rows ``row, doc_id, text``."""
    keys, bodies, held = [], [], 0
    known = defaultdict(count().__next__)
    for batch in batches:
        for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            own = cut_stretches(text) if text else []
            keys.append((row, doc_id))
            bodies.append(np.fromiter(map(known.__getitem__, own), np.int32, len(own)))
            held += len(text or "")
            if held >= LOT_CHARS:
                yield _lot(pair, keys, bodies, list(known))
                keys, bodies, held = [], [], 0
                known = defaultdict(count().__next__)
    if keys:
        yield _lot(pair, keys, bodies, list(known))


def linked_ids(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """How often the corpus links each pair of ids (``pair``: that of A in the upper 32
    bits, that of B in the lower): ``pair, times, best``.  ``best`` is 1 where no other
    id of A is linked to the same id of B more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bodies, found in _lots(token_pair(ranks_path, model_path), batches):
            used = np.bincount(np.concatenate(bodies), minlength=len(found["broken"]))
            pairs, place = np.unique(found["links"], return_inverse=True)
            times = np.bincount(place, used[found["owner"]], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    counts = docs.mapInArrow(run, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times")).where("times > 0")
    highest = F.max("times").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return counts.withColumn("best", (F.col("times") == highest).cast("long"))


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    upto = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return upto[ends] - upto[ends - lengths]


def _scored(docs: DataFrame, ranks_path: str, model_path: str, counts: pa.Table, first: bool) -> DataFrame:
    """A row for each document with what its links to the pairs in ``counts`` add, and
    the rest of its values only if this is the ``first`` part of all pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    sent = docs.sparkSession.sparkContext.broadcast([counts[n].to_numpy()[order] for n in ("pair", "times", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = sent.value
        for keys, bodies, found in _lots(token_pair(ranks_path, model_path), batches):
            at = np.minimum(np.searchsorted(known, found["links"]), max(len(known) - 1, 0))
            here = known[at] == found["links"] if len(known) else np.zeros(len(at), bool)
            linked = [np.bincount(found["owner"][here], values[at[here]], len(found["broken"])).astype(np.int64) for values in (best, times)]
            of_stretch = np.column_stack([*[found[name] * first for name in NUMBERS], *linked])
            for i in range(0, len(keys), DOCS_AT_ONCE):
                own = bodies[i : i + DOCS_AT_ONCE]
                sums = _sums(of_stretch[np.concatenate(own)], np.array([len(body) for body in own]))
                groups = [";".join(found["groups"][body].tolist()) if first else "" for body in own]
                rows, doc_ids = zip(*keys[i : i + DOCS_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(doc_ids, pa.int64()), *map(pa.array, sums.T), pa.array(groups, pa.string())],
                    ["row", "doc_id", *NUMBERS, "n_best", "count_sum", "groups"],
                )

    return docs.mapInArrow(run, f"row bigint, doc_id bigint, {', '.join(f'{n} bigint' for n in NUMBERS)}, n_best bigint, count_sum bigint, groups string")


def align_documents(docs: DataFrame, ranks_path: str, model_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups``.

    ``ranks_path`` is a file of byte-level BPE ranks (A), ``model_path`` a sentencepiece
    model (B); every executor must be able to read both.  ``groups`` lists the ids of
    each group, as in ``a1,a2|b1;a3|b2,b3``.  ``n_links`` counts the pairs of tokens
    that share bytes.  A pair of ids counts as often as the corpus links it:
    ``count_sum`` adds these counts over the links of a document, and ``n_best`` is the
    number of links whose count is the highest of their id of B.

    Null and empty texts, and those that B spells otherwise, have no tokens.  A task
    holds one lot of documents of ``LOT_CHARS`` characters, or a single longer one.
    The documents are read and aligned twice, first for the counts, so nothing as large
    as their tokens is stored.  Counts go to the executors in parts of about
    ``pairs_at_once`` pairs; with more than one part the documents are aligned for each.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    counts = staged(linked_ids(docs, ranks_path, model_path), "link-counts")
    parts = max(1, -(-counts.count() // pairs_at_once))
    if parts > 1:
        docs = staged(docs, "numbered-documents")  # so that all parts mean the same rows
    part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    scored = [_scored(docs, ranks_path, model_path, counts.where(part == i).toArrow(), i == 0) for i in range(parts)]
    numbers = (*NUMBERS, "n_best", "count_sum")
    if parts == 1:
        return scored[0].select("doc_id", *numbers, "groups")
    whole = reduce(DataFrame.unionByName, scored).groupBy("row", "doc_id")
    return whole.agg(*[F.sum(n).alias(n) for n in numbers], F.max("groups").alias("groups")).select("doc_id", *numbers, "groups")
