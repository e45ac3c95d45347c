"""Lempel-Ziv phrase fingerprints.

A text is parsed as a compressor of the LZ78 family does: each phrase is the
shortest stretch that is not in the dictionary yet, and joins it.  Texts that
would compress well together have many phrases in common.  The set of phrases is
kept as a minimum-hash signature of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.staging import add_fields

#: Bins of a signature.  Each has a byte: 0 if no phrase fell into the bin.
BINS = 128
#: Characters that are hashed at once.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def phrase_lengths(text: str) -> list[int]:
    """The lengths of the phrases of ``text``, in order.  All phrases differ; what
    remains at the end and repeats one is left out."""
    known: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known[phrase] = None
            phrase = ""
    return list(map(len, known))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def phrase_hashes(text: str, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the adjoining phrases that ``text`` begins with."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
    ends = np.cumsum(lengths)
    room = max(BLOCK * 2, 1 << len(codes).bit_length())
    # A phrase's polynomial is the difference of two running sums, shifted back.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, room)[: len(codes)], dtype=np.uint64)])
    out = (sums[ends] - sums[ends - lengths]) * _powers(pow(_BASE, -1, 1 << 64), room)[ends - lengths]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Stretches of whole phrases of about ``BLOCK`` characters, with the phrases'
    lengths and the number of the text that each belongs to."""
    parts: list[str] = []
    lengths: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    held = 0
    for i, text in enumerate(texts):
        own = np.array(phrase_lengths(text or ""), np.int64)
        ends = np.cumsum(own)
        first = at = 0
        while first < len(own):
            last = max(first + 1, int(np.searchsorted(ends, at + BLOCK, "right")))
            parts.append(text[at : ends[last - 1]])
            lengths.append(own[first:last])
            owners.append(np.full(last - first, i))
            held += len(parts[-1])
            first, at = last, int(ends[last - 1])
            if held >= BLOCK:
                yield "".join(parts), np.concatenate(lengths), np.concatenate(owners)
                parts, lengths, owners, held = [], [], [], 0
    if parts:
        yield "".join(parts), np.concatenate(lengths), np.concatenate(owners)


def signatures(texts: list[str | None]) -> np.ndarray:
    """For each text the smallest hash of each bin, cut to a byte from 1 to 255; 0
    for empty bins."""
    least = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, np.uint64)
    for stretch, lengths, owners in _blocks(texts):
        hashes = phrase_hashes(stretch, lengths)
        np.minimum.at(least, owners * BINS + (hashes >> np.uint64(57)).astype(np.int64), hashes)
    short = (least * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, short).astype(np.uint8).reshape(-1, BINS)


def add_phrase_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint in hexadecimal for each text column.

    ``columns`` maps the new names to text columns.  Equal texts have equal
    fingerprints, null and empty ones that of no phrase.  Every text is read
    whole.  Columns of the new names are replaced.
    """

    def run(*texts: pa.Array) -> pa.Array:
        found = [pa.array([s.tobytes().hex() for s in signatures(column.to_pylist())], pa.string()) for column in texts]
        return pa.StructArray.from_arrays(found, names=list(columns))

    return add_fields(docs, run, dict.fromkeys(columns, "string"), *[docs[c] for c in columns.values()])


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(bytes.fromhex("".join(v.to_pylist())), np.uint8).reshape(-1, BINS) for v in (a, b))
    either = ((x > 0) | (y > 0)).sum(axis=1)
    same = ((x == y) & (x > 0)).sum(axis=1) / np.maximum(either, 1)
    # One in 255 different phrases shares a byte by chance.
    same = np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1)
    return pa.array(np.where(either == 0, 1.0, same))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases, from 0 to 1, of two fingerprint columns.
    Two texts without phrases are alike; neither column may be null."""
    return F.arrow_udf(_likeness, "double")(a, b)
