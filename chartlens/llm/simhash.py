"""SimHash near-duplicate grouping with covering-code anchors.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set.  Two fingerprints link when few bits differ.  Links are found by
anchors: the lowest 46 bits are read as two words of 23 bits, and the words of
the perfect Golay code (covering radius 3) serve as anchors of either.  Each
fingerprint has one home, the pair of code words nearest to it.  It is also
copied to every anchor within the covering radius plus the allowed distance,
which holds the home of any fingerprint that it can link to.  Fingerprints are
compared only where a home and a copy meet.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.components import connected_components
from chartlens.llm.staging import free_name, staged

HASH_SEED = 42
CODE_BITS = 23
CODE_RADIUS = 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of one UTF-8 text; 0 without any word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _simhashes(texts: pa.Array, shingle: int) -> pa.Array:
    found = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
    return pa.array(found.view(np.int64))


def simhash_column(text, shingle: int = 3):
    """A bigint column whose 64 bits are the SimHash of the string column ``text``."""
    return F.arrow_udf(lambda texts: _simhashes(texts, shingle), "bigint")(F.col(text).cast("binary"))


@lru_cache(maxsize=None)
def _cosets(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: error patterns up to radius + distance, and by how much each
    exceeds the radius (a large number where a row has no more patterns).  The
    last array holds the syndrome of each single bit."""
    unit = np.zeros(CODE_BITS, np.int64)
    for bit in range(CODE_BITS):
        rest = 1 << bit
        for top in range(bit, 10, -1):
            if rest >> top & 1:
                rest ^= GENERATOR << (top - 11)
        unit[bit] = rest
    rows: list[list[tuple[int, int]]] = [[] for _ in range(1 << 11)]
    for weight in range(CODE_RADIUS + distance + 1):
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = pattern = 0
            for b in bits:
                syndrome ^= int(unit[b])
                pattern |= 1 << b
            rows[syndrome].append((pattern, max(0, weight - CODE_RADIUS)))
    width = max(map(len, rows))
    patterns, excess = np.zeros((1 << 11, width), np.int64), np.full((1 << 11, width), 99, np.int64)
    for s, row in enumerate(rows):
        patterns[s, : len(row)], excess[s, : len(row)] = np.array(row).T
    return patterns, excess, unit


def _near_words(words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    patterns, excess, unit = _cosets(distance)
    syndromes = np.zeros(len(words), np.int64)
    for bit in range(CODE_BITS):
        syndromes ^= (words >> bit & 1) * unit[bit]
    return words[:, None] ^ patterns[syndromes], excess[syndromes]


def anchors(fingerprints: np.ndarray, distance: int) -> list[np.ndarray]:
    """For each fingerprint every anchor in reach; with distance 0, only its home."""
    out = []
    for i in range(0, len(fingerprints), 4096):
        part = fingerprints[i : i + 4096]
        low, low_over = _near_words(part & (1 << CODE_BITS) - 1, distance)
        high, high_over = _near_words(part >> CODE_BITS & (1 << CODE_BITS) - 1, distance)
        keys = high[:, :, None] << CODE_BITS | low[:, None, :]
        over = high_over[:, :, None] + low_over[:, None, :]
        for k, o in zip(keys, over):
            out.append(k[o <= distance])
    return out


def _anchor_lists(fingerprints: pa.Array, distance: int) -> pa.Array:
    found = anchors(fingerprints.to_numpy(zero_copy_only=False).astype(np.int64), distance)
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.empty(0, np.int64)))


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Every pair ``a < b`` of the distinct bigints ``fp`` that differ in at most
    ``distance`` bits (0 to 3)."""
    home = F.arrow_udf(lambda fps: _anchor_lists(fps, 0), "array<bigint>")(F.col("fp"))
    reach = F.arrow_udf(lambda fps: _anchor_lists(fps, distance), "array<bigint>")(F.col("fp"))
    homes = prints.select(F.col("fp").alias("a"), F.explode(home).alias("anchor"))
    copies = prints.select(F.col("fp").alias("b"), F.explode(reach).alias("anchor"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return homes.join(copies, (homes["anchor"] == copies["anchor"]) & near).select("a", "b")


def _roots(rows: DataFrame, distance: int) -> DataFrame:
    """``fp, least, root``: the smallest id of each fingerprint in ``doc_id, fp``, and
    the fingerprint that names its component."""
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(prints.select("fp"), distance))
    placed = prints.join(roots, prints["fp"] == roots["node"], "left")
    return staged(placed.select("fp", "least", F.coalesce("root", "fp").alias("root")), "components")


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among all rows reachable through links.
    Equal fingerprints always share a component, those of texts without words
    (null, empty, blank: fingerprint 0) included.  Rows with a null id keep it
    and take part; a component of such rows only has a null ``component_id``.
    Repeated rows are returned as often as they occur.
    """
    rows = staged(docs.select(F.col(doc_id).alias("doc_id"), simhash_column(text, shingle).alias("fp")), "fingerprints")
    placed = _roots(rows, distance)
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = placed.join(names, "root").select("fp", "component_id")
    return rows.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows with a null id come last in this order.  Different texts under one id
    are documents of their own, so none is lost to another's group.  Of rows that
    repeat both id and text, one stays.
    """
    key = free_name(docs.columns, "row_key")
    # Names a row by its id and text, nulls apart from empty texts.
    whole = F.concat_ws(":", F.col("doc_id").isNull().cast("string"), F.col("doc_id").cast("string"), "text")
    keyed = docs.select("*", F.md5(whole.cast("binary")).alias(key))
    rows = staged(keyed.select("doc_id", F.col(key).alias("row_key"), simhash_column("text", shingle).alias("fp")), "fingerprints")
    of_print = rows.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("first"))
    chosen = of_print.join(_roots(rows, distance), "fp").groupBy("root").agg(F.min("first")["row_key"].alias(key))
    return keyed.join(chosen.select(key), key, "left_semi").dropDuplicates([key]).select(*[f"`{c}`" for c in docs.columns])
