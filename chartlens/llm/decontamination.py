"""Find benchmark passages inside documents by a prefix-filtered join of shingles.

Every benchmark item is cut into windows of a few words.  A window can only occur
where all of its shingles do, so it is enough to look for one: the one that is
rarest in the documents.  Each place of that shingle is then compared, word for
word, with the whole window.

The documents are read once.  A bit array of fixed size, made from the shingles of
the benchmark, tells which places are worth keeping, so clean text never travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Size of the bit array that is sent to every executor: 4 MB.
SIEVE_BITS = 1 << 25
#: Bits in one row of Spark's bitmap aggregates.
BUCKET_BITS = 1 << 15

SPACE = 32
#: Letters, digits and all bytes beyond ASCII are parts of words; A-Z become small.
_WORD_BYTES = np.array([b if chr(b).isalnum() or b > 127 else SPACE for b in range(256)], np.uint8)
_WORD_BYTES[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    bases = np.array([_BASE, pow(_BASE, -1, 1 << 64)], np.uint64)
    table = np.repeat(bases[:, None], size, axis=1)
    table[:, 0] = 1
    return tuple(np.multiply.accumulate(table, axis=1))


class Words:
    """The words of a text, small and with single spaces around them."""

    def __init__(self, text: pa.StringScalar):
        low = _WORD_BYTES[np.frombuffer(text.as_buffer() or b"", np.uint8)]
        inside = low != SPACE
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        self.body = np.concatenate([[np.uint8(SPACE)], low[keep], [np.uint8(SPACE)] if inside[-1:].any() else []]).astype(np.uint8)
        #: The space before each word, and the one after the last.
        self.spaces = np.flatnonzero(self.body == SPACE)
        self.count = len(self.spaces) - 1

    def part(self, first: int, end: int) -> bytes:
        """The words from ``first`` up to ``end``, with a space at both sides."""
        return self.body[self.spaces[first] : self.spaces[end] + 1].tobytes()

    def shingles(self, words: int) -> np.ndarray:
        """A 64-bit hash for every run of so many words, by the word it starts with."""
        if self.count < words:
            return np.empty(0, np.int64)
        power, inverse = _powers(1 << max(20, len(self.body).bit_length()))
        sums = np.cumsum(self.body * power[: len(self.body)])
        start, end = self.spaces[:-words], self.spaces[words:]
        value = (sums[end] - sums[start]) * inverse[start]
        value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return (value ^ value >> np.uint64(32)).view(np.int64)


WINDOW_FIELDS = "item_id string, window binary, words int, shingles array<struct<shingle: bigint, skipped: int, bytes_before: int>>"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct windows ``window_id, window, words, shingles, items`` of all items.

    An item with fewer words than ``window``, but at least one, is a window of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("item_id", pa.string()), ("window", pa.binary()), ("words", pa.int32()),
            ("shingles", pa.list_(pa.struct([("shingle", pa.int64()), ("skipped", pa.int32()), ("bytes_before", pa.int32())]))),
        ])
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = Words(text)
                size = min(window, words.count)
                if not size:
                    continue
                own = min(shingle, size)
                hashes = words.shingles(own).tolist()
                for i in range(words.count - size + 1):
                    parts = [
                        {"shingle": hashes[i + k], "skipped": k, "bytes_before": int(words.spaces[i + k] - words.spaces[i])}
                        for k in range(size - own + 1)
                    ]
                    rows.append({"item_id": item, "window": words.part(i, i + size), "words": size, "shingles": parts})
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, WINDOW_FIELDS)
    distinct = found.groupBy("window").agg(
        F.first("words").alias("words"), F.first("shingles").alias("shingles"), F.collect_set("item_id").alias("items")
    )
    return distinct.select(F.monotonically_increasing_id().alias("window_id"), "*")


def _sieve(windows: DataFrame) -> np.ndarray:
    """A bit for each shingle of the benchmark.  Its size does not depend on theirs."""
    bit = F.col("part.shingle").bitwiseAND(SIEVE_BITS - 1)
    buckets = (
        windows.select(F.explode("shingles").alias("part"))
        .groupBy(F.floor(bit / BUCKET_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(bit % BUCKET_BITS).alias("bits"))
    )
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        at = row["bucket"] * BUCKET_BITS // 8
        sieve[at : at + BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return sieve


def _places(docs: DataFrame, windows: DataFrame, window: int, shingle: int) -> DataFrame:
    """``doc_id, n_words`` of every document and the places where a shingle of the
    benchmark may stand, each with as many words around it as a window can reach."""
    sizes = [r[0] for r in windows.select(F.least("words", F.lit(shingle))).distinct().collect()]  # 1 to `shingle`
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sieve.value
        place = pa.struct([("shingle", pa.int64()), ("word", pa.int64()), ("around", pa.binary()), ("bytes_before", pa.int32())])
        for batch in batches:
            counts, places = [], []
            for text in batch.column(1):
                words, own = Words(text), []
                counts.append(words.count)
                for size in sizes:
                    hashes = words.shingles(size)
                    bit = hashes & (SIEVE_BITS - 1)
                    for at in np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).tolist():
                        first = max(0, at - window + size)
                        own.append({
                            "shingle": int(hashes[at]), "word": at, "around": words.part(first, min(words.count, at + window)),
                            "bytes_before": int(words.spaces[at] - words.spaces[first]),
                        })
                places.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"]
            )

    fields = "n_words bigint, places array<struct<shingle: bigint, word: bigint, around: binary, bytes_before: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_words, n_hit, items, spans``.

    ``items`` are the benchmark items with a window that occurs in the text, sorted
    as strings, ``spans`` the stretches of words that such windows cover (``start``
    from 0, ``end`` exclusive), ``n_hit`` their number of words.  Null and empty
    texts have no words.  Items without an id cover words but aren't listed.
    """
    windows = staged(benchmark_windows(benchmark, window, shingle), "benchmark-windows")
    found = _places(docs, windows, window, shingle).select(F.monotonically_increasing_id().alias("row"), "*")
    found = staged(found, "benchmark-places")
    places = found.where(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("place")).select("row", "n_words", "place.*")

    seen = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    parts = windows.select("window_id", F.explode("shingles").alias("part")).select("window_id", "part.*")
    rarity = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "skipped", "bytes_before")
    # A window with a shingle that no document has cannot occur.
    rarest = parts.join(seen, "shingle", "left").groupBy("window_id").agg(F.min(rarity).alias("part")).where("part.times > 0")
    wanted = rarest.join(windows.select("window_id", "window", "words", "items"), "window_id").select(
        "part.shingle", "part.skipped", F.col("part.bytes_before").alias("bytes_skipped"), "window", "words", "items"
    )

    start = F.col("word") - F.col("skipped")
    same = F.substring("around", F.col("bytes_before") - F.col("bytes_skipped") + 1, F.length("window")) == F.col("window")
    hits = (
        places.join(wanted, "shingle")
        .where((start >= 0) & (start + F.col("words") <= F.col("n_words")) & (F.col("bytes_before") >= F.col("bytes_skipped")))
        .where(same)
        .select("row", start.alias("start"), (start + F.col("words")).alias("end"), "items")
    )
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    spans = (
        hits.withColumn("apart", apart)
        .withColumn("span", F.count_if("apart").over(upto))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    per_row = spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    return found.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
    )
