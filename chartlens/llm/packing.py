"""Pack tokenised documents into training sequences by minimum bin slack.

Documents that exceed a sequence are cut into full ones.  What remains of them is
combined: starting from the longest rest, a dynamic program over subset sums
picks the lengths that fill the sequence best.  Only if they leave a gap, another
rest is cut to close it.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of unpacked rests that a task holds before it packs them.
HELD_TOKENS = 1 << 22
#: Stretches between spaces whose ids a Python worker remembers.
STRETCHES_KEPT = 1 << 18

Piece = tuple[int, int, int]  # row, start, length


def best_fill(lengths: list[int], counts: Counter, room: int) -> Counter:
    """How many rests of each length fill ``room`` best.

    ``counts`` has the number of rests by length, ``lengths`` its keys, ascending.  Bit s of ``sums`` says that some
    choice adds up to s.  Lengths are added until the room can be filled exactly
    or none are left; the steps are then traced back from the best sum.
    """
    sums, mask = 1, (1 << room + 1) - 1
    steps: list[tuple[int, int]] = []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums >> room & 1:
                break
        if sums >> room & 1:
            break
    left, picked = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> left & 1:
            picked[length] += 1
            left -= length
    return picked


def pack_rests(rests: list[Piece], capacity: int) -> list[list[Piece]]:
    """Groups of rests that add up to ``capacity``.  What is left at the end and
    doesn't fill a sequence is cut into sequences of 1, 2, 4 ... tokens, which need
    no padding either."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for piece in rests:
        waiting[piece[2]].append(piece)
    counts = Counter({length: len(pieces) for length, pieces in waiting.items()})
    lengths = sorted(counts)
    full: list[list[Piece]] = []
    while lengths:
        longest = lengths[-1]
        if not counts[longest]:
            lengths.pop()
            continue
        counts[longest] -= 1
        group = [waiting[longest].pop()]
        for length, n in best_fill(lengths, counts, capacity - longest).items():
            counts[length] -= n
            group += [waiting[length].pop() for _ in range(n)]
        if len(full) % 256 == 0:
            lengths = [n for n in lengths if counts[n]]
        gap = capacity - sum(p[2] for p in group)
        while lengths and not counts[lengths[-1]]:
            lengths.pop()
        if gap and lengths:
            # All that wait are longer than the gap, or the best fill would have had them.
            longest = lengths[-1]
            row, start, length = waiting[longest].pop()
            counts[longest] -= 1
            group.append((row, start, gap))
            left = length - gap
            waiting[left].append((row, start + gap, left))
            counts[left] += 1
            at = bisect_left(lengths, left)
            if lengths[at] != left:
                lengths.insert(at, left)
            gap = 0
        full += _powers_of_two(group) if gap else [group]
    return full


def _powers_of_two(group: list[Piece]) -> list[list[Piece]]:
    total, out = sum(p[2] for p in group), []
    pieces = group[::-1]
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        out.append([])
        while room:
            row, start, length = pieces.pop()
            if length > room:
                pieces.append((row, start + room, length - room))
                length = room
            out[-1].append((row, start, length))
            room -= length
    return out


_LATIN = [chr(c) for c in range(256)]
_SPACE = re.escape(" \t\n\v\f\r\x85\xa0")
_LETTERS = re.escape("".join(c for c in _LATIN if c.isalpha()))
_NUMBERS = re.escape("".join(c for c in _LATIN if c.isnumeric()))
#: Stretches that word-level tokenizers keep apart: contractions, letters, single
#: numbers and signs.
_WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACE}{_LETTERS}{_NUMBERS}]+")
_TO_TOKENIZER = re.compile(r"[^\x01-\xff]")
#: Stands for the end of a word; texts that hold it go to the tokenizer.
WORD_END = b"\0"


class Memory(dict):
    """Values of ``make``, remembered.

    Of a full memory the newer half stays at hand: what is still in use comes back from
    it, so that frequent keys outlast rare ones.
    """

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.half, self.older = make, most // 2, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordTokens:
    """Token ids of whole texts, with the ids of stretches seen before taken from memory.

    This is for tokenizers that ignore case and white space, mark the ends of words, never
    join the stretches of ``_WORD`` and number their tokens in the order of merging.  Then
    a faster encoder gives the same ids, if each word ends with a sign of its own.  Texts
    with characters beyond Latin-1, and those that name special tokens, go to the tokenizer
    as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that vocabularies write as they are
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {WORD_END: self.tokenizer.get_vocab_size()}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in self.special:
                letters = token.removesuffix("</w>")
                ranks[bytes(byte[c] for c in letters) + WORD_END * (letters != token)] = number
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        #: Ids of what stands between two spaces.
        self.stretches = Memory(self._stretch, STRETCHES_KEPT)

    def _stretch(self, stretch: str) -> bytes:
        words = _WORD.findall(stretch)
        return array("I", self.words.encode_ordinary("\0".join(words) + "\0")).tobytes() if words else b""

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        text = text or ""
        if _TO_TOKENIZER.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        return b"".join(map(self.stretches.__getitem__, text.lower().replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One memory of words for all tasks of a Python worker."""
    return WordTokens(path)


def _emit(ids: list[bytes], keys: list, groups: list[list[Piece]], first: int) -> pa.RecordBatch:
    columns: dict[str, list] = defaultdict(list)
    for k, group in enumerate(groups):
        offset = 0
        for row, start, length in group:
            columns["row"].append(row)
            columns["start"].append(start)
            columns["length"].append(length)
            columns["sequence_id"].append(first + k)
            columns["offset"].append(offset)
            offset += length
    rows = columns["row"]
    return pa.RecordBatch.from_pydict(
        {"doc_id": pa.array([keys[r] for r in rows], pa.int64()),
         "start": pa.array(columns["start"], pa.int64()), "length": pa.array(columns["length"], pa.int64()),
         "ids": pa.array([ids[r][4 * s : 4 * (s + n)] for r, s, n in zip(rows, columns["start"], columns["length"])], pa.binary()),
         "doc_tokens": pa.array([len(ids[r]) // 4 for r in rows], pa.int64()),
         "sequence_id": pa.array(columns["sequence_id"], pa.int64()), "offset": pa.array(columns["offset"], pa.int64())}
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens are the ids of its text (null: none) and ``end_id``.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers, ``start``
    counts the document's ids before it, ``offset`` those of its sequence.
    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read, of the kind that ``WordTokens`` describes.

    Every task packs the rows that it reads, about ``HELD_TOKENS`` tokens at a time,
    so nothing is shuffled and memory is bounded but for a single document.
    Sequences have ``capacity`` tokens, except for what is left at the end of each
    such lot: less than one sequence, cut into powers of two.  Sequence ids are unique, not gapless.  Repeated
    rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        end = np.array([end_id], np.uint32).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        keys: list = []
        held = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(words.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= HELD_TOKENS:
                    groups = _packed(ids, capacity)
                    yield _emit(ids, keys, groups, sequence)
                    sequence += len(groups)
                    ids, keys, held = [], [], 0
        if ids:
            yield _emit(ids, keys, _packed(ids, capacity), sequence)

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _packed(ids: list[bytes], capacity: int) -> list[list[Piece]]:
    groups: list[list[Piece]] = []
    rests: list[Piece] = []
    for row, body in enumerate(ids):
        n = len(body) // 4
        whole = n - n % capacity
        groups += [[(row, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rests.append((row, whole, n - whole))
    return groups + pack_rests(rests, capacity)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
