"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation may begin with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns can be kept, given another role,
deleted or inserted, each at an integer cost, so all repairs are paths through a
lattice of turns and what has been said before.  Its cheapest paths are found with
the auction algorithm: a path grows towards the end while the prices of its nodes
allow it and shrinks, raising a price, where they don't.  The final prices are exact
distances, and the arcs they make tight are the cheapest repairs, of which the first
in alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import staged

DELETE_COST, INSERT_COST, ROLE_COST, CUT_OFF_COST = 4, 3, 3, 3
SPACES = " \t\n\v\f\r"
#: Order of turns with the same number: an answer follows its question.
ROLE_ORDER = ("system", "user", "assistant")

#: The stages of a conversation, by the initial of its last turn, and what may follow.
START, END = "", "end"
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")


class Arc(NamedTuple):
    letter: str
    cost: int
    target: tuple[int, str]


def _arcs(turns: str, place: int, last: str) -> list[Arc]:
    """The edits possible when ``place`` turns are done.  ``turns`` has two letters for
    each: the initial of its role and its fault."""
    speaker = "a" if last == "u" else "u"
    arcs = [Arc("I", INSERT_COST, (place, speaker))]
    if 2 * place == len(turns):
        return arcs + [Arc("", 0, (place, END))] if last in COMPLETE else arcs
    arcs.append(Arc("D", DELETE_COST, (place + 1, last)))
    initial, fault = turns[2 * place : 2 * place + 2]
    if fault not in "bd":
        more = CUT_OFF_COST if fault == "t" else 0
        arcs.append(Arc("R", ROLE_COST + more, (place + 1, speaker)))
        if initial in FOLLOWS[last]:
            arcs.append(Arc("K", more, (place + 1, initial)))
    return arcs


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials (delete, insert, keep, re-role) of the cheapest repair.

    Searches start at the end of the conversation.  One that reaches a node with an
    exact price is over, and makes the prices on its path exact, so the work grows
    with the number of turns.
    """
    n = len(turns) // 2
    arcs = {(i, last): _arcs(turns, i, last) for i in range(n + 1) for last in FOLLOWS}
    price = dict.fromkeys(arcs, 0) | {(n, END): 0}
    exact = {(n, END)}
    for place in range(n, -1, -1):
        for last in FOLLOWS:
            path = [(place, last)]
            while path[-1] not in exact:
                node = path[-1]
                best = min(arcs[node], key=lambda arc: arc.cost + price[arc.target])
                least = best.cost + price[best.target]
                if price[node] == least:
                    path.append(best.target)
                else:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
            exact.update(path)
    node, letters = (0, START), []
    while node != (n, END):
        tight = min(arc for arc in arcs[node] if arc.cost + price[arc.target] == price[node])
        letters.append(tight.letter)
        node = tight.target
    return price[0, START], "".join(letters)


def repair_steps(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns: which one each was (none: inserted), and its new role (none:
    as before)."""
    place, last, steps = 0, START, []
    for edit in edits:
        if edit != "D":
            initial = turns[2 * place] if edit == "K" else "a" if last == "u" else "u"
            role = {"u": "user", "a": "assistant"}[initial] if edit != "K" else None
            steps.append((None if edit == "I" else place, role))
            last = initial
        place += edit != "I"
    return steps


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all rows, stored with an id for each (``row``)."""
    return staged(turns.select(F.monotonically_increasing_id().alias("row"), "conv_id", "turn", "role", "text"), "turns")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair, from numbered turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the turns by their first fault, ``illegal`` the neighbours whose roles cannot
    follow each other.  ``cost`` and ``audit`` are those of ``cheapest_edits``, and
    ``steps`` has ``row`` and ``role`` of every repaired turn, with nulls as in
    ``repair_steps``.

    Turns are taken by number, null first; equal numbers by role, then text.  A null
    text is blank, a null role fits nowhere.  Only a checksum of each text travels,
    and the texts of one conversation never need to fit into memory.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.struct([("place", pa.int32()), ("role", pa.string())])
        for batch in batches:
            made = {name: [] for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps")}
            for code in batch.column("code").to_pylist():
                initials, faults = code[::2], code[1::2]
                cost, audit = cheapest_edits(code)
                for name, fault in (("blank", "b"), ("duplicate", "d"), ("truncated", "t")):
                    made[name].append(faults.count(fault))
                made["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
                made["cost"].append(cost)
                made["audit"].append(audit)
                made["steps"].append([{"place": place, "role": role} for place, role in repair_steps(code, audit)])
            types = [pa.int64()] * 5 + [pa.string(), pa.list_(step)]
            columns = [pa.array(values, kind) for values, kind in zip(made.values(), types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), batch.column("rows"), *columns], ["conv_id", "gaps", "rows", *made]
            )

    body = F.rtrim("text", F.lit(SPACES))
    order = F.coalesce(F.nullif(F.array_position(F.lit(list(ROLE_ORDER)), F.col("role")), F.lit(0)), F.lit(len(ROLE_ORDER) + 1))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    rows = turns.select(
        "conv_id", "turn", "role", "row", order.alias("order"), F.unhex(F.sha2("text", 256)).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(F.coalesce(body, F.lit("")) == "", "b").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first(), "row")
    repeated = (F.col("fault") != "b") & (F.row_number().over(earlier) > 1)
    code = F.concat("initial", F.when(repeated, "d").otherwise(F.col("fault")))
    # Structs sort by their fields, null first.
    place = F.struct("turn", "order", "digest", "row", code.alias("code"))
    grouped = rows.select("conv_id", "turn", place.alias("place")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("place")).alias("places"),
        (F.max("turn") - F.min("turn") + 1).cast("long").alias("reach"),
    )
    numbers = F.array_distinct(F.array_compact(F.transform("places", lambda p: p["turn"])))
    coded = grouped.select(
        "conv_id", F.coalesce(F.col("reach") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        F.transform("places", lambda p: p["row"]).alias("rows"), F.array_join(F.transform("places", lambda p: p["code"]), "").alias("code"),
    )
    solved = coded.mapInArrow(
        solve,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps bigint, rows array<bigint>, blank bigint, duplicate bigint, "
        "truncated bigint, illegal bigint, cost bigint, audit string, steps array<struct<place: int, role: string>>",
    )
    steps = F.transform("steps", lambda s: F.struct(F.get("rows", s["place"]).alias("row"), s["role"].alias("role")))
    return solved.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", steps.alias("steps"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, turn`` (counted from 0),
    ``role, text``.  Inserted turns have an empty text."""
    steps = audits.select("conv_id", F.posexplode("steps").alias("turn", "step")).select("conv_id", "turn", "step.*")
    texts = turns.select("row", F.col("role").alias("old_role"), "text")
    return steps.join(texts, "row", "left").select(
        "conv_id", "turn", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the checksum of its ``role:text`` lines (``sha256``)."""
    lines = F.sort_array(F.collect_list(F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))))
    return turns.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(lines, lambda r: r["line"]), "\n"), 256).alias("sha256"))
