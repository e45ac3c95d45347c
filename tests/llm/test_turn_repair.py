"""Conversation repair against a trial of all edits."""

import itertools
import random
import re

from chartlens.llm import turn_repair as repair

# All conversations below are made up for the tests.


def every_edit(turns, most):
    """The cheapest edits of all sequences with at most ``most`` letters."""
    best = None
    rows = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    for letters in itertools.chain.from_iterable(itertools.product("DIKR", repeat=n) for n in range(len(rows), most + 1)):
        if len(rows) != sum(x != "I" for x in letters):
            continue
        for roles in itertools.product("ua", repeat=sum(x in "IR" for x in letters)):
            left, new, out, cost = iter(rows), iter(roles), "", 0
            for letter in letters:
                initial, fault = "--" if letter == "I" else next(left)
                if letter == "D":
                    cost += 4
                    continue
                if fault in "bd":
                    break
                cost += 3 * (fault == "t") + (0 if letter == "K" else 3)
                out += initial if letter == "K" else next(new)
            else:
                if re.fullmatch("(s?(ua)+)?", out) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best[0], "".join(best[1])


def test_cheapest_edits_equal_a_trial_of_all():
    codes = [i + f for i in "sua-" for f in "-tbd"]
    cases = ["".join(c) for n in range(3) for c in itertools.product(codes, repeat=n)]
    draw = random.Random(1)
    cases += ["".join(draw.choices(codes, k=3)) for _ in range(40)]
    for case in cases:
        assert repair.cheapest_edits(case) == every_edit(case, len(case) // 2 + 2), case


def test_long_conversations():
    turns = "s-" + "u-a-" * 3000 + "u-u-a-"
    cost, edits = repair.cheapest_edits(turns)
    assert cost == 3 and len(edits) == 6005 and edits.endswith("KIKK") and edits.count("K") == 6004


def repaired(spark, rows):
    turns = repair.number_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, row string"))
    audits = repair.audit_conversations(turns)
    after = {}
    for r in repair.repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in audits.collect()}, after


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 3, "assistant", "It is."), (1, 0, "user", "Is it?"), (1, 3, "user", "Really?"),  # one number for question and answer
        (2, 0, "user", "Hello."), (2, 1, "user", "Hello."), (2, 1, "assistant", " \n"), (2, 5, "assistant", "Well, I"),
        (3, None, None, None), (3, None, "user", "Hi!"), (3, None, "user", "Hi!"),
        (4, 1, "tool", "42."), (4, 2, "assistant", "So it is 42. "),
    ]
    audits, after = repaired(spark, [(*r, "a clashing column") for r in rows])
    faults = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in audits.items()}
    assert faults == {
        1: (2, 0, 0, 0, 1, 3, "KIKK"), 2: (3, 1, 1, 1, 2, 11, "KDDK"), 3: (0, 1, 1, 0, 2, 11, "KDDI"), 4: (0, 0, 0, 0, 1, 3, "RK"),
    }
    assert after == {
        1: [("user", "Is it?"), ("assistant", ""), ("user", "Really?"), ("assistant", "It is.")],
        2: [("user", "Hello."), ("assistant", "Well, I")], 3: [("user", "Hi!"), ("assistant", "")],
        4: [("user", "42."), ("assistant", "So it is 42. ")],
    }


def test_nothing_left_and_nothing_given(spark):
    audits, after = repaired(spark, [(1, 0, "user", "", ""), (1, 1, "assistant", None, "")])
    assert (audits[1].cost, audits[1].audit, after) == (8, "DD", {})
    assert repaired(spark, []) == ({}, {})
