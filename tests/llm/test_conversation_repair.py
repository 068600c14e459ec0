"""Conversation repair against trying every edit.  All turns are made up for the test."""

import random
import re

from roadmart.llm import conversation_repair

PROPER = re.compile("(s?(ua)+)?")


def all_edits(turns, faults, most):
    """The cheapest cost and, of its edits, the first in ASCII order, by trying all of them."""
    best = (most + 1, "")

    def walk(at, cost, audit, roles):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns):
            if PROPER.fullmatch(roles):
                best = min(best, (cost, audit))
        else:
            walk(at + 1, cost + 2, audit + "D", roles)
            if faults[at] not in ("blank", "duplicate"):
                stay = 5 if faults[at] == "truncated" else 0
                walk(at + 1, cost + stay, audit + "K", roles + (turns[at]["role"][:1] or "-"))
                for role in "ua":
                    walk(at + 1, cost + stay + 1, audit + "R", roles + role)
        for role in "ua":
            walk(at, cost + 5, audit + "I", roles + role)

    walk(0, 0, "", "")
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(3)
    conversations = [[]]
    for _ in range(250):
        conversations.append([{"role": rng.choice(["user", "assistant", "system", " ", ""]),
                               "text": rng.choice(["Yes.", "No!", "Why", " ", "", "Well. ", f"{rng.random()}?"])}
                              for _ in range(rng.randint(1, 6))])
    for turns, found in zip(conversations, conversation_repair.repair_batch(conversations), strict=True):
        faults = conversation_repair._faults(turns)
        assert (found["cost"], found["audit"]) == all_edits(turns, faults, 2 * len(turns)), turns
        roles = "".join(t["role"][:1] or "-" for t in found["repaired"])
        assert PROPER.fullmatch(roles)


def test_long_conversation():
    turns = [{"role": ("user", "assistant")[i % 2], "text": f"{i}."} for i in range(5000)]
    short = [{"role": "system", "text": "Be brief."}]
    found = conversation_repair.repair_batch([turns, short, turns[1:]])
    assert [(f["cost"], f["audit"]) for f in found] == [(0, "K" * 5000), (2, "D"), (2, "D" + "K" * 4998)]
    assert found[0]["repaired"] == turns


def test_repair_of_a_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello."),
            (2, None, "user", "Why?"), (2, 3, None, None), (2, 3, "assistant", "Because"),
            (3, None, "user", ""), (3, None, "user", "")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in conversation_repair.repair(turns).collect()}
    assert (found[1].gaps, found[1].cost, found[1].audit, found[1].illegal) == (2, 0, "KKK", 0)
    assert (found[2].gaps, found[2].blank, found[2].truncated, found[2].audit) == (0, 1, 1, "DDD")
    assert (found[3].blank, found[3].duplicate, found[3].cost, found[3].repaired) == (2, 0, 4, [])
    assert conversation_repair.repair(turns.where("false")).count() == 0
