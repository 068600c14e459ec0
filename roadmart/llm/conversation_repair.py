"""Repair of conversations by the cheapest edits that give a proper order of roles.

A proper conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Blank and repeated turns must go; a turn that breaks off may stay
at a price.  Every row of a conversation and every state of the role order form a node of
a graph whose arcs are edits.  A cost pass from the end finds which arcs lie on a cheapest
way.  Several may, so these arcs are ranked by the letters that follow them: first by one
letter, then by two, four and so on, with pointers that double their reach.  The ranks pick
the first edit, and the pointers lay out the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
LETTERS = "DIKR"  # delete, insert, keep, rerole: in ASCII order

#: States of the role order: nothing yet, after a system turn, after a user turn, after an answer.
STATES = 4
WANTED = np.array([2, 2, 3, 2])  # the state after the user or assistant turn that may come next
FINAL = np.array([0, 3])
FAR = 1 << 60

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired array<struct<role:string,text:string>>")
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
#: Conversations repaired at once in a Python worker.
AT_ONCE = 2000


def kept_state(initials: np.ndarray) -> np.ndarray:
    """Per row and state, the state after keeping a row whose role has this initial, or -1."""
    after = np.full((len(initials), STATES), -1)
    after[np.ix_(initials == "u", [0, 1, 3])] = 2
    after[initials == "a", 2] = 3
    after[initials == "s", 0] = 1
    return after


def edit_costs(kept: np.ndarray, unwanted: np.ndarray, broken: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Cost up to the end of deleting, keeping and reroling each row, by state (3 x rows x states);
    ``after`` has the cost from the next row on."""
    stay = np.where(unwanted, FAR, np.where(broken, BROKEN_OFF, 0))[:, None]
    keep = np.where(kept >= 0, np.take_along_axis(after, np.maximum(kept, 0), 1) + KEEP, FAR)
    return np.minimum(np.stack([after + DELETE, keep + stay, after[:, WANTED] + REROLE + stay]), FAR)


def cheapest(kept, unwanted, broken, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cost from every node to the end of its conversation, which has ``sizes`` rows."""
    cost = np.full((len(kept), STATES), FAR)
    order = np.argsort(-sizes, kind="stable")
    longest_first, waiting = ends[order], len(order)
    for back in range(int(sizes.max()) + 1):
        while sizes[order[waiting - 1]] < back:
            waiting -= 1
        at = longest_first[:waiting] - back
        if back == 0:
            cost[np.ix_(at, FINAL)] = 0
        else:
            cost[at] = edit_costs(kept[at], unwanted[at], broken[at], cost[at + 1]).min(0)
        for _ in range(2):  # two insertions reach every state that insertions reach
            cost[at] = np.minimum(cost[at], cost[at][:, WANTED] + INSERT)
    return cost


def optimal_arcs(kept, unwanted, broken, cost, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, letter and target of all edits on a cheapest way, ordered by node and letter."""
    rows = np.arange(len(cost))[:, None]
    after = np.roll(cost, -1, 0)
    after[ends] = FAR  # no row is left to edit there
    delete, keep, rerole = edit_costs(kept, unwanted, broken, after)
    state = np.arange(STATES)
    ways = np.stack([delete, np.minimum(cost[:, WANTED] + INSERT, FAR), keep, rerole], 2)
    targets = np.stack(np.broadcast_arrays((rows + 1) * STATES + state, rows * STATES + WANTED,
                                           (rows + 1) * STATES + kept, (rows + 1) * STATES + WANTED), 2)
    best = (ways == cost[:, :, None]) & (cost[:, :, None] < FAR)
    row, state, letter = np.nonzero(best)
    return row * STATES + state, letter, targets[best]


def least_paths(node: np.ndarray, letter: np.ndarray, target: np.ndarray, starts: np.ndarray,
                nodes: int) -> list[np.ndarray]:
    """For each start node the arcs of the path whose letters come first in order.

    Arcs are ranked by the letters of their least continuation.  The arcs of one node have
    different letters, so the least one after an arc is known from the start, and each
    round doubles how many letters the ranks compare.
    """
    end = len(node)  # stands for having arrived
    left, at = np.unique(node, return_index=True)
    least = np.full(nodes, end)
    least[left] = at
    reach, rank = [np.append(least[target], end)], np.append(letter + 1, 0)
    while (reach[-1] != end).any():
        jump = reach[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        reach.append(jump[jump])
    least[left] = np.lexsort((rank[:end], node))[at]
    paths: list = [np.zeros(0, int)] * len(starts)
    going = np.flatnonzero(least[starts] != end)
    steps = least[starts[going]][:, None]
    for jump in reach:
        further = jump[steps]
        done = further[:, 0] == end
        for c, path in zip(going[done], steps[done], strict=True):
            paths[c] = path[path != end]
        going, steps = going[~done], np.hstack([steps, further])[~done]
    return paths


def _faults(turns: list[dict]) -> list[str]:
    """Per turn its first fault: blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        said = turn["text"].rstrip(BLANKS)
        content = (turn["role"], turn["text"])
        faults.append("blank" if not said else "duplicate" if content in seen
                      else "truncated" if said[-1] not in ".!?" else "")
        seen.add(content)
    return faults


def repair_batch(conversations: list[list[dict]]) -> list[dict]:
    """Counts of faults, cost, edits and repaired turns of each conversation."""
    if not conversations:
        return []
    sizes = np.array([len(turns) for turns in conversations])
    faults = [_faults(turns) for turns in conversations]
    flat = np.array([f for found in faults for f in (*found, "")])
    initials = np.array([i for turns in conversations for i in (*(t["role"][:1] for t in turns), "")])
    kept, unwanted, broken = kept_state(initials), np.isin(flat, ["blank", "duplicate"]), flat == "truncated"
    ends = np.cumsum(sizes + 1) - 1
    heads = ends - sizes
    cost = cheapest(kept, unwanted, broken, sizes, ends)
    node, letter, target = optimal_arcs(kept, unwanted, broken, cost, ends)
    out = []
    paths = least_paths(node, letter, target, heads * STATES, cost.size)
    for turns, found, head, path in zip(conversations, faults, heads, paths, strict=True):
        repaired = []
        for at, edit, to in zip(node[path] // STATES - head, letter[path], target[path] % STATES, strict=True):
            if LETTERS[edit] != "D":
                role = turns[at]["role"] if LETTERS[edit] == "K" else "user" if to == 2 else "assistant"
                repaired.append({"role": role, "text": "" if LETTERS[edit] == "I" else turns[at]["text"]})
        pairs = [a["role"][:1] + b["role"][:1] for a, b in zip(turns, turns[1:], strict=False)]
        out.append({"blank": found.count("blank"), "duplicate": found.count("duplicate"),
                    "truncated": found.count("truncated"), "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
                    "cost": int(cost[head, 0]), "audit": "".join(LETTERS[e] for e in letter[path]),
                    "repaired": repaired})
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            found = repair_batch(part.column("turns").to_pylist())
            columns = {name: part.column(name) for name in ("conv_id", "gaps")}
            columns |= {name: pa.array([row[name] for row in found], TURNS if name == "repaired" else None)
                        for name in found[0]}
            yield pa.RecordBatch.from_pydict(columns)


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Keeping a turn is free, changing its role to user or assistant costs 1, deleting it 2,
    inserting an empty one 5, and keeping one that breaks off 5 more.  Returns per conv_id:
    gaps (turn numbers missing between its first and last), blank, duplicate, truncated (rows
    by their first fault), illegal (neighbours whose roles may not follow each other), cost,
    audit (the edits' initials in order; of equally cheap ones the first in ASCII order) and
    repaired (the turns afterwards).

    Null roles and texts count as one space, and null turn numbers come first.  Rows of one
    turn number are taken by role and text.  Other columns are ignored; an empty table gives an
    empty one.  A conversation is one row in a task, so all its texts must fit there.
    """
    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(said)).alias("turns"))
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    gaps = F.coalesce(missing, F.lit(0)).cast("long").alias("gaps")
    return whole.select("conv_id", gaps, "turns").mapInArrow(_repair, RESULT)
