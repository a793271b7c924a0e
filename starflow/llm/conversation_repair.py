"""Repair the structure of conversations by the cheapest edits of whole turns.

A well-formed conversation is empty, or an optional system turn and then pairs of user and
assistant turns.  Edits move through a lattice of (turns read, last role written): keep a turn, give
it the role that is due, delete it, or insert an empty turn with the role that is due.  Two Dijkstra
searches, one from each end, meet in the lattice and yield every cheapest path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
REPAIR_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired array<struct<role:string,text:string>>")

# Last role written: none, system, user, assistant.  A conversation may end after none or an assistant.
DUE = (2, 2, 3, 2)
ROLES = ("", "system", "user", "assistant")
ENDS = (0, 3)
LEGAL = {"su", "ua", "au"}
CACHED_TURNS = 32


def _turn_steps(kind: int) -> list[list[tuple[str, int, int]]]:
    """For each last role, the letter, cost and new last role of every edit of a turn.

    ``kind`` is 4 * fault + role: faults are none, truncated and unusable; roles as in :data:`ROLES`.
    """
    fault, role = divmod(kind, 4)
    steps = []
    for last in range(4):
        steps.append([("D", DELETE, last)])
        if fault < 2:
            extra = TRUNCATED * fault
            if role == DUE[last] or (role, last) == (1, 0):
                steps[-1].append(("K", extra, role))
            steps[-1].append(("R", REROLE + extra, DUE[last]))
    return steps


def _reverse(steps: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    return [[(letter, cost, last) for last in range(4) for letter, cost, to in steps[last] if to == new] for new in range(4)]


STEPS = [_turn_steps(kind) for kind in range(12)]
BACK = [_reverse(steps) for steps in STEPS]
INSERTS = [[("I", INSERT, DUE[last])] for last in range(4)]
INSERTS_BACK = _reverse(INSERTS)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of turns of these kinds; of equals, the least letters.

    Time and memory grow with the number of turns.
    """
    n = len(kinds)

    def onward(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        at, last = node
        yield from ((letter, cost, (at, to)) for letter, cost, to in INSERTS[last])
        if at < n:
            yield from ((letter, cost, (at + 1, to)) for letter, cost, to in STEPS[kinds[at]][last])

    def backward(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        at, last = node
        yield from ((letter, cost, (at, to)) for letter, cost, to in INSERTS_BACK[last])
        if at:
            yield from ((letter, cost, (at - 1, to)) for letter, cost, to in BACK[kinds[at - 1]][last])

    # Search from both ends until no further meeting point can be as cheap as the best one.
    sides = [({(0, 0): 0}, [(0, (0, 0))], onward), ({(n, e): 0 for e in ENDS}, [(0, (n, e)) for e in ENDS], backward)]
    best = DELETE * n
    while all(heap for _, heap, _ in sides) and sides[0][1][0][0] + sides[1][1][0][0] <= best:
        side = int(sides[1][1][0][0] < sides[0][1][0][0])
        (reached, heap, moves), (met, _, _) = sides[side], sides[1 - side]
        cost, node = heappop(heap)
        if cost > reached[node]:
            continue
        for _, step, to in moves(node):
            if cost + step < reached.get(to, best + 1):
                reached[to] = cost + step
                heappush(heap, (cost + step, to))
                best = min(best, cost + step + met.get(to, best))

    # All nodes on cheapest paths, each with its cost from the start, grown from the meeting points.
    ahead, behind = sides[0][0], sides[1][0]
    spent = {node: cost for node, cost in ahead.items() if cost + behind.get(node, best + 1) == best}
    for reached, moves, sign in ((ahead, backward, -1), (behind, onward, 1)):
        todo = list(spent)
        while todo:
            node = todo.pop()
            left = spent[node] if sign < 0 else best - spent[node]
            for _, step, to in moves(node):
                if to not in spent and reached.get(to, left + 1) + step == left:
                    spent[to] = spent[node] + sign * step
                    todo.append(to)

    letters, node = [], (0, 0)
    while node[0] < n or spent[node] < best:
        letter, node = min((letter, to) for letter, step, to in onward(node) if spent.get(to) == spent[node] + step)
        letters.append(letter)
    return best, "".join(letters)


_remembered = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _repair(turns: list[dict]) -> list:
    """One conversation's columns after ``conv_id``."""
    numbers = {t["turn"] for t in turns} - {None}
    seen: set[tuple[str, str]] = set()
    faults, kinds, initials = [0, 0, 0], bytearray(), []
    for t in turns:
        role, text = t["role"] or "", t["text"] or ""
        ink = text.strip(BLANKS)
        fault = 0 if not ink else 1 if (role, text) in seen else 2 if ink[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        initials.append(role[:1])
        kinds.append(4 * {None: 0, 2: 1}.get(fault, 2) + max(0, "_sua".find(role[:1] or "_")))
    illegal = sum(a + z not in LEGAL for a, z in zip(initials, initials[1:]))
    cost, audit = (_remembered if len(kinds) <= CACHED_TURNS else cheapest_edits)(bytes(kinds))
    repaired, last, rest = [], 0, iter(turns)
    for letter in audit:
        turn = {"role": None, "text": None} if letter == "I" else next(rest)
        if letter != "D":
            last = "_sua".index(turn["role"][0]) if letter == "K" else DUE[last]
            repaired.append({"role": turn["role"] if letter == "K" else ROLES[last], "text": turn["text"] or ""})
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return [gaps, *faults, illegal, cost, audit, repaired]


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn``, nulls first; ties by role, then text.  Each turn's first fault
    counts: ``blank``, ``duplicate`` (role and text of an earlier turn) or ``truncated`` (no closing
    ``.``, ``!`` or ``?``).  Blank and duplicate turns must go; keeping a truncated one costs extra.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter per edit (Keep, Rerole, Delete, Insert) and ``repaired`` the resulting turns.

    Only a role's first letter decides whether the turn may be kept.  A null role or text counts as empty,
    and rows without ``conv_id`` form one conversation.  Other columns are ignored.  A conversation is
    handled as one row, so it must fit in a task's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(_repair(turns.as_py()) for turns in batch["turns"]), strict=True)
            yield pa.record_batch([batch["conv_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                  names=["conv_id", *names])

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    types = [pa.int64()] * 6 + [pa.string(), pa.list_(turn)]
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")))
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns")).mapInArrow(run, REPAIR_SCHEMA)


def repair_digests(ids: DataFrame, repaired: DataFrame) -> DataFrame:
    """The repairs of all conversations in ``ids``, with a checksum for the turns.

    A conversation without turns needs no repair: its counts are 0, its audit and text are empty.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat_ws(":", t.role, t.text)), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.select("conv_id").distinct().join(repaired, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce(lines, F.lit("")), 256).alias("repaired_sha256"))
