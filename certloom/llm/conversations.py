"""Repair conversations: turns that are blank, repeated, cut off or out of order.

A repaired conversation may open with a system turn, and then user and assistant
alternate until the assistant has spoken last. Turns can be kept, deleted, given the
other role, or inserted without text, and the cheapest edits win. What matters of the
turns so far is one of four states, so a conversation is solved by divide and conquer:
costs run forwards from its start and backwards from its end and meet in the middle, the
best state there splits the task in two, and so on. This takes one letter of memory for
each turn. Among equally cheap edits, the alphabetically first sequence is taken: the
costs run forwards together with the order of the sequences behind them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a turn that was cut off stays.
TRUNCATED_COST = 3

#: Bytes of a conversation that a task holds in memory; the rest waits on its disk.
SPOOL_BYTES = 32 << 20
BATCH_TURNS = 2000

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, BRIEFED, ASKED, ANSWERED = STATES = range(4)
_AFTER = {
    "s": {START: BRIEFED},
    "u": {START: ASKED, BRIEFED: ASKED, ANSWERED: ASKED},
    "a": {ASKED: ANSWERED},
}
#: The state after a user or assistant turn, whichever is due.
_DUE = _AFTER["u"] | _AFTER["a"]
#: Inserts that complete a conversation ending in each state.
_CLOSING = ("", INSERT * 2, INSERT, "")
NEVER = float("inf")


@lru_cache(None)
def _edits(symbol: str, state: int) -> list[tuple[int, str, int]]:
    """Ways (cost, edits, next state) to deal with one turn, inserts before it included.

    A symbol is the initial of the turn's role, in upper case for a turn that was cut
    off, or ``x`` for one that has to go.
    """
    ways, inserted = [], ""
    for _ in range(3):
        before = len(inserted) * COSTS[INSERT]
        ways.append((before + COSTS[DELETE], inserted + DELETE, state))
        if symbol != "x":
            stays = before + TRUNCATED_COST * symbol.isupper()
            kept = _AFTER.get(symbol.lower(), {}).get(state)
            if kept is not None:
                ways.append((stays + COSTS[KEEP], inserted + KEEP, kept))
            ways.append((stays + COSTS[REROLE], inserted + REROLE, _DUE[state]))
        state, inserted = _DUE[state], inserted + INSERT
    return ways


@lru_cache(10_000)
def _forward(vector: tuple, symbol: str) -> tuple[tuple, int]:
    """The (cost, place) of every state after a turn, and a cost common to all.

    ``place`` orders the states by the edits that lead to them.
    """
    best = {}
    for state, (cost, place) in enumerate(vector):
        for added, edits, after in _edits(symbol, state) if cost < NEVER else ():
            best[after] = min(best.get(after, (NEVER,)), (cost + added, place, edits))
    order = sorted(best, key=lambda s: best[s][1:])
    least = min(b[0] for b in best.values())
    return tuple((best[s][0] - least, order.index(s)) if s in best else (NEVER, 0) for s in STATES), least


@lru_cache(10_000)
def _backward(vector: tuple, symbol: str) -> tuple:
    """The cost from every state before a turn to the end, less the smallest."""
    costs = [min(added + vector[after] for added, _, after in _edits(symbol, state)) for state in STATES]
    return tuple(c - min(costs) for c in costs)


def _solve(symbols: str, low: int, high: int, start: int, goal: tuple) -> Iterator[str]:
    if high - low == 1:
        yield min((added + goal[after], edits) for added, edits, after in _edits(symbols[low], start))[1]
        return
    middle = (low + high) // 2
    ahead = tuple((0, 0) if s == start else (NEVER, 0) for s in STATES)
    for i in range(low, middle):
        ahead, _ = _forward(ahead, symbols[i])
    behind = goal
    for i in range(high - 1, middle - 1, -1):
        behind = _backward(behind, symbols[i])
    crossing = min(STATES, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    yield from _solve(symbols, low, middle, start, tuple(0 if s == crossing else NEVER for s in STATES))
    yield from _solve(symbols, middle, high, crossing, goal)


def cheapest_edits(symbols: str) -> str:
    """The cheapest edits of a conversation, the alphabetically first among equals."""
    if not symbols:
        return ""
    goal = tuple(len(c) * COSTS[INSERT] for c in _CLOSING)
    edits = "".join(_solve(symbols, 0, len(symbols), START, goal))
    state, turns = START, iter(symbols)
    for edit in edits:
        symbol = next(turns) if edit != INSERT else ""
        if edit != DELETE:
            state = _AFTER[symbol.lower()][state] if edit == KEEP else _DUE[state]
    return edits + _CLOSING[state]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its fault and edit, and the inserted ones.

    Columns: conv_id; place, the order within the conversation; turn, role and text
    after the edit (turn is null for inserted ones); fault: ``blank``, ``duplicate``
    (role and text as in an earlier turn) or ``truncated`` (not ending in . ! or ?),
    the first that holds; edit: K keep, R other role, D delete, I insert; cost; gap, how
    many turn numbers are missing before it; misplaced, whether its role may not follow
    the previous one. Rows with edit D do not belong to the repaired conversation.

    Turns are taken by number, nulls first, equal numbers by role and text. A null role
    or text counts as one blank. Rows with a null conv_id are one conversation. Other
    columns are not read. Each conversation is repaired in one task, which holds about
    a hundred bytes for each turn and no more than a fixed part of its text.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversation() -> Iterator[tuple]:
            held.seek(0)
            state, waiting = START, iter(symbols)
            for place, edit in enumerate(cheapest_edits("".join(symbols))):
                if edit == INSERT:
                    row = None, "", "", None, 0, False
                else:
                    symbol, row = next(waiting), pickle.load(held)
                turn, role, text, fault, gap, misplaced = row
                if edit != DELETE:
                    state = _AFTER[symbol.lower()][state] if edit == KEEP else _DUE[state]
                if edit in (INSERT, REROLE):
                    role = "user" if state == ASKED else "assistant"
                cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                yield current, place, turn, role, text, fault, edit, cost, gap, misplaced

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            for row in conversation():
                out.append(row)
                if len(out) == BATCH_TURNS:
                    yield packed(out)
                    out.clear()

        out, symbols, current = [], [], None
        for batch in batches:
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not symbols or conv_id != current:
                    if symbols:
                        yield from finished()
                    held = SpooledTemporaryFile(SPOOL_BYTES)
                    current, symbols, seen, last_turn, last_role = conv_id, [], set(), None, None
                content = text.strip(" \t\n\x0b\f\r")
                key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
                fault = "blank" if not content else "duplicate" if key in seen else "truncated" if content[-1] not in ".!?" else None
                seen.add(key)
                initial = role[:1] if role[:1] in _AFTER else "o"
                symbols.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
                gap = max(turn - last_turn - 1, 0) if last_turn is not None else 0
                misplaced = last_role is not None and last_role + role[:1] not in ("su", "ua", "au")
                last_turn, last_role = turn, role[:1]
                pickle.dump((turn, role, text, fault, gap, misplaced), held)
        if symbols:
            yield from finished()
        if out:
            yield packed(out)

    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    id_type = rows.schema["conv_id"].dataType.simpleString()
    columns = {
        "conv_id": id_type, "place": "bigint", "turn": "bigint", "role": "string", "text": "string", "fault": "string",
        "edit": "string", "cost": "bigint", "gap": "bigint", "misplaced": "boolean",
    }
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns.items()])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(repair, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
