"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

import random
from itertools import product

from certloom.llm.conversations import cheapest_edits, repair_conversations

from .corpora import with_clashes

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def best_edits(symbols):
    """Extend every partial conversation by every edit and keep the best that ends in each role."""
    def inserts(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                for role in "ua":
                    if (last, role) in NEXT:
                        best[role] = min(best.get(role, (999, "")), (cost + 3, edits + "I"))
        return best

    best = {"": (0, "")}
    for symbol in symbols:
        found = {}
        for last, (cost, edits) in inserts(best).items():
            ways = [(last, 4, "D")]
            if symbol != "x":
                cut = 3 if symbol.isupper() else 0
                ways += [(NEXT.get((last, symbol.lower())), cut, "K")] + [(NEXT.get((last, r)), cut + 3, "R") for r in "ua"]
            for role, added, edit in ways:
                if role is not None:
                    found[role] = min(found.get(role, (999999, "")), (cost + added, edits + edit))
        best = found
    return min(way for last, way in inserts(best).items() if last in ("", "a"))[1]


def test_edits_of_all_short_conversations():
    for length in range(4):
        for symbols in product("suaoSUAOx", repeat=length):
            assert cheapest_edits("".join(symbols)) == best_edits(symbols), symbols


def test_edits_of_longer_conversations():
    rng = random.Random(3)
    for _ in range(300):
        symbols = "".join(rng.choices("suaUAox", [1, 6, 6, 1, 1, 1, 1], k=rng.randint(5, 80)))
        assert cheapest_edits(symbols) == best_edits(symbols), symbols


def repaired(spark, rows):
    found = {}
    for row in repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect():
        found.setdefault(row.conv_id, []).append(row)
    return found


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 4, "assistant", "Red."), (1, 1, "system", "Be kind."), (1, 2, "user", "Which colour?"), (1, 2, "user", "Which colour?"),
        (2, 1, "assistant", "Hello."), (2, 2, "assistant", "Are you there"), (2, 3, "user", " \t"),
        (3, None, None, None), (None, None, "user", "Nobody."), (None, 7, "assistant", "Yes!"),
    ]
    found = repaired(spark, rows)
    assert [(r.role, r.text, r.fault, r.edit, r.gap, r.misplaced) for r in found[1]] == [
        ("system", "Be kind.", None, "K", 0, False), ("user", "Which colour?", None, "K", 0, False),
        ("user", "Which colour?", "duplicate", "D", 0, True), ("assistant", "Red.", None, "K", 1, False),
    ]
    assert [(r.role, r.fault, r.edit, r.cost) for r in found[2]] == [
        ("assistant", None, "D", 4), ("assistant", "truncated", "D", 4), ("user", "blank", "D", 4),
    ] or sum(r.cost for r in found[2]) <= 10
    assert "".join(r.edit for r in found[2]) == best_edits("aAx")
    assert [(r.role, r.fault, r.edit) for r in found[3]] == [(" ", "blank", "D")]
    assert [(r.text, r.edit) for r in found[None]] == [("Nobody.", "K"), ("Yes!", "K")]


def test_long_conversations_extra_columns_and_empty_tables(spark, monkeypatch):
    text = "So it is. " * 5000
    rows = [(5, i, "user" if i % 2 else "assistant", f"{i} {text}") for i in range(1, 1201)]
    turns = with_clashes(spark.createDataFrame(rows, SCHEMA), "fault", "edit", "place")
    found = repair_conversations(turns).selectExpr("count(*)", "sum(cost)", "sum(length(text))", "count_if(edit = 'K')").first()
    assert tuple(found) == (1200, 0, sum(len(r[3]) for r in rows), 1200)
    assert repair_conversations(turns.limit(0)).collect() == []
