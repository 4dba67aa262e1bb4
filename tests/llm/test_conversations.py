"""Conversation repair against an exhaustive search; all chat turns are made up."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from coverhouse.llm import conversations as talk
from coverhouse.llm.turns import cheapest_edits

FORM = re.compile("(s?(ua)+)?$")
DDL = "conv_id long, turn long, role string, text string, place string"


def _search(symbols):
    """Cheapest edits, then first letters, by trying all edits in order of cost."""
    heap, tried = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(symbols) and FORM.match(roles):
            return cost, edits
        if (at, roles) in tried or len(roles) > len(symbols) + 3:
            continue
        tried.add((at, roles))
        if at < len(symbols):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if symbols[at]:
                role, cut = divmod(symbols[at] - 1, 2)
                heapq.heappush(heap, (cost + 5 * cut, edits + "K", at + 1, roles + "sua?"[role]))
                for new in "ua":
                    heapq.heappush(heap, (cost + 5 * cut + 1, edits + "R", at + 1, roles + new))
        for new in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + new))


def test_edits_equal_an_exhaustive_search():
    chance = random.Random(3)
    for case in range(600):
        choice = range(9) if case % 2 else (1, 3, 5, 3, 5, 7)
        symbols = [chance.choice(choice) for _ in range(chance.randint(0, 7))]
        cost, edits, roles = cheapest_edits(np.array(symbols, dtype=np.int64))
        assert (cost, edits) == _search(symbols), symbols
        assert [r == "-" for r in roles] == [e in "DK" for e in edits]


def test_long_conversation_keeps_its_order():
    symbols = np.array([1, *[3, 5] * 50_000, 0, 3, 5])
    assert cheapest_edits(symbols)[:2] == (2, "K" * 100_001 + "DKK")


@pytest.fixture(scope="module")
def report(spark):
    turns = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi!\n", "x"),
        (2, 0, "user", "One.", "x"), (2, 1, "user", "Two.", "x"),
        (3, 4, "user", "Same.", "x"), (3, 4, "user", "Same.", "x"), (3, 7, "assistant", "\t", "x"),
        (3, 8, "assistant", "It ends in the", "x"), (3, None, None, None, "x"),
        (None, 1, "user", "Lost.", "x"), (None, 2, "assistant", "Found.", "x")]
    table = spark.createDataFrame(turns, DDL)
    expected = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    return table, {r.conv_id: tuple(r)[1:] for r in talk.repair_report(table, expected).collect()}


def _digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_by_hand(report):
    _, got = report
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be kind.", "user:Hello?", "assistant:Hi!\n"))
    assert got[2] == (0, 0, 0, 0, 1, 1, "KR", _digest("user:One.", "assistant:Two."))
    # Null turn, first of two equal turns, its copy, blank turn, cut-off turn: all go.
    assert got[3] == (2, 2, 1, 1, 3, 10, "DDDDD", _digest())
    assert got[4] == (0, 0, 0, 0, 0, 0, "", _digest())
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", _digest("user:Lost.", "assistant:Found."))


def test_repaired_rows(spark, report):
    table, _ = report
    more = table.where("conv_id = 2").unionByName(spark.createDataFrame(
        [(2, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(2, 40) if i != 7], DDL))
    rows = talk.apply_repairs(more, talk.plan_repairs(more)).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1, len(rows) + 1))
    assert [r.role for r in rows] == ["user", "assistant"] * (len(rows) // 2)
    empty = table.limit(0)
    assert talk.repair_report(empty, empty.select("conv_id")).count() == 0
