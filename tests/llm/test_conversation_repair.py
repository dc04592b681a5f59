"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from martlet.llm.conversation_repair import (SYMBOL_OF, cheapest_edits, repair_conversations, repair_report)

SCHEMA = "conv_id long, turn long, role string, text string, step string"
LONG = "x. " * 200_000


def best_by_search(rows):
    """(cost, letters, role initials) of the cheapest edits, by trying them in order of cost."""
    waiting, most = [(0, "", 0, "")], 2 * len(rows) + 2
    while waiting:
        cost, edits, at, kept = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", kept):
            return cost, edits
        if len(kept) < most and re.fullmatch("s?(ua)*u?", kept):
            for role in "ua":
                heapq.heappush(waiting, (cost + 5, edits + "I", at, kept + role))
            if at < len(rows):
                letter, gone, cut = rows[at]
                heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, kept))
                if not gone:
                    heapq.heappush(waiting, (cost + 5 * cut, edits + "K", at + 1, kept + letter))
                    for role in "ua":
                        heapq.heappush(waiting, (cost + 1 + 5 * cut, edits + "R", at + 1, kept + role))
    raise AssertionError("no repair found")


def symbols(rows):
    return bytes(0 if gone else SYMBOL_OF[letter if letter in "sua" else "", cut] for letter, gone, cut in rows)


def test_edits_are_cheapest_and_first_in_order():
    kinds = [("u", True, False), *itertools.product("suat", (False,), (False, True))]
    cases = [list(rows) for size in range(3) for rows in itertools.product(kinds, repeat=size)]
    rng = random.Random(3)
    cases += [[rng.choice(kinds) for _ in range(rng.randint(3, 7))] for _ in range(150)]
    for rows in cases:
        assert cheapest_edits(symbols(rows)) == best_by_search(rows), rows


def test_a_million_rows():
    cost, edits = cheapest_edits(symbols([("u", False, False), ("a", False, False)]) * 500_000)
    assert (cost, len(edits), set(edits)) == (0, 1_000_000, {"K"})


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 5, "assistant", "Second."), (2, 3, "user", "First."), (2, 5, "assistant", "Second."),
        (3, None, None, None), (3, 1, "user", " \n"), (4, 0, "user", "Cut off"), (4, 4, "assistant", "Yes. \n"),
        (5, 0, "user", LONG), (5, 1, "assistant", "Yes."), (None, 0, "user", "No conversation."), (6, 1, "", "No role."),
    ]
    return spark.createDataFrame([(*row, "own column") for row in rows], SCHEMA).repartition(4)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(turns):
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello.\nassistant:Hi!")),
        2: (1, 0, 1, 0, 1, 2, "KKD", digest("user:First.\nassistant:Second.")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest("")),
        4: (3, 0, 0, 1, 0, 4, "DD", digest("")),
        5: (0, 0, 0, 0, 0, 0, "KK", digest(f"user:{LONG}\nassistant:Yes.")),
        6: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }


def test_edited_rows(spark, turns):
    rows = repair_conversations(turns).where("conv_id = 2").orderBy("step").collect()
    assert [tuple(row)[1:] for row in rows] == [
        (0, "K", 3, "user", "First."), (1, "K", 5, "assistant", "Second."), (2, "D", 5, "assistant", "Second.")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
