"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system message followed by
one or more pairs of a user and an assistant message; only the first letter of
a role counts. Going through the rows by turn, each one is kept (0), given the
role user or assistant (1) or deleted (2), and empty user or assistant messages
are inserted where needed (5). Blank rows and repeats of an earlier message of
the conversation must be deleted. A row that stays although its text breaks
off, without a full stop, exclamation or question mark at its end, costs 5 more.

The cost of finishing the conversation from each of its four grammar states is
a short vector. Less its smallest entry it takes few different values, so a
table holds what every possible block of four rows makes of each of them. The
conversation is read backwards through that table, one lookup a block, and the
vectors inside a block are worked out again, from its end, when its edits are
chosen. As every choice then knows the cost of all that follows, the edits are
the cheapest ones, and of equally cheap ones those whose letters (D, I, K, R)
come first in order.

Null roles and texts count as one space. Rows of one turn are ordered by role,
then text, and rows without a turn come first. Rows without a conversation id
belong to no conversation and are left out. A role that does not begin with s, u
or a cannot stay, nor can an empty one. An empty table gives an empty result;
other columns are ignored. A conversation is read by one task, which keeps a
byte a row and moves its texts to a temporary file once they exceed 32 MB.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK = 4
HELD_BYTES = 32 << 20

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Grammar states: nothing yet, after the system message, after a user's, after an assistant's.
STATES = range(4)
ENDS = (0, 3)
# The state that a kept row leads to, by its role's first letter.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# The state that the one role possible besides a first system message leads to, and that role.
ONWARD = (2, 2, 3, 2)
ONWARD_ROLE = ("user", "user", "assistant", "user")
# Symbol 0 is a row that must go; the others tell the role's first letter and whether the text breaks off.
SYMBOLS = [None, *((letter, cut) for letter in ("", "s", "u", "a") for cut in (False, True))]
SYMBOL_OF = {symbol: i for i, symbol in enumerate(SYMBOLS)}


def with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs from each state if messages may be inserted first."""
    for _ in range(2):
        costs = [min(costs[q], INSERT + costs[ONWARD[q]]) for q in STATES]
    return tuple(costs)


def row_choices(symbol: int, state: int, after: tuple[float, ...]) -> Iterator[tuple[str, float, int]]:
    """(edit, cost with all that follows, next state) for one row, edits in order of their letters."""
    yield "D", DELETE + after[state], state
    if SYMBOLS[symbol] is not None:
        letter, cut = SYMBOLS[symbol]
        kept = KEPT.get(letter, {}).get(state)
        if kept is not None:
            yield "K", TRUNCATED * cut + after[kept], kept
        yield "R", REROLE + TRUNCATED * cut + after[ONWARD[state]], ONWARD[state]


@dataclass
class Transitions:
    """What a row, and what every block of rows, makes of each cost vector.

    ``row[v, s]`` is the vector before symbol ``s`` if vector ``v`` follows it,
    and ``row_cost`` what was taken off its entries; ``block`` and
    ``block_cost`` hold the same for :data:`BLOCK` symbols read as one number.
    """

    vectors: list[tuple[float, ...]] = field(default_factory=list)
    row: np.ndarray = None
    row_cost: np.ndarray = None
    block: np.ndarray = None
    block_cost: np.ndarray = None


@lru_cache(maxsize=1)
def transitions() -> Transitions:
    found = Transitions([with_inserts([0 if q in ENDS else float("inf") for q in STATES])])
    number = {found.vectors[0]: 0}
    rows, costs = [], []
    for vector in found.vectors:  # grows on the way
        rows.append([])
        costs.append([])
        for symbol in range(len(SYMBOLS)):
            before = with_inserts([min(cost for _, cost, _ in row_choices(symbol, q, vector)) for q in STATES])
            least = min(before)
            reduced = tuple(cost - least for cost in before)
            if reduced not in number:
                number[reduced] = len(found.vectors)
                found.vectors.append(reduced)
            rows[-1].append(number[reduced])
            costs[-1].append(int(least))
    found.row, found.row_cost = np.array(rows), np.array(costs)
    block, cost = found.row, found.row_cost
    for _ in range(BLOCK - 1):
        # One more symbol in front of the block: it leads on from the vector that the block leaves.
        cost = (cost[:, None, :] + found.row_cost[block].transpose(0, 2, 1)).reshape(len(block), -1)
        block = found.row[block].transpose(0, 2, 1).reshape(len(block), -1)
    found.block, found.block_cost = block, cost
    return found


@lru_cache(maxsize=4096)
def row_edits(symbol: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """Letters of the cheapest edits up to and with one row, and the state they lead to."""
    now = with_inserts([min(cost for _, cost, _ in row_choices(symbol, q, after)) for q in STATES])
    letters = ""
    while letters[-1:] in ("", "I"):
        choices = [*row_choices(symbol, state, after), ("I", INSERT + now[ONWARD[state]], ONWARD[state])]
        letter, state = min((letter, to) for letter, cost, to in choices if cost == now[state])
        letters += letter
    return letters, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as row symbols."""
    table = transitions()
    base = len(SYMBOLS)
    first = len(symbols) % BLOCK
    cost, vector, ends = 0, 0, []
    for at in range(len(symbols) - BLOCK, -1, -BLOCK):
        code = 0
        for symbol in symbols[at:at + BLOCK]:
            code = code * base + symbol
        ends.append(vector)
        cost += int(table.block_cost[vector, code])
        vector = int(table.block[vector, code])
    ends.append(vector)
    for symbol in reversed(symbols[:first]):
        cost += int(table.row_cost[vector, symbol])
        vector = int(table.row[vector, symbol])
    cost += int(table.vectors[vector][0])

    edits, state, at = [], 0, 0
    for size in [first, *[BLOCK] * (len(symbols) // BLOCK)]:
        inside = [ends.pop()]
        for symbol in reversed(symbols[at:at + size]):
            inside.append(int(table.row[inside[-1], symbol]))
        for symbol in symbols[at:at + size]:
            inside.pop()
            letters, state = row_edits(symbol, state, table.vectors[inside[-1]])
            edits.append(letters)
        at += size
    while state not in ENDS:
        edits.append("I")
        state = ONWARD[state]
    return cost, "".join(edits)


class Conversation:
    """Rows of one conversation in order; long ones wait in a temporary file."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.symbols = bytearray()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self._role = None
        self._rows = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, fault: str | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if self._role is not None and self._role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self._role = role[:1]
        if fault is not None:
            self.faults[fault] += 1
        letter = role[:1] if role[:1] in KEPT else ""
        self.symbols.append(0 if fault in ("blank", "duplicate") else SYMBOL_OF[letter, fault == "truncated"])
        marshal.dump((turn, role, text), self._rows)

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def edited(self, edits: str) -> Iterator[tuple[str, int | None, str, str]]:
        """(edit, turn, role, text) for each edit, deleted rows included."""
        self._rows.seek(0)
        state = 0
        for edit in edits:
            turn, role, text = (None, "", "") if edit == "I" else marshal.load(self._rows)
            if edit in "IR":
                role, state = ONWARD_ROLE[state], ONWARD[state]
            elif edit == "K":
                state = KEPT[role[:1]][state]
            yield edit, turn, role, text

    def close(self) -> None:
        self._rows.close()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    held = None
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held is None or held.conv_id != conv_id:
                if held is not None:
                    yield held
                    held.close()
                held = Conversation(conv_id)
            held.add(*row)
    if held is not None:
        yield held
        held.close()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > 1 << 22:
            yield pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*held), schema)], schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*held), schema)], schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, fault, role and text of all rows, a conversation's rows together and in order."""
    rows = (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                    F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("copy", copy).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
            .select("conv_id", "turn", fault.alias("fault"), "role", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit: conv_id, step (from 0), edit, turn, role and text after it.

    ``edit`` is K for kept, R for given another role, D for deleted or I for
    inserted rows. Leave out the deleted ones to get the repaired conversations.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((held.conv_id, step, *row) for held in _conversations(batches)
                             for step, row in enumerate(held.edited(cheapest_edits(held.symbols)[1]))), schema)

    return ordered_turns(turns).mapInArrow(
        repaired, "conv_id long, step long, edit string, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost, letters and outcome of its repair.

    ``gaps`` counts turn numbers missing between the first and the last one,
    ``illegal`` neighbouring rows whose roles do not follow one another.
    ``repaired_sha256`` is the checksum of the repaired ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(held: Conversation) -> tuple:
        cost, edits = cheapest_edits(held.symbols)
        digest, between = hashlib.sha256(), ""
        for edit, _, role, text in held.edited(edits):
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        return held.conv_id, held.gaps, *held.faults.values(), held.illegal, cost, edits, digest.hexdigest()

    return ordered_turns(turns).mapInArrow(
        lambda batches: _batches(map(report, _conversations(batches)), schema),
        f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string")
