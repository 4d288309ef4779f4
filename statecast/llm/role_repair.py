"""Repair conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn and then user and assistant turns in pairs. A
generalised LR parser reads the turns one by one and tries every edit that the grammar allows: keep a turn, delete
it, give it to the other speaker, or insert an empty one. All attempts share one graph-structured stack, in which
those with the same top go on as one, with the cheapest edits that lead there.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The parse table of the grammar, by state and by the role's initial or the rule's left side:
#   talk -> head pairs | nothing;   head -> s | nothing;   pairs -> pairs u a | u a
START, HEAD, PAIRS = 0, 1, 5
SHIFT = {(START, "s"): 2, (HEAD, "u"): 3, (3, "a"): 4, (PAIRS, "u"): 6, (6, "a"): 7}
#: States in which a rule is complete: how many states it takes off the stack, and its left side.
REDUCE = {2: (1, "head"), 4: (2, "pairs"), 7: (3, "pairs")}
GOTO = {(START, "head"): HEAD, (HEAD, "pairs"): PAIRS}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a cut-off turn costs unless it is deleted.
CUT_OFF_COST = 3
NAMES = {KEEP: "keep", REROLE: "rerole", DELETE: "delete", INSERT: "insert"}

SPACE = r"\x20\x09-\x0D"

#: Rows given out at a time, and undecided rows from which on the parser looks for edits that are certain.
BATCH_ROWS, UNDECIDED = 2_000, 64

Stack = tuple[int, ...]


@lru_cache(maxsize=None)
def advance(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of this role, or None where the grammar has no such turn."""
    if stack[-1] == START and initial == "u":
        stack = (*stack, GOTO[START, "head"])
    state = SHIFT.get((stack[-1], initial))
    if state is None:
        return None
    stack = (*stack, state)
    while stack[-1] in REDUCE:
        length, rule = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack = (*stack, GOTO[stack[-1], rule])
    return stack


class Repair:
    """The cheapest edits of one conversation so far, for each top of the stack.

    Of equally cheap edits, those whose initials come first in ASCII win. Edits are compared from the last certain
    one on; of two equally cheap ones that lead to the same top, neither can begin with the other, so what follows
    never changes which is first.
    """

    def __init__(self) -> None:
        self.tops: dict[int, tuple[int, str, Stack]] = {START: (0, "", (START,))}
        self._insert()

    def _offer(self, tops: dict, cost: int, edits: str, stack: Stack | None) -> bool:
        if stack is None or (stack[-1] in tops and tops[stack[-1]][:2] <= (cost, edits)):
            return False
        tops[stack[-1]] = (cost, edits, stack)
        return True

    def _insert(self) -> None:
        """Let every attempt also go on with inserted turns, as long as that leads anywhere cheaper."""
        waiting = list(self.tops.values())
        while waiting:
            cost, edits, stack = waiting.pop()
            for initial in "ua":
                longer = advance(stack, initial)
                if self._offer(self.tops, cost + COST[INSERT], edits + INSERT, longer):
                    waiting.append(self.tops[longer[-1]])

    def read(self, initial: str, fault: str | None) -> None:
        tops: dict[int, tuple[int, str, Stack]] = {}
        extra = CUT_OFF_COST if fault == "truncated" else 0
        for cost, edits, stack in self.tops.values():
            self._offer(tops, cost + COST[DELETE], edits + DELETE, stack)
            if fault not in ("blank", "duplicate"):
                self._offer(tops, cost + COST[KEEP] + extra, edits + KEEP, advance(stack, initial))
                for other in "ua":
                    self._offer(tops, cost + COST[REROLE] + extra, edits + REROLE, advance(stack, other))
        self.tops = tops
        self._insert()

    def certain(self) -> str:
        """Edits that all attempts agree on; they are given out once."""
        common = os.path.commonprefix([edits for _, edits, _ in self.tops.values()])
        self.tops = {top: (cost, edits[len(common) :], stack) for top, (cost, edits, stack) in self.tops.items()}
        return common

    def finish(self) -> str:
        """The remaining edits of the cheapest attempt that ends as a sound conversation."""
        return min(self.tops[top] for top in (START, PAIRS) if top in self.tops)[1]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id, turn, role, text``) and every inserted one, with what was done to it.

    Returns ``conv_id, turn, old_role, role, text, fault, edit``. A conversation's rows lie together and in order;
    the repaired conversation is what ``edit`` does not ``delete``. Turns are read by ``turn``, nulls first, then by
    role and text. ``fault`` is the first of these that holds: ``blank`` has nothing but white space, ``duplicate``
    has role and text of an earlier turn, ``truncated`` does not end in ``.``, ``!`` or ``?``. The first two must be
    deleted.

    A null role or text counts as one space, so such a turn is rerolled or blank; rows without ``conv_id`` form one
    conversation. Other columns are ignored, and an empty table stays empty. A conversation passes through
    one task as a stream, of which only turns whose edits are still open are held.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    ).repartition("conv_id")
    in_turn = F.col("turn").asc_nulls_first()
    # Conversations already lie together, so this only sorts within each task.
    same = Window.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy(in_turn)
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", in_turn, "role", "text")
    types = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return ordered.mapInArrow(
        _repair,
        f"conv_id {types['conv_id']}, turn {types['turn']}, old_role string, role string, text string,"
        " fault string, edit string",
    )


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    conversation: object = None
    repair: Repair | None = None
    undecided: list[tuple] = []
    speaker = "user"  # whose turn is next
    types: list[pa.DataType] = []

    def apply(edits: str) -> None:
        nonlocal speaker, undecided
        rows = iter(undecided)
        for edit in edits:
            turn, old, text, fault = (None, None, "", None) if edit == INSERT else next(rows)
            role = old if edit in (KEEP, DELETE) else speaker
            if edit != DELETE:
                speaker = "assistant" if role[:1] == "u" else "user"
            done.append((conversation, turn, old, role, text, fault, NAMES[edit]))
        undecided = list(rows)

    def given_out() -> pa.RecordBatch:
        columns = [pa.array(c, type=t) for c, t in zip(zip(*done), [*types, *[pa.string()] * 5])]
        done.clear()
        return pa.RecordBatch.from_arrays(
            columns, ["conv_id", "turn", "old_role", "role", "text", "fault", "edit"]
        )

    for batch in batches:
        types = [batch.schema.field(c).type for c in ("conv_id", "turn")]
        for conv, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if repair is None or conv != conversation:
                if repair:
                    apply(repair.finish())
                conversation, repair, speaker = conv, Repair(), "user"
            repair.read(role[:1], fault)
            undecided.append((turn, role, text, fault))
            if len(undecided) % UNDECIDED == 0:
                apply(repair.certain())
            if len(done) >= BATCH_ROWS:
                yield given_out()
    if repair:
        apply(repair.finish())
    if done:
        yield given_out()


def describe_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` in ``conversations``: its faults before the repair, and the edits.

    ``repaired`` must come straight from ``repair_conversations``, since its order counts. ``gaps`` is the number of
    turn numbers missing between the first and the last, ``illegal`` that of neighbours whose roles cannot follow each
    other, ``cost`` that of all edits, and ``audit`` their initials. ``repaired_sha256`` is taken over the lines
    ``role:text`` of the repaired conversation.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    found = repaired.select("conv_id", "turn", "old_role", "role", "text", "fault", "edit").mapInArrow(
        _describe,
        f"of {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string",
    )
    return (
        conversations.select("conv_id")
        .distinct()
        .join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )


class _Description:
    """Counts of one conversation, kept up as its rows pass."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.n_turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.is_empty = True

    def add(self, turn: int | None, old: str | None, role: str, text: str, fault: str | None, edit: str) -> None:
        initial = edit[0].upper()
        self.edits.append(initial)
        self.cost += COST[initial] + (CUT_OFF_COST if fault == "truncated" and initial != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if initial != INSERT:
            if self.last_initial is not None:
                self.illegal += self.last_initial + old[:1] not in ("su", "ua", "au")
            self.last_initial = old[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.n_turns += 1
        if initial != DELETE:
            self.digest.update(f"{'' if self.is_empty else chr(10)}{role}:{text}".encode())
            self.is_empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return (
            self.conv_id,
            gaps,
            *self.faults.values(),
            self.illegal,
            self.cost,
            "".join(self.edits),
            self.digest.hexdigest(),
        )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["of", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current: _Description | None = None

    def given_out(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * 6, *[pa.string()] * 2]
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names)

    id_type = pa.null()
    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        rows = []
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if current is None or conv != current.conv_id:
                if current:
                    rows.append(current.row())
                current = _Description(conv)
            current.add(*turn)
        if rows:
            yield given_out(rows, id_type)
    if current:
        yield given_out([current.row()], id_type)
