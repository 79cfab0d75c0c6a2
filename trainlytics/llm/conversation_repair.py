"""Repairs the turn order of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Each turn is kept (cost 0), given the role user or assistant (1) or deleted (2), and an empty user or assistant turn
can be inserted anywhere (5). Blank turns and repeats of an earlier turn (same role and text) must be deleted; a cut-off
turn, whose last character is none of ``. ! ?``, costs 5 more unless it is deleted. The edits are written as ``K``, ``R``, ``D``
and ``I``; of equally cheap repairs, the one whose edits come first in ASCII order is taken.

The search is a Viterbi search over four states, streamed: a conversation is read turn by turn, in any length. The
best path to each state hangs in a tree of back pointers with reference counts. As soon as all paths share an ancestor, the
edits up to it are final and leave memory. Only the part on which the paths still differ is kept, and equally cheap
paths are compared over the whole of it.

Turns are ordered by turn number (NULL first), then role and text. NULL roles and texts count as empty. Repeated rows are
repeats of a turn. A NULL conversation id forms a conversation of its own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

WHITE_SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What was written so far: nothing, only a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that each state expects next, and the state after it.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: What it takes at most to end as well from one state as from another: a path that costs more than that can be dropped.
DETOUR = {
    EMPTY: {SYSTEM: 0, USER: INSERT, ASSISTANT: 0},
    SYSTEM: {EMPTY: 2 * INSERT, USER: INSERT, ASSISTANT: 2 * INSERT},
    USER: {EMPTY: INSERT + DELETE, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {EMPTY: DELETE, SYSTEM: 0, USER: INSERT},
}


@dataclass(eq=False)
class Step:
    """The edits made at one turn on a path: their initials and the (edit, role, text) of each."""

    parent: Step | None
    edits: str
    turns: tuple[tuple[str, str, str], ...]
    children: list[Step] = field(default_factory=list)


def _suffixes(a: Step, b: Step, end_a: str, end_b: str) -> tuple[str, str]:
    """The edits of two paths since they parted; all paths have a step for each turn."""
    left, right = [end_a], [end_b]
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.parent, b.parent
    return "".join(reversed(left)), "".join(reversed(right))


class Repair:
    """The repair of one conversation; ``emit`` gets each (edit, role, text) once it is final."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.emit = emit
        self.root = Step(None, "", ())
        self.best: dict[int, tuple[int, Step]] = {EMPTY: (0, self.root)}

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Reads the next turn."""
        found: dict[int, tuple[int, Step, str, tuple]] = {}

        def offer(state: int, cost: int, parent: Step, edits: str, turns: tuple) -> None:
            old = found.get(state)
            if old is None or cost < old[0]:
                found[state] = (cost, parent, edits, turns)
            elif cost == old[0]:
                new, known = _suffixes(parent, old[1], edits, old[2])
                if new < known:
                    found[state] = (cost, parent, edits, turns)

        extra = CUT_OFF if fault == TRUNCATED else 0
        for state, (cost, step) in self.best.items():
            offer(state, cost + DELETE, step, "D", (("D", role, text),))
            if fault in (BLANK, DUPLICATE):
                continue
            if state == EMPTY and role[:1] == "s":
                offer(SYSTEM, cost + extra, step, "K", (("K", role, text),))
            # The turn takes the next place, or the one after it if an empty turn fills the next.
            wanted, after = NEXT[state]
            filled, beyond = NEXT[after]
            inserted = ("I", wanted, "")
            for target, name, edits, turns, more in ((after, wanted, "", (), 0), (beyond, filled, "I", (inserted,), INSERT)):
                if role[:1] == name[0]:
                    offer(target, cost + more + extra, step, edits + "K", (*turns, ("K", role, text)))
                else:
                    offer(target, cost + more + extra + REROLE, step, edits + "R", (*turns, ("R", name, text)))

        before = [step for _, step in self.best.values()]
        self.best = {}
        for state, (cost, parent, edits, turns) in found.items():
            if not any(cost > other[0] + DETOUR[s][state] for s, other in found.items() if s != state):
                step = Step(parent, edits, turns)
                parent.children.append(step)
                self.best[state] = (cost, step)
        self._settle(before)

    def _settle(self, tips: list[Step]) -> None:
        """Drops steps that no path needs any more, and emits those that all paths share."""
        for step in tips:
            while not step.children and step.parent is not None:
                parent = step.parent
                parent.children.remove(step)
                step.parent = None
                step = parent
        while len(self.root.children) == 1:
            (only,) = self.root.children
            self.root.children, only.parent, self.root = [], None, only
            for turn in only.turns:
                self.emit(*turn)

    def finish(self) -> int:
        """Emits the rest of the best repair and returns the cost of all of it."""
        chosen = None
        for state, (cost, step) in self.best.items():
            closing = []
            while state not in (EMPTY, ASSISTANT):
                role, state = NEXT[state]
                closing.append(("I", role, ""))
            new = (cost + INSERT * len(closing), step, "I" * len(closing), closing)
            if chosen is None or new[0] < chosen[0]:
                chosen = new
            elif new[0] == chosen[0]:
                left, right = _suffixes(step, chosen[1], new[2], chosen[2])
                if left < right:
                    chosen = new
        cost, step, _, closing = chosen
        rest = []
        while step is not self.root:
            rest.append(step.turns)
            step = step.parent
        for turns in (*reversed(rest), closing):
            for turn in turns:
                self.emit(*turn)
        return cost


def with_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation``, ``turn``, ``role``, ``text`` and the first ``fault`` of each turn, in order within each conversation.

    Repeats are found per role and text, so the turns of a very long conversation are spread over all tasks there.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conversation", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    return (
        rows.withColumn("copy", F.row_number().over(same))
        .withColumn("fault", fault)
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text", "copy")
        .select("conversation", "turn", "role", "text", "fault")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """(does a new conversation begin, row) of each turn, in order."""
    before: object = batches
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield row[0] != before, row
            before = row[0]


def repaired_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits of each repair in order: ``conversation, step, edit, role, text``.

    Without the rows whose edit is ``D``, these are the repaired conversations.
    """
    faulty = with_faults(turns, conversation, turn, role, text)
    schema = StructType([StructField("conversation", faulty.schema[0].dataType)]).add("step", "long").add("edit", "string")
    schema = schema.add("role", "string").add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, done, step, at = None, [], 0, None
        types = None

        def emit(edit: str, role: str, text: str) -> None:
            nonlocal step
            done.append((at, step, edit, role, text))
            step += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        def typed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal types
            for batch in source:
                types = [batch.schema.types[0], pa.int64(), pa.string(), pa.string(), pa.string()]
                yield batch

        for new, (key, _, role, text, fault) in _conversations(typed(batches)):
            if new:
                if repair:
                    repair.finish()
                repair, at, step = Repair(emit), key, 0
            repair.add(role, text, fault)
            if len(done) >= 1000:
                yield flush()
        if repair:
            repair.finish()
        if done:
            yield flush()

    return faulty.mapInArrow(run, schema)


class Summary:
    """What :func:`repair_summary` tells of one conversation."""

    def __init__(self, key: object):
        self.key, self.counts, self.illegal = key, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0
        self.least = self.turn = self.initial = None
        self.distinct = 0
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0
        self.repair = Repair(self._write)

    def _write(self, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.least = turn if self.least is None else self.least
            self.turn, self.distinct = turn, self.distinct + 1
        if fault:
            self.counts[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.repair.add(role, text, fault)

    def finish(self) -> tuple:
        cost = self.repair.finish()
        gaps = 0 if self.turn is None else self.turn - self.least + 1 - self.distinct
        return (self.key, gaps, *self.counts.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def repair_summary(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its cost.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``, ``duplicate`` and ``truncated`` count each
    turn's first fault; ``illegal`` counts neighbouring turns whose roles may not follow each other. ``audit`` holds the
    initials of all edits and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    faulty = with_faults(turns, conversation, turn, role, text)
    schema = StructType([StructField(conversation, faulty.schema[0].dataType)])
    for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, key_type = None, [], None

        def flush() -> pa.RecordBatch:
            types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        def typed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in source:
                key_type = batch.schema.types[0]
                yield batch

        for new, (key, *rest) in _conversations(typed(batches)):
            if new:
                if current:
                    done.append(current.finish())
                current = Summary(key)
            current.add(*rest)
            if len(done) >= 1000:
                yield flush()
        if current:
            done.append(current.finish())
        if done:
            yield flush()

    return faulty.mapInArrow(run, schema)
