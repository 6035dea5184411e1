"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation has a system turn at most, then pairs of a user's and an assistant's
turn: its role initials read ``(s?(ua)+)?``. The turns are aligned with that string at
every length (Wagner-Fischer), and the cheapest edits win: turns are kept, given another
role or deleted, and empty turns are inserted. A known alignment, the incumbent, bounds how
many insertions and deletions a cheaper one can have, so only a band of the table is filled
(Ukkonen). Where several lengths cost the same, their edits are traced and compared.

Long conversations are aligned in blocks. All that one block tells the next is where in the
grammar it stopped, so memory and time grow with the turns, not with their square.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.ordered import runs_digest
from crease.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Turns aligned at once.
BLOCK = 64

#: What precedes the next turn: nothing, the system, a user, or an assistant.
START, SYSTEM, USER, ASSISTANT = "-sua"
GONE, NEVER = "x", 1 << 40


def turn_code(initial: str, fault: str | None) -> str:
    """A turn as one character: its role's initial, in capitals if it is cut off, or ``x`` if it must go."""
    if fault in ("blank", "duplicate"):
        return GONE
    role = initial if initial in ("s", "u", "a") else "o"
    return role.upper() if fault == "truncated" else role


def _take(turn: str, role: str) -> tuple[int, str]:
    """Cost and edit that give a turn the target's role."""
    if turn == GONE:
        return NEVER, ""
    extra = CUT_OFF if turn.isupper() else 0
    if turn.lower() == role:
        return extra, "K"
    return (NEVER, "") if role == SYSTEM else (extra + REROLE, "R")


TAKE = {(turn, role): _take(turn, role) for turn in "suaoSUAOx" for role in "sua"}


class Alignment:
    """Costs of aligning the last turns of a block with the last roles of a target that ends in ``last``.

    ``table[i][r]`` is the least cost of the turns from ``i`` on and the last ``r`` roles.
    """

    def __init__(self, turns: str, first: str, last: str, closing: bool) -> None:
        self.turns, self.closing = turns, closing
        self.roles = ("u" if last == ASSISTANT else "a", last)  # by the number of roles left, even and odd
        incumbent = min(self._in_place(first, ahead) for ahead in range(3))
        below: dict[int, int] = {}
        self.table = [below] * (len(turns) + 1)
        for i in range(len(turns), -1, -1):
            left = len(turns) - i
            row: dict[int, int] = {}
            for r in range(max(0, left - incumbent // DELETE), left + incumbent // INSERT + 1):
                if i == len(turns):
                    row[r] = 0 if r == 0 else INSERT * r if closing else NEVER
                    continue
                cost = below.get(r, NEVER) + DELETE
                if r:
                    cost = min(cost, row.get(r - 1, NEVER) + INSERT, below.get(r - 1, NEVER) + TAKE[turns[i], self.roles[r % 2]][0])
                row[r] = cost
            self.table[i] = below = row

    def _in_place(self, first: str, ahead: int) -> int:
        """Cost of inserting ``ahead`` roles and then keeping every turn that needn't go."""
        kept = [t for t in self.turns if t != GONE]
        roles = len(kept) + ahead
        if not roles or self.roles[roles % 2] != first or ahead and not self.turns:
            return NEVER if self.turns else INSERT * 2
        left = len(kept)
        taken = sum(TAKE[t, self.roles[(left - k) % 2]][0] for k, t in enumerate(kept))
        return taken + INSERT * ahead + DELETE * (len(self.turns) - left)

    def trace(self, i: int, r: int) -> str:
        """The edits of least cost from ``table[i][r]`` on; of several, those first in ASCII order."""
        edits = []
        while i < len(self.turns) or r:
            cost = self.table[i][r]
            below = self.table[i + 1] if i < len(self.turns) else {}
            if below.get(r, NEVER) + DELETE == cost:
                i, edit = i + 1, "D"
            elif r and self.table[i].get(r - 1, NEVER) + INSERT == cost:
                r, edit = r - 1, "I"
            else:
                i, r, edit = i + 1, r - 1, TAKE[self.turns[i], self.roles[r % 2]][1]
            edits.append(edit)
        return "".join(edits)


@lru_cache(maxsize=1 << 15)
def align(turns: str, before: str, closing: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a block of turns, by what precedes the next block.

    Turns are inserted only ahead of a turn of the block, or at the end of a ``closing`` one.
    """
    found: dict[str, list[tuple[int, str]]] = {before: [(DELETE * len(turns), "D" * len(turns))]}
    first = "a" if before == USER else "u"
    for last in (USER, ASSISTANT):
        costs = Alignment(turns, first, last, closing)
        begins = lambda r: r > 0 and costs.roles[r % 2] == first
        own = {r: c for r, c in costs.table[0].items() if begins(r)}
        least = min(own.values(), default=NEVER)
        options = [(least, costs.trace(0, r)) for r, c in own.items() if c == least < NEVER]
        for k, turn in enumerate(turns if before == START else ""):
            if turn in "sS":  # the turns ahead of the system's are deleted
                spent = DELETE * k + TAKE[turn, SYSTEM][0]
                after = costs.table[k + 1]
                least = min((c for r, c in after.items() if begins(r)), default=NEVER)
                options += [(spent + least, "D" * k + "K" + costs.trace(k + 1, r)) for r, c in after.items() if begins(r) and c == least < NEVER]
                deleted = len(turns) - k - 1
                found.setdefault(SYSTEM, []).append((spent + DELETE * deleted, "D" * k + "K" + "D" * deleted))
        if options:
            found.setdefault(last, []).extend(options)
    return {after: min(options) for after, options in found.items()}


class Conversation:
    """Faults and edits of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.lowest = self.highest = self.initial = None
        self.numbers = 0
        self.turns: list[str] = []
        self.settled: list[str] = []
        self.open = {START: (0, "")}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest = turn
            self.numbers += 1
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        if len(self.turns) == BLOCK:
            self._advance(False)
        self.turns.append(turn_code(initial, fault))

    def _advance(self, closing: bool) -> None:
        block, self.turns = "".join(self.turns), []
        reached: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in self.open.items():
            for after, (more, added) in align(block, before, closing).items():
                option = (cost + more, edits + added)
                reached[after] = min(option, reached.get(after, option))
        shared = os.path.commonprefix([edits for _, edits in reached.values()])
        self.settled.append(shared)
        self.open = {after: (cost, edits[len(shared) :]) for after, (cost, edits) in reached.items()}

    def result(self) -> dict:
        self._advance(True)
        cost, rest = min(self.open[after] for after in (START, ASSISTANT) if after in self.open)
        gaps = 0 if self.highest is None else self.highest - self.lowest + 1 - self.numbers
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.settled) + rest}


def _marked(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns with their first fault, and the columns that order them."""
    own = turns.select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5("text"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return own.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


_ORDER = ("turn", "role", "digest", "copy")
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in AUDIT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in AUDIT.split(", ")]
    current, conversation = None, None
    for batch in batches:
        ids, found = [], []
        for key, turn, initial, fault in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if conversation is None or key != current:
                if conversation is not None:
                    ids.append(current)
                    found.append(conversation.result())
                current, conversation = key, Conversation()
            conversation.add(turn, initial, fault)
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array([f[n] for f in found], t) for n, t in zip(names, types))], ["conv_id", *names])
    if conversation is not None:
        row = conversation.result()
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), *(pa.array([row[n]], t) for n, t in zip(names, types))], ["conv_id", *names])


def audit_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it sound.

    ``gaps`` counts the turn numbers missing between the lowest and the highest. A turn has
    one fault at most: it is ``blank``, a ``duplicate`` of an earlier turn's role and text,
    or ``truncated``, which means that it ends in none of ``.!?``. ``illegal`` counts
    neighbours whose roles can't follow each other. ``audit`` has a letter per edit, in
    order: K keeps a turn (0), R gives it another role (3), D deletes it (4), I inserts an
    empty turn (3). Blank turns and duplicates must go; truncated ones cost 3 more if they
    stay. ``cost`` is the sum. Of equally cheap edits, the first in ASCII order are taken.

    Turns are ordered by number, without one first, then by role and text. Null roles and texts
    count as a space. Other columns are ignored; an empty table gives an empty result.
    """
    marked = _marked(turns, id_column, turn_column, role_column, text_column)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *_ORDER[1:])
    kind = marked.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(_audits, f"conv_id {kind}, {AUDIT}")


ROLES = {"u": "user", "a": "assistant"}


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows each audit, which comes ahead of its turns, and yields the turns that it leaves."""
    audit, at, position, length = "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, position
        while at < len(audit) and audit[at] == "I":
            yield position, ROLES["ua"[(position + length) % 2]], ""
            at, position = at + 1, position + 1

    for batch in batches:
        ids, rows = [], []
        for key, new, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
            before = len(rows)
            if new is not None:
                audit, at, position, length = new, 0, 0, len(new) - new.count("D")
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    rows.append((position, role if edit == "K" else ROLES["ua"[(position + length) % 2]], text))
                    position += 1
            rows += inserted()
            ids += [key] * (len(rows) - before)
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), *map(pa.array, columns, kinds)], ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns that the edits of ``audit_conversations`` leave: ``conv_id``, ``position``, ``role``, ``text``.

    Each conversation lies in one partition, in order. One without turns has no rows.
    """
    marked = _marked(turns, id_column, turn_column, role_column, text_column)
    edits = audits.select("conv_id", "audit")
    both = marked.select("conv_id", *_ORDER, "text").unionByName(edits, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), F.col("turn").asc_nulls_first(), *_ORDER[1:])
    kind = marked.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, f"conv_id {kind}, position long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every id in ``conversations`` and ``repaired_sha256`` of its repaired turns.

    The digest is that of the lines ``role:text``. An id without turns has zeros and an empty audit.
    """
    audits = saved(audit_conversations(turns), "conversation-audits")
    lines = repaired_turns(turns, audits).select("conv_id", F.concat(F.when(F.col("position") > 0, "\n").otherwise(""), "role", F.lit(":"), "text").cast("binary").alias("line"))
    digests = runs_digest(lines, "conv_id", "line", "repaired_sha256")
    names = [c.split() for c in AUDIT.split(", ")]
    found = conversations.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(
        "conv_id",
        *[F.coalesce(n, F.lit("" if kind == "string" else 0).cast(kind)).alias(n) for n, kind in names],
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
