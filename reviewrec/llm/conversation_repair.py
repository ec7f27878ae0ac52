"""Cheapest repair of damaged conversations, decided while their turns stream by.

A repaired conversation is empty, or an optional system turn and then user and assistant
turns in alternation. Every turn is kept, given another role or deleted, and empty turns
can be inserted; a Viterbi search finds the cheapest edits. Its back pointers form a tree
with one leaf for each role the conversation could have reached. Nodes count what still
refers to them, so abandoned branches vanish, and as soon as all leaves descend from one
node, the edits up to it are settled, passed on and forgotten. Memory therefore holds the
undecided last turns only, however long a conversation is. Equally cheap edits are compared
by their complete undecided strings.

Spark finds repeated turns beforehand by grouping them, so that the text of a repeated turn
travels once, and then brings each conversation's turns into order. A conversation is read
by one task, because each decision depends on all turns before it, but never held by it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.llm.common import slices, spread

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
NO_TURN = -(2**63)
_VISIBLE = r"[^\x20\x09-\x0D]"
_FINISHED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
_NEXT = {"": "user", "s": "user", "a": "user", "u": "assistant"}


class Edit:
    """One edit of the search tree; ``users`` counts the edits and leaves that refer to it."""

    __slots__ = ("letter", "role", "text", "times", "before", "users")

    def __init__(self, letter: str, before: Edit | None, role: str = "", text: str = "", times: int = 1):
        self.letter, self.before, self.role, self.text, self.times, self.users = letter, before, role, text, times, 0
        if before is not None:
            before.users += 1


class Survivors:
    """The cheapest edits so far for each role the repaired conversation can have reached last."""

    def __init__(self):
        self.root = Edit("", None)
        self.root.users = 1
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self._insert()

    def _path(self, edit: Edit) -> list[Edit]:
        """Edits from ``edit`` back to the last settled one, which is left out."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path

    def _undecided(self, edit: Edit) -> str:
        return "".join([e.letter * e.times for e in reversed(self._path(edit))])

    def _offer(self, found: dict, state: str, cost: int, before: Edit, letter: str, role: str = "", text: str = "") -> None:
        held = found.get(state)
        if held is None or cost < held[0] or (
                cost == held[0] and self._undecided(before) + letter < self._undecided(held[1]) + held[2]):
            found[state] = cost, before, letter, role, text

    def _replace(self, found: dict) -> None:
        """Let the offers of ``found`` take over, and drop branches that nothing refers to any more."""
        old = [self.best.pop(state)[1] for state in found if state in self.best]
        for state, (cost, before, letter, role, text) in found.items():
            leaf = Edit(letter, before, role, text)
            leaf.users = 1
            self.best[state] = cost, leaf
        for edit in old:
            self._release(edit)

    def _release(self, edit: Edit) -> None:
        edit.users -= 1
        while edit.users == 0 and edit is not self.root:
            edit = edit.before
            edit.users -= 1

    def _insert(self) -> None:
        """Reach further roles by empty turns, where that is cheaper."""
        for target, sources in (("u", ("", "s", "a")), ("a", ("u",))):
            found = {}
            for state in sources:
                if state in self.best:
                    cost, edit = self.best[state]
                    self._offer(found, target, cost + INSERT, edit, "I", _NEXT[state])
            if found and target in self.best:
                held, offered = self.best[target], found[target]
                if held[0] < offered[0] or held[0] == offered[0] and self._undecided(held[1]) <= self._undecided(offered[1]) + "I":
                    continue
            self._replace(found)
        # Whatever can still follow a lone start or system turn can also follow an assistant's turn;
        # only a system turn would have to go. Leaves that cost more than that are never taken up.
        for state, extra in (("", DELETE), ("s", 0)):
            if state in self.best and self.best[state][0] > self.best["a"][0] + extra:
                self._release(self.best.pop(state)[1])

    def delete(self, times: int) -> None:
        """Every branch deletes the next ``times`` turns."""
        for state, (cost, edit) in list(self.best.items()):
            if edit.letter == "D" and edit.users == 1 and edit is not self.root:
                edit.times += times
            else:
                leaf = Edit("D", edit, times=times)
                leaf.users = 1
                self._release(edit)
                edit = leaf
            self.best[state] = cost + DELETE * times, edit
        self._insert()

    def turn(self, role: str, text: str, extra: int) -> None:
        """Keep, rerole or delete one turn; ``extra`` is the price of leaving it in."""
        found: dict = {}
        first = role[:1]
        for state, (cost, edit) in self.best.items():
            self._offer(found, state, cost + DELETE, edit, "D")
            needed = _NEXT[state]
            if first == needed[0] or first == "s" and state == "":
                self._offer(found, first, cost + extra, edit, "K", role, text)
            self._offer(found, needed[0], cost + REROLE + extra, edit, "R", needed, text)
        self._replace(found)
        self._insert()

    def settled(self) -> Iterator[Edit]:
        """Edits that all branches share, in order; they are forgotten here."""
        leaves = [edit for _, edit in self.best.values()]
        if self.root.users > 1 or self.root in leaves:
            return
        path = self._path(leaves[0])
        while self.root.users == 1 and self.root not in leaves:
            self.root = path.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> tuple[int, list[Edit]]:
        """The total cost and the edits not yet settled of the cheapest complete repair."""
        cost, _, edit = min((cost, self._undecided(edit), edit) for s, (cost, edit) in self.best.items() if s in ("", "a"))
        return cost, self._path(edit)[::-1]


class Conversation:
    """Faults and repair of one conversation, fed turn by turn in order."""

    def __init__(self):
        self.survivors = Survivors()
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, at: int, role: str, text: str | None, copies: int, blank: bool) -> Iterator[Edit]:
        """``copies`` equal turns; without a ``text`` they repeat an earlier one or are blank."""
        if at != NO_TURN and at != self.last:
            self.first, self.last, self.turns = at if self.first is None else self.first, at, self.turns + 1
        first = role[:1]
        self.illegal += copies - 1 + (self.role is not None and self.role + first not in ("su", "ua", "au"))
        self.role = first
        if blank:
            self.blank += copies
        else:
            self.duplicate += copies - (text is not None)
            if text is not None:
                truncated = not _FINISHED.search(text)
                self.truncated += truncated
                self.survivors.turn(role, text, UNFINISHED * truncated)
                copies -= 1
        if copies:
            self.survivors.delete(copies)
        return self.survivors.settled()

    def finish(self) -> list[Edit]:
        self.cost, rest = self.survivors.finish()
        return rest

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns by conversation and turn: each distinct role and text once, repeated ones as counts beside it."""
    rows = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    blank = ~F.col("text").rlike(_VISIBLE)
    texts = rows.where(~blank).groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select(
        "conv_id", "at", "role", F.md5("text").alias("digest"), F.col("text").alias("first_text"),
        F.lit(0).cast("long").alias("copies"), F.lit(False).alias("blank"))
    copies = rows.groupBy("conv_id", "at", "role", F.md5("text").alias("digest"), blank.alias("blank")).agg(
        F.count("*").alias("copies")).select(
        "conv_id", "at", "role", "digest", F.lit(None).cast("string").alias("first_text"), "copies", "blank")
    found = texts.unionByName(copies)
    if conversations is not None:
        none = {"at": "long", "role": "string", "digest": "string", "first_text": "string", "copies": "long", "blank": "boolean"}
        found = found.unionByName(conversations.select("conv_id").distinct().select(
            "conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()]))
    return spread(found, "conv_id").sortWithinPartitions("conv_id", "at", "role", "digest", "copies")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, Iterable[Edit], bool]]:
    """(conv_id, conversation, settled edits, whether it is complete) while the turns stream by."""
    current, open_, pending = None, None, None
    for batch in slices(batches):
        for conv_id, at, role, digest, text, copies, blank in zip(*(c.to_pylist() for c in batch.columns)):
            if open_ is None or conv_id != current:
                if open_ is not None:
                    yield current, open_, open_.finish(), True
                current, open_, pending = conv_id, Conversation(), None
            if at is None:
                continue
            if copies == 0:
                # The first turn with this text; the count of equal turns comes in the next row.
                pending = text
                continue
            yield current, open_, open_.add(at, role, pending, copies, blank), False
            pending = None
    if open_ is not None:
        yield current, open_, open_.finish(), True


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text): the turns of every repaired conversation, numbered from 0.

    ``turns`` holds conv_id, turn, role and text; other columns are left alone. ``edit`` is K for a
    kept turn, R for one with another role and I for an inserted one. A null role or text counts as
    one space, null turns come first, and different rows of one turn are taken in order of role.
    Conversations of which nothing remains have no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, number = [], 0, 0
        names = ["conv_id", "turn", "edit", "role", "text"]

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=schema)

        for conv_id, _, edits, complete in _conversations(batches):
            for edit in edits:
                if edit.letter != "D":
                    out.append((conv_id, number, edit.letter, edit.role, edit.text))
                    number, size = number + 1, size + len(edit.text) + 50
            if complete:
                number = 0
            if size > 1 << 22:
                yield table()
                out, size = [], 0
        if out:
            yield table()

    rows = _in_order(turns, None)
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if kind == "string" else pa.int64()), ("turn", pa.int64()),
                        ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return rows.mapInArrow(run, f"conv_id {'string' if kind == 'string' else 'long'}, turn long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns by their
    first fault; ``illegal`` neighbouring roles out of order. ``audit`` has a letter for every edit, D for
    a deleted turn and otherwise as in ``repaired_turns``. ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``. Conversations of ``conversations`` (conv_id) without turns get
    zeros and an empty repair. Nulls, ties and repeated rows are treated as in ``repaired_turns``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {name: [] for name in schema.names}
        audit, digest, size = [], hashlib.sha256(), 0
        empty = True
        for conv_id, found, edits, complete in _conversations(batches):
            for edit in edits:
                audit.append(edit.letter * edit.times)
                if edit.letter != "D":
                    digest.update(f"{'' if empty else chr(10)}{edit.role}:{edit.text}".encode())
                    empty = False
            if complete:
                letters = "".join(audit)
                for name, value in zip(schema.names, (
                        conv_id, found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost,
                        letters, digest.hexdigest())):
                    out[name].append(value)
                audit, digest, empty, size = [], hashlib.sha256(), True, size + len(letters) + 200
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                    out, size = {name: [] for name in schema.names}, 0
        if out["conv_id"]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    rows = _in_order(turns, conversations)
    text_key = rows.schema["conv_id"].dataType.simpleString() == "string"
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.string() if text_key else pa.int64()), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return rows.mapInArrow(run, f"conv_id {'string' if text_key else 'long'}, " + ", ".join(f"{c} long" for c in counts)
                           + ", audit string, repaired_sha256 string")
