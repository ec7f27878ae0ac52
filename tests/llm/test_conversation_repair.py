"""Repair of conversations against a search through all possible edits."""

import hashlib
import random
import re

from reviewrec.llm import conversation_repair
from reviewrec.llm.conversation_repair import Conversation

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(rows):
    """(cost, letters, repaired turns) of every legal repair with at most two empty turns at a place."""
    def go(i, cost, letters, out, inserted):
        roles = "".join(r[0][:1] or "?" for r in out)
        if not LEGAL.match(roles) and not LEGAL.match(roles + "a") and roles != "s":
            return
        if i == len(rows) and LEGAL.match(roles):
            yield cost, letters, out
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from go(i, cost + 5, letters + "I", [*out, (role, "")], inserted + 1)
        if i == len(rows):
            return
        role, text = rows[i]
        yield from go(i + 1, cost + 2, letters + "D", out, 0)
        if text.strip() and rows[i] not in rows[:i]:
            extra = 0 if text.strip()[-1] in ".!?" else 5
            yield from go(i + 1, cost + extra, letters + "K", [*out, rows[i]], 0)
            for new in ("user", "assistant"):
                yield from go(i + 1, cost + 1 + extra, letters + "R", [*out, (new, text)], 0)

    return go(0, 0, "", [], 0)


def expected(rows):
    cost, letters, out = min(all_repairs(rows), key=lambda r: r[:2])
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    blank = sum(not t.strip() for _, t in rows)
    repeated = sum(bool(t.strip()) and (r, t) in rows[:i] for i, (r, t) in enumerate(rows))
    cut = sum(bool(t.strip()) and (r, t) not in rows[:i] and t.strip()[-1] not in ".!?" for i, (r, t) in enumerate(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return blank, repeated, cut, sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest


def damaged_conversations(seed, number, longest):
    """Invented chat turns with repeated, blank and cut-off texts and roles in any order."""
    rng = random.Random(seed)
    return {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                 rng.choice(["Yes.", "No.", "Why?", "It leaks", " ", "", f"Part {rng.random()}!"]))
                for _ in range(rng.randrange(1, longest))] for c in range(number)}


def test_repairs_match_a_search_through_all_edits(spark):
    conversations = damaged_conversations(5, 60, 6)
    rows = [(c, n + 2 * (n > 2), role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id long")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(table, ids).collect()}
    assert found.keys() == {*conversations, 999}
    for c, turns in conversations.items():
        assert tuple(found[c])[2:] == expected(turns), turns
        assert found[c]["gaps"] == (2 if len(turns) > 3 else 0)
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired: dict = {}
    for r in sorted(conversation_repair.repaired_turns(table).collect()):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c in conversations:
        assert hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() == found[c]["repaired_sha256"]


def test_nulls_repeated_rows_and_ties(spark):
    # Invented turns: null values, the same row three times, and two different rows of one turn.
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 0, "assistant", "Hello."), (1, 0, "assistant", "Hello."),
            (1, 0, "assistant", "Hello."), (1, 1, "user", "Bye."), (1, 1, "assistant", "Bye.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(table).collect()}
    assert found[None]["blank"] == 1 and found[None]["audit"] == "D" and found[None]["gaps"] == 0
    assert (found[1]["duplicate"], found[1]["gaps"], found[1]["illegal"], found[1]["audit"]) == (2, 0, 3, "KKDDRR")
    assert conversation_repair.repair_report(table.limit(0)).collect() == []


def test_memory_stays_bounded_in_a_long_conversation():
    rng = random.Random(1)
    conversation, undecided, edits = Conversation(), 0, 0
    for n in range(20_000):
        role = ("user", "assistant")[n % 2] if rng.random() < 0.9 else "user"
        text = f"Turn {n}." if rng.random() < 0.9 else None
        edits += sum(e.times for e in conversation.add(n, role, text, 1, False) if e.letter != "I")
        undecided = max(undecided, *(len(conversation.survivors._path(e)) for _, e in conversation.survivors.best.values()))
    edits += sum(e.times for e in conversation.finish() if e.letter != "I")
    assert edits == 20_000 and undecided < 100
