"""Repair of turn structure against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from tickerpulse.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def brute(rows):
    """Cheapest edits of ordered (turn, role, text) rows, by trying everything in order of cost and initials."""
    seen, faults, must_go, cut = set(), [0, 0, 0], [], []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        kind = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        must_go.append(kind in (0, 1))
        cut.append(kind == 2)
        if kind is not None:
            faults[kind] += 1
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, at, turns = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?((ua)*u?)", roles):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            text = "\n".join(f"{role}:{text}" for role, text in turns)
            return (*faults, cost, edits, hashlib.sha256(text.encode()).hexdigest()), turns
        if len(turns) <= len(rows) + 1:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 5, edits + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, turns))
            if not must_go[at]:
                spent = cost + 5 * cut[at]
                heapq.heappush(queue, (spent, edits + "K", at + 1, (*turns, (own, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (spent + 1, edits + "R", at + 1, (*turns, (role, text))))


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations with missing, repeated, null and odd turns."""
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        for _ in range(rng.randrange(1, 7)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "cut", "Why?\n", "", " \t", None, "é 🚀.", "a b."])
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 5, 9]), role, text, "mine"))
    return rows


def ordered(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text, _ in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


def test_cheapest_edits(spark, turns):
    frame = spark.createDataFrame(turns, SCHEMA)
    edits = c.conversation_edits(frame)
    found = {r["conv_id"]: r for r in edits.collect()}
    repaired = {}
    for r in c.repaired_turns(frame, edits).orderBy("conv_id", "position").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert len(found) == 150
    for conv, row in found.items():
        rows = ordered([r for r in turns if r[0] == conv])
        expected, result = brute(rows)
        assert (row["blank"], row["duplicate"], row["truncated"], row["cost"], row["audit"], row["repaired_sha256"]) == expected
        assert tuple(repaired.get(conv, [])) == result
        numbers = {t for t, *_ in rows if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in rows]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_giant_conversation_goes_to_disk():
    """The way back is the same whether or not it was written to a file."""
    rng = random.Random(3)
    turns = [(rng.choice(["user", "assistant"]), f"{i}" + rng.choice(["", ".", "."])) for i in range(5000)]
    results = []
    for spill_at in (64, 1 << 20):
        repair = c.Repair(c.Costs(), {}, spill_at)
        for role, text in turns:
            repair.add(role, text, False, not text.endswith("."))
        assert (repair.spilled is not None) == (spill_at == 64)
        results.append(repair.finish())
    assert results[0] == results[1] and len(results[0][1]) == 5000


def test_dear_turns_make_inserts_worthwhile(spark):
    """With other costs an empty turn is added rather than one lost."""
    frame = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hello?", "")], SCHEMA)
    edits = c.conversation_edits(frame, c.Costs(rerole=9, delete=9, insert=1))
    assert edits.first()["audit"] == "KIKI"
    assert [r["role"] for r in c.repaired_turns(frame, edits).orderBy("position").collect()] == ["user", "assistant"] * 2


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert c.conversation_edits(frame).collect() == []
