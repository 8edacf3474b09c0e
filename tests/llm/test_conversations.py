"""Conversation repair against a search through all rows of edits."""

from __future__ import annotations

import collections
import hashlib
import heapq
import random
import re

import pytest

from sieve.llm import conversation_repair

# The columns id, audit and place have names that the repair uses itself.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id int, audit string, place int"
KEPT = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


def made_up_turns() -> list[tuple]:
    """Conversations made up for the test: a few words each, with every fault in them."""
    rng = random.Random(11)
    texts = ["Hello there.", "And you?", "Cut off in", "Fine!\n", "", " \t", None, "Fine! ", "Yes."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conversation in [None, *range(150)]:
        for turn in range(rng.randrange(1, 9)):
            rows.append((conversation, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(roles), rng.choice(texts)))
    return [(*row, 1, "a", 2) for row in rows]


def cheapest(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """The least (cost, edits) over all edits, found by searching them in order of cost."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, made = heapq.heappop(waiting)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, edits
        if (at, made[-1:]) in seen:
            continue
        seen.add((at, made[-1:]))
        role = "a" if made[-1:] == "u" else "u"
        heapq.heappush(waiting, (cost + 3, edits + "I", at, made + role))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, made))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                heapq.heappush(waiting, (cost + 3 + extra, edits + "R", at + 1, made + role))
                if (made[-1:], roles[at][:1]) in KEPT:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, made + roles[at][:1]))


def repaired_by_hand(turns: list[tuple]) -> tuple:
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest())
    turns = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=order)
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits = cheapest([role for _, role, _ in turns], faults)
    left, made, last = iter(turns), [], ""
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            made.append((edit, last, text))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, made


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(4).cache()


def test_repairs_match_a_full_search(conversations):
    turns = collections.defaultdict(list)
    for row in conversations.collect():
        turns[row.conv_id].append((row.turn, row.role, row.text))
    expected = {conversation: repaired_by_hand(rows) for conversation, rows in turns.items()}
    repair = conversation_repair.ConversationRepair(conversations)
    assert {row.conv_id: tuple(row)[1:] for row in repair.report().collect()} == {c: e[:-1] for c, e in expected.items()}

    made = collections.defaultdict(list)
    for row in repair.repaired_turns().collect():
        made[row.conv_id].append((row.edit, row.role, row.text))
        assert row.place == len(made[row.conv_id])
    assert made == {c: e[-1] for c, e in expected.items() if e[-1]}

    digests = {row.conv_id: row.repaired_sha256 for row in conversation_repair.repair_report(conversations).collect()}
    written = {c: "\n".join(f"{role}:{text}" for _, role, text in e[-1]) for c, e in expected.items()}
    assert digests == {c: hashlib.sha256(text.encode()).hexdigest() for c, text in written.items()}


def test_a_long_conversation_is_repaired_whole(spark):
    # Longer than one block of letters; every second question has to become an answer.
    asked = spark.range(9000).selectExpr("7L conv_id", "id turn", "'user' role", "concat('Question ', id, '?') text")
    report = conversation_repair.ConversationRepair(asked).report().first()
    assert (report.cost, report.illegal, report.gaps) == (3 * 4500, 8999, 0)
    assert report.audit == "KR" * 4500


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(nothing).count() == 0
