"""Conversation repair against a search over all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from loanlytics.llm import conversation_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, position int, signature string"
NEXT = {"0s": "1", "0u": "2", "1u": "2", "2a": "3", "3u": "2"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines, the search taking the least cost and then the least letters first."""
    heap, done = [(0, "", 0, "0", ())], set()
    while True:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in "03":
            return cost, edits, list(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        moves = [(2, "I", at, role, ROLES[role] + ":") for role in "ua"]
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, lines))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                moves += [(2 + extra, "R", at + 1, r, f"{ROLES[r]}:{text}") for r in "ua"]
                moves.append((extra, "K", at + 1, role[:1], f"{role}:{text}"))
        for price, edit, then, initial, line in moves:
            if initial and state + initial in NEXT:
                heapq.heappush(heap, (cost + price, edits + edit, then, NEXT[state + initial], (*lines, line)))


def expected(turns: list[tuple]) -> tuple:
    filled = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in turns]
    filled.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    rows, seen = [], set()
    for _, role, text in filled:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in filled if t is not None]
    cost, edits, lines = cheapest(rows)
    return (turns[0][0], max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == kind for *_, f in rows) for kind in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations() -> list[list[tuple]]:
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Well", "", " \n", None, "Why?\n", "a\x85", "é.", "And then"]
    found = [[(i, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{n}.",
               -1, "clash") for n in range(rng.randint(1, 14))] for i in range(300)]
    long = [(300, n, "user" if n % 3 else "assistant", f"{n}." * 50, -1, "clash") for n in range(1500)]
    return [*found, long, [(None, 1, "user", "Hi.", -1, "clash")]]


def test_repairs_equal_those_of_a_search(spark):
    conversations = made_up_conversations()
    turns = spark.createDataFrame([turn for c in conversations for turn in c], TURNS).repartition(5)
    found = sorted(map(tuple, conversation_repair.repair_report(turns).collect()), key=str)
    assert found == sorted([expected(c) for c in conversations], key=str)


def test_empty_table_gives_an_empty_result(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).collect() == []


def test_shared_ends_are_worked_out_once(monkeypatch):
    made = []
    before = conversation_repair.Suffixes._before
    monkeypatch.setattr(conversation_repair.Suffixes, "_before", lambda *a: made.append(1) or before(*a))
    suffixes = conversation_repair.Suffixes()
    signatures = sorted(["ua" * 10, "s" + "ua" * 10, "a" + "ua" * 10, "-" + "ua" * 10], key=lambda s: s[::-1])
    assert [suffixes.repair(s)[0] for s in signatures] == [{"u": 0, "s": 0, "a": 2, "-": 3}[s[0]] for s in signatures]
    assert len(made) == 20 + 3
