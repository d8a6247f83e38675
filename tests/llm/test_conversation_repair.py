"""Conversation repair against a search of all edits, on made-up conversations."""

from __future__ import annotations

import heapq
import random

from strata.llm import conversation_repair as repair


def cheapest(turns: str) -> tuple[int, str]:
    """Dijkstra's search over all edits, by cost and then by their letters."""
    follow = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, point = heapq.heappop(heap)
        if at == len(turns) and point in (0, 3):
            return cost, edits
        if (at, point) in done:
            continue
        done.add((at, point))
        for role, after in follow[point].items():
            if role != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", at, after))
            if at < len(turns) and turns[at] != "-":
                extra = 3 * turns[at].isupper()
                if turns[at].lower() == role:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, after))
                elif role != "s":
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, after))
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, point))


def test_repairs_are_the_cheapest(monkeypatch):
    draw = random.Random(2)
    for block in (2, 5, 64):
        monkeypatch.setattr(repair, "BLOCK_TURNS", block)
        for _ in range(400):
            turns = "".join(draw.choices("suaxSUAX-", [2, 6, 6, 1, 1, 2, 2, 1, 2], k=draw.randint(0, 14)))
            whole = repair.Repair()
            for turn in turns:
                whole.add(turn)
            assert whole.result() == cheapest(turns), turns


def test_audits_and_repaired_turns(spark):
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"),
            (1, 4, "assistant", "Hi!"), (1, 5, "assistant", "Yes and"),
            (2, None, None, None), (2, 3, "user", "One."), (3, 1, "user", "\u00a0")]
    rows += [(4, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 20_001)]
    turns = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, audit int")
    audits = repair.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found[1] == (1, 0, 1, 1, 2, 8, "KKDKD")
    assert found[2] == (0, 1, 0, 0, 1, 7, "DKI")
    assert found[3] == (0, 0, 0, 1, 0, 4, "D")  # a no-break space is a character
    assert found[4] == (0, 0, 0, 0, 0, 0, "K" * 20_000)
    repaired = repair.repaired_turns(turns, audits)
    lines = [(r.place, r.role, r.text) for r in repaired.filter("conv_id = 1").orderBy("place").collect()]
    assert lines == [(1, "system", "Be kind."), (2, "user", "Hello?"), (3, "assistant", "Hi!")]
    digests = {r.conv_id for r in repair.conversation_digests(repaired).collect()}
    assert digests == {1, 2, 4}
    assert repair.audit_conversations(turns.filter("conv_id = 9")).collect() == []
