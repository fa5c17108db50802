"""Repairs against a search through all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from feedworks.llm import conversations as c

WS = re.compile(r"[^\x20\x09-\x0D]")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = WS.findall(text or "")
        found.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "-")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, repaired turns): edits in order of cost, then of letters, until one is lawful."""
    marks, queue, done = faults(turns), [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        shape = "".join((role or " ")[0] for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, out
        if (at, shape[-1:]) in done or not re.fullmatch("s?(ua)*u?", shape):
            continue
        done.add((at, shape[-1:]))
        follows = "assistant" if shape[-1:] == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, (*out, (follows, ""))))
        if at < len(turns):
            (role, text), extra = turns[at], 5 * (marks[at] == "t")
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, out))
            if marks[at] not in "bd":
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, (*out, (follows, text))))


def expected(turns):
    marks, (cost, audit, out) = faults(turns), cheapest(turns)
    initials = ["" if r is None else r[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return (*(marks.count(x) for x in "bdt"), illegal, cost, audit), hashlib.sha256(text.encode()).hexdigest() if out else None


@pytest.mark.parametrize("bits", [16, 2])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(c, "SEGMENT_BITS", bits)
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    talks = {i: [(rng.choice(roles[: 2 + i % 6]), rng.choice([None, "", " \n", "Yes.", "No", f"Line {j}.\n", f"Ünï {j}! ", f"x {j}"]))
                 for j in range(rng.randrange(1, 14))] for i in range(400)}
    talks[None] = [("system", "Be kind."), ("system", "Be kind."), ("assistant", "y" * 100_000 + ".")]
    talks[1000] = [("user" if i % 3 else "assistant", f"{i}.") for i in range(600)]
    talks[1001] = [("user", "a.")] * 300
    rows = [(conv, turn, role, text, "x") for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    out = c.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string"))
    got = {r.conv_id: tuple(r)[2:] for r in out.conversations.collect()}
    assert all(r.gaps == 0 for r in out.conversations.collect())
    digests = {r.conv_id: r.sha256 for r in c.conversation_digests(out.turns).collect()}
    want = {conv: expected(turns) for conv, turns in talks.items()}
    assert got == {conv: x for conv, (x, _) in want.items()}
    assert digests == {conv: d for conv, (_, d) in want.items() if d}


def test_turns_without_or_with_equal_numbers(spark):
    rows = [(1, None, "user", "b."), (1, 5, "assistant", "d."), (1, 2, "user", "c."), (1, 2, "assistant", "a."), (2, None, "user", "x.")]
    out = c.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {(r.conv_id, r.gaps) for r in out.conversations.collect()} == {(1, 2), (2, 0)}
    assert [(r.role, r.text) for r in out.turns.where("conv_id = 1").orderBy("at", "step").collect()] == [
        ("user", "b."), ("assistant", "a."), ("user", "c."), ("assistant", "d.")]
    none = c.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert none.conversations.count() == none.turns.count() == c.conversation_digests(none.turns).count() == 0
