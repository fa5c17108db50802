"""Repair of conversations: faulty turns go, and the roles left alternate.

Repaired roles read ``(system? (user assistant)+)?``. Every turn is kept, given
the other role or deleted, and empty turns may be inserted; the cheapest edits
win. What a turn costs depends on four states: nothing yet, after system, after
user, after assistant. So a turn is a 4 x 4 matrix of least costs, a run of equal
turns is a power of it, and runs, segments and whole conversations are products.
A conversation of any length is cut into segments that are worked on apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.merkle import row_digest
from feedworks.llm.shared import saved

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NOT_BLANK, SENTENCE_ENDS = r"[^\x20\x09-\x0D]", ".!?"
#: Turns of a conversation in one segment, as a power of two.
SEGMENT_BITS = 16
#: Characters that decide the order of turns with equal number and role.
COMPARED = 1000

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after one more turn of the role that must follow, and that role.
NEXT, ROLE = (USER, USER, ASSISTANT, USER), ("user", "user", "assistant", "user")
NEVER = 1 << 60
ENDS_WELL = (0, NEVER, NEVER, 0)
# What becomes of a turn, in the order in which equally cheap repairs prefer it.
DELETED, INSERTED, KEPT, RETYPED = "DIKR"
#: Edits that make a turn of the role that must follow; in small letters if that is the assistant.
TO_NEXT = (INSERTED, RETYPED)

Costs = tuple[int, int, int, int]  # by state


def _turn(role: str, fault: str, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """What may become of a turn in ``state``: the cost to the end, given that ``after`` it, and the next state."""
    options = {DELETED: (DELETE + after[state], state)}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        options[RETYPED] = (RETYPE + extra + after[NEXT[state]], NEXT[state])
        if role == "s" and state == START:
            options[KEPT] = (extra + after[SYSTEM], SYSTEM)
        elif role == ROLE[state][0]:
            options[KEPT] = (extra + after[NEXT[state]], NEXT[state])
    return options


def _with_inserts(costs: Costs) -> Costs:
    """Least costs if turns may be inserted first; more than two never help."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES)
    return costs


def _before_turn(role: str, fault: str, after: Costs) -> Costs:
    return _with_inserts(tuple(min(cost for cost, _ in _turn(role, fault, after, s).values()) for s in STATES))


def _through(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Least costs before what ``matrix`` stands for: the min-plus product with those after it."""
    return tuple(min(min(a + b for a, b in zip(row, after)), NEVER) for row in matrix)


def _transposed(matrix):
    return tuple(zip(*matrix))


@lru_cache(maxsize=None)
def _power(role: str, fault: str, bit: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2**bit equal turns."""
    if not bit:
        only = [tuple(0 if s == to else NEVER for s in STATES) for to in STATES]
        return _transposed([tuple(min(c, NEVER) for c in _before_turn(role, fault, after)) for after in only])
    half = _power(role, fault, bit - 1)
    return _transposed([_through(half, column) for column in _transposed(half)])


def _before_run(role: str, fault: str, n: int, after: Costs) -> Costs:
    for bit in range(n.bit_length()):
        if n >> bit & 1:
            after = _through(_power(role, fault, bit), after)
    return after


def _runs(codes: str) -> list[tuple[str, str, int]]:
    return [(*code, sum(1 for _ in same)) for code, same in groupby(zip(codes[::2], codes[1::2]))]


@lru_cache(maxsize=1024)
def _unrolled(role: str, fault: str, n: int, after: Costs, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each of n equal turns, those inserted before it first, and the state they lead to.

    Of equally cheap edits the first in alphabetical order are taken."""
    if n > 1:
        head, middle = _unrolled(role, fault, n // 2, _relative(_before_run(role, fault, n - n // 2, after)), state)
        tail, end = _unrolled(role, fault, n - n // 2, after, middle)
        return head + tail, end
    costs, edits = _before_turn(role, fault, after), ""
    while True:
        options = _turn(role, fault, after, state)
        options[INSERTED] = (INSERT + costs[NEXT[state]], NEXT[state])
        edit = min(e for e, (cost, _) in options.items() if cost == costs[state])
        edits += edit.lower() if edit in TO_NEXT and ROLE[state] == "assistant" else edit
        state = options[edit][1]
        if edit != INSERTED:
            return (edits,), state


def _relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=4096)
def segment_costs(codes: str) -> tuple[Costs, ...]:
    """The matrix of a segment: ``codes`` has a letter for role and fault of each turn."""
    columns = [tuple(0 if s == to else NEVER for s in STATES) for to in STATES]
    for role, fault, n in reversed(_runs(codes)):
        columns = [_before_run(role, fault, n, column) for column in columns]
    return _transposed(columns)


@lru_cache(maxsize=4096)
def segment_edits(codes: str, after: Costs, state: int, closes: bool) -> tuple[list[str], int]:
    """The edits of each turn of a segment, and the state after it. If it ``closes``
    the conversation, turns still missing then are inserted after the last."""
    runs, ends = _runs(codes), [after]
    for role, fault, n in reversed(runs[1:]):
        ends.append(_before_run(role, fault, n, ends[-1]))
    edits: list[str] = []
    for (role, fault, n), end in zip(runs, reversed(ends)):
        part, state = _unrolled(role, fault, n, _relative(end), state)
        edits += part
    while closes and ENDS_WELL[state]:
        edits[-1] += INSERTED.lower() if ROLE[state] == "assistant" else INSERTED
        state = NEXT[state]
    return edits, state


def unlawful(roles: str) -> int:
    """Neighbours that are neither system and user nor user and assistant."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


class Repair(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def _placed(turns: DataFrame) -> DataFrame:
    """The turns in order, each with a number ``at`` that grows by one within a sorted range."""
    order = ["conv_id", "turn", "role", "begins", "said"]
    known = turns.select("conv_id", "turn", "role", "text", F.substring("text", 1, COMPARED).alias("begins"),
                         row_digest(F.col("conv_id"), F.col("role"), F.col("text")).alias("said"))
    ranged = known.repartitionByRange(*order).sortWithinPartitions(*order).drop("begins")
    return saved(ranged.withColumn("at", F.monotonically_increasing_id()))


def _fault(text: Column, repeats: Column) -> Column:
    # The last character that is no white space ends the sentence.
    ended = F.substring(F.regexp_replace(text, r"[\x20\x09-\x0D]++$", ""), -1, 1).isin(*SENTENCE_ENDS)
    return F.when(text.isNull() | ~text.rlike(NOT_BLANK), "b").when(repeats, "d").when(~ended, "t").otherwise("-")


def repair(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, null first, then by role and text.
    A turn is blank (no text; null counts as none), a duplicate (role and text
    came before), truncated (its text does not end a sentence) or whole.

    Returns ``conversations`` (a row per ``conv_id``, null being one of its own:
    ``gaps`` in the numbers, counts of faults, ``illegal`` neighbours, ``cost``
    and ``audit``, a letter per edit: Delete, Insert, Keep, Rerole) and
    ``turns``, the repaired ones, inserted ones with empty text and null number,
    in the order of ``conv_id``, ``at`` and ``step``. Empty tables give none.
    """
    placed = _placed(turns)
    repeated = placed.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # White space at the end is cut before the texts leave this stage: only letters go on.
    found = placed.select("conv_id", "turn", "at", "said", _fault(F.col("text"), F.lit(False)).alias("fault"),
                          F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o").alias("initial"))
    again = (F.col("at") > F.col("first")) & (F.col("fault") != "b")
    marked = saved(found.join(repeated, "said", "left").withColumn("fault", F.when(again, "d").otherwise(F.col("fault"))).drop("said", "first"))

    code = F.struct("at", F.concat("initial", "fault").alias("code"))
    segments = marked.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("segment")).agg(F.min("at").alias("first"), F.sort_array(F.collect_list(code)).alias("codes"))
    segments = saved(segments.select("conv_id", "first", F.array_join("codes.code", "").alias("codes")))
    plan = _planned(segments)
    edits = _edited(segments, plan)

    audits = edits.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", F.upper(F.array_join("edits", "")).alias("audit")))).alias("audits"))
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    same = lambda other: counts["conv_id"].eqNullSafe(other["conv_id"])
    conversations = counts.join(plan, same(plan)).join(audits, same(audits)).select(
        counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("audits.audit", "").alias("audit"))
    return Repair(conversations, _repaired(placed, edits))


def _key(frame: DataFrame) -> str:
    return f"conv_id {frame.schema['conv_id'].dataType.simpleString()}"


def _planned(segments: DataFrame) -> DataFrame:
    """Per conversation its cost, its illegal neighbours, and for each segment the least costs after it."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            roles = [c[::2] for c in codes]
            added = [pa.array([[x for row in segment_costs(c) for x in row] for c in codes], pa.list_(pa.int64())),
                     pa.array([unlawful(r) for r in roles], pa.int64()), pa.array([r[0] + r[-1] for r in roles], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("first"), *added], names=["conv_id", "first", "costs", "illegal", "ends"])

    measured = segments.mapInArrow(measure, f"{_key(segments)}, first long, costs array<long>, illegal long, ends string")
    whole = measured.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "costs", "illegal", "ends"))).alias("parts"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost, illegal, planned = [], [], []
            for parts in batch.column("parts").to_pylist():
                after, plan = _with_inserts(ENDS_WELL), []
                for part in reversed(parts):
                    plan.append({"first": part["first"], "after": after, "opens": part is parts[0], "closes": part is parts[-1]})
                    after = _through([part["costs"][i:i + 4] for i in range(0, 16, 4)], after)
                cost.append(after[START])
                illegal.append(sum(p["illegal"] for p in parts) + sum(unlawful(a["ends"][1] + b["ends"][0]) for a, b in zip(parts, parts[1:])))
                planned.append(plan)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(cost, pa.int64()), pa.array(illegal, pa.int64()), pa.array(planned, PLAN)],
                                             names=["conv_id", "cost", "illegal", "segments"])

    return saved(whole.mapInArrow(chain, f"{_key(segments)}, cost long, illegal long, segments array<struct<first:long,after:array<long>,opens:boolean,closes:boolean>>"))


PLAN = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.list_(pa.int64())), ("opens", pa.bool_()), ("closes", pa.bool_())]))


def _edited(segments: DataFrame, plan: DataFrame) -> DataFrame:
    """The ``edits`` of each segment's turns, one text per turn.

    Which edits are right depends on the state that the segment before leaves,
    so later segments are unrolled from every state, and the right one chosen."""
    todo = segments.join(plan.select(F.explode("segments").alias("s")).select("s.*"), "first").select("conv_id", "first", "codes", "after", "opens", "closes")

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            options, ends = [], []
            for codes, after, opens, closes in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "opens", "closes"))):
                found = [segment_edits(codes, tuple(after), s, closes) for s in (STATES[:1] if opens else STATES)]
                options.append([edits for edits, _ in found])
                ends.append([end for _, end in found])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("first"), pa.array(options, pa.list_(pa.list_(pa.string()))), pa.array(ends, pa.list_(pa.int32()))],
                                             names=["conv_id", "first", "options", "ends"])

    unrolled = saved(todo.mapInArrow(unroll, f"{_key(segments)}, first long, options array<array<string>>, ends array<int>"))
    whole = unrolled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "ends"))).alias("parts")).where(F.size("parts") > 1)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, states = [], []
            for parts in batch.column("parts").to_pylist():
                state = START
                for part in parts:
                    firsts.append(part["first"])
                    states.append(state)
                    state = part["ends"][state]
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(states, pa.int32())], names=["first", "state"])

    states = whole.select("parts").mapInArrow(follow, "first long, state int")
    return saved(unrolled.join(states, "first", "left").select("conv_id", "first", F.get("options", F.coalesce("state", F.lit(START))).alias("edits")))


def _repaired(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that remain, with those inserted."""
    each = edits.select("first", F.posexplode("edits").alias("i", "edits")).select((F.col("first") + F.col("i")).alias("at"), "edits")
    steps = placed.join(each.where(F.col("edits") != DELETED), "at").select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    steps = steps.where(~F.col("edit").isin("", DELETED))
    new = F.upper("edit") == INSERTED
    role = F.when(F.col("edit") == KEPT, F.col("role")).when(F.col("edit").isin(*TO_NEXT), ROLE[START]).otherwise(ROLE[USER])
    return steps.select("conv_id", "at", "step", F.when(~new, F.col("turn")).alias("turn"), role.alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines of ``role:text``.

    Such a digest is taken in order, so a conversation is read by one task, but
    batch by batch: it never has to fit in memory."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, state = None, None, None
        for batch in batches:
            kind, done = batch.column("conv_id").type, []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode()
                if state is None or conv != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield _rows(done, kind)
        if state is not None:
            yield _rows([(now, state.hexdigest())], kind)

    return ordered.mapInArrow(digest, f"{_key(turns)}, sha256 string")


def _rows(digests: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in digests], kind), pa.array([d for _, d in digests], pa.string())], names=["conv_id", "sha256"])
