"""Repair of conversations whose turns should alternate.

A sound conversation is an optional system turn and then user and assistant in
turn. Turns are aligned to every length of that pattern that can pay
(Wagner-Fischer), within the band that the cost of leaving all turns in place
allows (Ukkonen). Of the cheapest alignments the first by its letters wins:
D(elete), I(nsert), K(eep), R(erole). Long conversations are aligned in blocks
that hand on the cheapest way to each point of the pattern.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ship_package

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
#: Turns aligned at once.
BLOCK_TURNS = 64
#: Points of the pattern: nothing yet, after the system turn, assistant due, user due.
START, OPENED, ANSWER_DUE, COMPLETE = range(4)
#: What can follow each point.
TARGETS = {START: "us", OPENED: "u", ANSWER_DUE: "a", COMPLETE: "u"}
#: Code of a turn that has to go; others have their role's initial, a capital if truncated.
GOES = "-"
WORDY = r"[^\x20\x09-\x0D]"

Way = tuple[int, str]  # cost and edits


def _target(first: str, length: int) -> str:
    """The pattern from a turn with this initial on."""
    return "s" * (first == "s") + ("ua" if first != "a" else "au") * (length // 2 + 1)


def wagner_fischer(turns: str, target: str, most: int) -> dict[int, Way]:
    """The best way to make all turns the first so many characters of ``target``, for each
    number of them that costs at most ``most``."""
    row: dict[int, Way] = {0: (0, "")}
    unavoidable = [0]  # what the turns from here on cost at least
    for turn in reversed(turns):
        unavoidable.append(unavoidable[-1] + (
            DELETE_COST if turn == GOES else TRUNCATED_COST if turn.isupper() else 0))
    for at in range(len(turns) + 1):
        above, row = row if at else {}, {} if at else row
        widest = max(above, default=0)
        turn, limit = turns[at - 1] if at else GOES, most - unavoidable[len(turns) - at]
        for j, expected in enumerate(" " + target):
            ways = [row[j]] if j in row else []
            if j in above:
                cost, edits = above[j]
                ways.append((cost + DELETE_COST, edits + "D"))
            if j - 1 in above and turn != GOES:
                cost, edits = above[j - 1]
                cost += TRUNCATED_COST * turn.isupper()
                if turn.lower() == expected:
                    ways.append((cost, edits + "K"))
                elif expected != "s":
                    ways.append((cost + REROLE_COST, edits + "R"))
            if j - 1 in row and expected != "s":
                cost, edits = row[j - 1]
                ways.append((cost + INSERT_COST, edits + "I"))
            best = min(ways, default=None)
            if best and best[0] <= limit:
                row[j] = best
            elif j > widest:
                break  # beyond the band
    return row


@functools.lru_cache(maxsize=1 << 14)
def _aligned(turns: str, first: str) -> list[tuple[str, Way]]:
    """The best way to each length of the pattern from ``first`` on, with its last initial."""
    alive = [t for t in turns if t != GOES]
    # All turns in place, and one insertion to end at the other role.
    in_place = INSERT_COST + DELETE_COST * (len(turns) - len(alive)) + sum(
        REROLE_COST * (t.lower() != p) + TRUNCATED_COST * t.isupper()
        for t, p in zip(alive, _target("a" if first == "a" else "u", len(alive))))
    target = _target(first, len(alive) + in_place // INSERT_COST + 1)
    return [(target[length - 1] if length else "", way)
            for length, way in wagner_fischer(turns, target, in_place).items()]


def align_block(turns: str, start: int) -> dict[int, Way]:
    """The best way through these turns from one point of the pattern to each other."""
    found: dict[int, Way] = {}
    if start == START:
        found[START] = DELETE_COST * len(turns), "D" * len(turns)
    for first in TARGETS[start]:
        if first != "s" or "s" in turns.lower():
            for last, way in _aligned(turns, first):
                end = {"": start, "s": OPENED, "u": ANSWER_DUE, "a": COMPLETE}[last]
                found[end] = min(way, found.get(end, way))
    return found


class Repair:
    """The cheapest repair of a conversation whose turns arrive one by one."""

    def __init__(self) -> None:
        self.ways: dict[int, Way] = {START: (0, "")}
        self.waiting: list[str] = []

    def add(self, turn: str) -> None:
        self.waiting.append(turn)
        if len(self.waiting) == BLOCK_TURNS:
            self._align()

    def _align(self) -> None:
        ways: dict[int, Way] = {}
        for start, (cost, edits) in self.ways.items():
            for end, way in align_block("".join(self.waiting), start).items():
                way = cost + way[0], edits + way[1]
                ways[end] = min(way, ways.get(end, way))
        self.ways, self.waiting = ways, []

    def result(self) -> Way:
        self._align()
        return min(self.ways[end] for end in (START, COMPLETE) if end in self.ways)


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversations whole in a partition, and their turns in order; rows stay on the JVM side."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "edits_first", F.asc_nulls_first("turn"), "role", "digest")


def _prepared(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id", F.lit(1).alias("edits_first"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the edits that repair it most cheaply.

    ``turns`` has conv_id, turn, role and text; a null role or text is one
    space. Turns count in order of turn, nulls first; equal ones by role and then by a digest of the text.
    A turn is blank, or repeats the role and text of an earlier one, or is
    truncated (its last visible character ends no sentence); only the first of these
    counts. ``gaps`` are missing numbers between the first and the last turn,
    ``illegal`` neighbouring turns out of order. ``audit`` has a letter for every edit.
    """
    ship_package(turns.sparkSession)
    conversation = turns.schema["conv_id"].dataType.simpleString()
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    ending = F.regexp_extract("text", rf"({WORDY})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated").otherwise(""))
    marked = _prepared(turns).withColumn("ending", ending).withColumn("fault", fault)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        current, repair, counts, last, initial = None, None, {}, None, ""

        def closed() -> dict:
            cost, audit = repair.result()
            return {"conv_id": current, **counts, "cost": cost, "audit": audit}

        def batch_of(done: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([d[name] for d in done], kind) for name, kind in zip(
                    ["conv_id", *names], [key_type, *[pa.int64()] * 6, pa.string()])],
                names=["conv_id", *names])

        for batch in rows:
            key_type, done = batch.schema.field("conv_id").type, []
            for conv_id, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != current:
                    if repair is not None:
                        done.append(closed())
                    current, repair, last, initial = conv_id, Repair(), None, None
                    counts = dict.fromkeys(names[:5], 0)
                if turn is not None:
                    counts["gaps"] += 0 if last is None else max(turn - last - 1, 0)
                    last = turn
                if fault:
                    counts[fault] += 1
                if initial is not None and initial + role[:1] not in LEGAL_PAIRS:
                    counts["illegal"] += 1
                initial = role[:1]
                code = initial if initial in ("s", "u", "a") else "x"
                repair.add(GOES if fault in ("blank", "duplicate")
                           else code.upper() if fault else code)
            if done:
                yield batch_of(done)
        if repair is not None:
            yield batch_of([closed()])

    return _in_order(marked.drop("text")).select("conv_id", "turn", "role", "fault").mapInArrow(
        batches, f"conv_id {conversation}, {REPORT}")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of the repaired conversations.

    ``audits`` has conv_id and audit. The rows of a conversation follow each other in order.
    """
    ship_package(turns.sparkSession)
    conversation = turns.schema["conv_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, due = "", 0, 0, "u"
        for batch in rows:
            made: list[tuple] = []

            def put(conv_id, role: str, text: str) -> None:
                nonlocal place, due
                place += 1
                due = "a" if role[:1] == "u" else "u"
                made.append((conv_id, place, role, text))

            for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    audit, at, place, due = text, 0, 0, "u"
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(conv_id, role if edit == "K" else ROLES[due], text)
                while at < len(audit) and audit[at] == "I":
                    at += 1
                    put(conv_id, ROLES[due], "")
            columns = list(zip(*made)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [
                    batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()])],
                names=["conv_id", "place", "role", "text"])

    edits = audits.select(
        "conv_id", F.lit(0).alias("edits_first"), F.lit(None).cast("long").alias("turn"),
        F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("digest"))
    return _in_order(_prepared(turns).unionByName(edits)).select(
        "conv_id", "edits_first", "role", "text").mapInArrow(
        batches, f"conv_id {conversation}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines ``role:text``, from ``repaired_turns``.

    The lines are read as they come, so that no conversation has to fit into memory.
    """
    conversation = repaired.schema["conv_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in rows:
            done, key_type = [], batch.schema.field("conv_id").type
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if place == 1 else '\n'}{role}:{text}".encode())
            if done:
                yield _digest_rows(done, key_type)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())], key_type)

    return repaired.mapInArrow(batches, f"conv_id {conversation}, sha256 string")


def _digest_rows(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    ids, sums = zip(*done)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, key_type), pa.array(sums, pa.string())], names=["conv_id", "sha256"])
