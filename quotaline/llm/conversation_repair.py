"""Repairs the structure of chat conversations with the fewest and cheapest edits.

The turns of a conversation pass through one task as a sorted stream, first
without their texts to choose the edits, then with them to apply these.  A task
holds no texts but those of the batch at hand; per conversation it holds the
edits and digests of the turns seen, about 100 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.batches import quoted
from quotaline.llm.role_parser import DELETE, INSERT, KEEP, RoleRepair

LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = [*((c, pa.int64()) for c in COUNTS), ("audit", pa.string())]
# Rows that go back to Spark at a time.
BATCH = 500


def _turns(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    return turns.select(*[F.col(quoted(n)).alias(a) for n, a in zip(names, ("conv", "turn", "role", "text"))])


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    return turns.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "text")


def plan_repairs(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per conversation its faults and the cheapest edits: the ``COUNTS`` and ``audit``, one letter an edit.

    Turns are taken by number, NULL first, then by role and text.  A repaired
    conversation is empty, or pairs of a user's and an assistant's turn after an
    optional system turn; a role is known by its first letter.  Keeping a turn is
    free (K), another role costs 3 (R), deleting 4 (D), an empty new turn 3 (I).
    Turns without visible characters and turns whose role and text were there
    before must go; a turn that does not end in ``.``, ``!`` or ``?`` costs 3 if
    it stays.  Of equally cheap edits the first in alphabetical order are taken.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other; a turn counts for the first of its other faults.  A NULL
    text is blank and a NULL role no role.  A NULL id is a conversation of its own.
    Other columns are ignored; an empty table gives an empty one.  The edits of a
    conversation of n turns take time in the order of n squared bytes copied,
    which counts from about 100,000 turns on.
    """
    rows = _turns(turns, (id_col, turn_col, role_col, text_col))
    text = F.coalesce("text", F.lit(""))
    slim = _in_order(rows).select(
        "conv", "turn", F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("role"),
        F.unhex(F.md5(F.to_json(F.struct("role", "text")))).alias("digest"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        repair, begun = RoleRepair(), False
        for batch in batches:
            for now, turn, role, digest, blank, truncated in zip(*(c.to_pylist() for c in batch.columns)):
                if not begun or now != conv:
                    if begun:
                        yield _summary(conv, numbers, n, *repair.best(stacks))
                    begun, conv, stacks, seen, numbers, last = True, now, repair.start(), set(), [], None
                    n = dict.fromkeys(COUNTS, 0)
                if turn is not None and (not numbers or turn != numbers[-1]):
                    numbers[1:] = [turn]
                    n["gaps"] -= 1
                fault = "blank" if blank else "duplicate" if digest in seen else "truncated" if truncated else None
                if fault:
                    n[fault] += 1
                if last is not None and last + role not in LEGAL:
                    n["illegal"] += 1
                seen.add(digest)
                last = role
                stacks = repair.read(stacks, role, fault == "truncated", fault in ("blank", "duplicate"))
        if begun:
            yield _summary(conv, numbers, n, *repair.best(stacks))

    return _emitted(slim, plans, PLAN).withColumnRenamed("conv", id_col)


def _emitted(rows: DataFrame, make: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]) -> DataFrame:
    """``conv`` and ``fields`` from the tuples that ``make`` yields for each partition of ``rows``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema.field("conv").type), *fields])
        found = make(chain([first], batches))
        while out := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    kinds = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in fields)
    return rows.mapInArrow(run, f"conv {rows.schema['conv'].dataType.simpleString()}, {kinds}")


def _summary(conv, numbers: list[int], n: dict[str, int], cost: int, audit: str) -> tuple:
    """``numbers`` holds the first and last turn number; ``gaps`` so far is minus the count of different ones."""
    span = numbers[-1] - numbers[0] + 1 if numbers else 0
    n |= {"gaps": n["gaps"] + span, "cost": cost}
    return conv, *n.values(), audit


def _with_plans(turns: DataFrame, plans: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's plan, followed by its turns in order."""
    heads = plans.select(F.col(quoted(id_col)).alias("conv"), F.struct(*COUNTS, "audit").alias("plan"))
    return _in_order(turns.unionByName(heads, allowMissingColumns=True), F.col("plan").isNull())


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv, plan, None)`` at the start of each conversation, then ``(edit, role, text)`` for every repaired turn."""
    edits, at, role = "", 0, ""

    def inserted():
        nonlocal at, role
        while edits[at : at + 1] == INSERT:
            at, role = at + 1, ROLES["a" if role[:1] == "u" else "u"]
            yield INSERT, role, ""

    for batch in batches:
        for conv, given, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text", "plan"))):
            if plan is not None:
                edits, at, role = plan["audit"], 0, ""
                yield conv, plan, None
            else:
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    role = given if edit == KEEP else ROLES["a" if role[:1] == "u" else "u"]
                    yield edit, role, text
            yield from inserted()


def repaired_turns(
    turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(id, place, edit, role, text)``: the turns of every conversation after the edits of ``plans``.

    ``plans`` comes from ``plan_repairs`` of the same turns.  Places count from 1.
    """
    rows = _with_plans(_turns(turns, (id_col, turn_col, role_col, text_col)), plans, id_col)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for a, b, c in _edited(batches):
            if isinstance(b, dict):
                conv, place = a, 0
            else:
                place += 1
                yield conv, place, a, b, c

    fields = [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    return _emitted(rows, apply, fields).toDF(id_col, "place", "edit", role_col, text_col)


def repair_digests(
    turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``plans`` with ``repaired_sha256``: of the repaired turns as ``role:text``, joined by line breaks."""
    rows = _with_plans(_turns(turns, (id_col, turn_col, role_col, text_col)), plans, id_col)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        now = None
        for a, b, c in _edited(batches):
            if isinstance(b, dict):
                if now:
                    yield *now, sha.hexdigest()
                now, sha, between = (a, *b.values()), hashlib.sha256(), ""
            else:
                sha.update(f"{between}{b}:{c or ''}".encode())
                between = "\n"
        if now:
            yield *now, sha.hexdigest()

    return _emitted(rows, digest, [*PLAN, ("repaired_sha256", pa.string())]).withColumnRenamed("conv", id_col)
