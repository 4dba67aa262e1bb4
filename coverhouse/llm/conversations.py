"""Find what is wrong with stored conversations and repair them.

Turns can be blank, repeated, cut off, missing, or spoken by the wrong side. A
repair keeps, deletes and inserts turns and changes roles at the least cost (see
``turns``), so that users and assistants alternate.

A conversation passes through a task in order, as a stream, first as one byte a
turn to find the edits and then with its texts to apply them. A task holds those
bytes and never a conversation's texts, so a conversation may be of any length.

A null role or text counts as empty, and an empty role is none of the known
ones. Turns without a number come first; turns of one number are ordered by a
hash of what they say. Rows without a conversation form one of their own. An
empty table gives an empty result; columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverhouse.llm.merkle import record_hash
from coverhouse.llm.turns import ROLES, cheapest_edits
from coverhouse.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}
FINDINGS = ["blank", "duplicate", "truncated", "illegal", "cost"]
# The first fault of a turn, as the lower two bits of its byte; the role's place
# in ROLES is above them.
_TRUNCATED, _BLANK, _DUPLICATE = 1, 2, 3

# Pairs of roles that may follow each other: system and user, user and assistant, and back.
_MAY_FOLLOW = np.zeros((len(ROLES), len(ROLES)), dtype=bool)
_MAY_FOLLOW[[0, 1, 2], [1, 2, 1]] = True


def _turn_bytes(turns: DataFrame) -> DataFrame:
    """One byte for each turn, with what puts it in order."""
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == r, i) for i, r in enumerate(ROLES[:3])], F.lit(3))
    fault = F.when(said == "", _BLANK).when(~F.substring(said, -1, 1).isin(*".!?"), _TRUNCATED).otherwise(0)
    short = turns.select("conv_id", "turn", record_hash("role", "text").alias("content"),
                         role.alias("role"), fault.alias("fault"))
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    fault = F.when(again & (F.col("fault") != _BLANK), _DUPLICATE).otherwise(F.col("fault"))
    return short.select("conv_id", "turn", "content", (4 * F.col("role") + fault).cast("byte").alias("byte"))


def _judge(conversation: int | None, parts: list[np.ndarray]) -> dict:
    codes = np.concatenate(parts)
    role, fault = codes >> 2, codes & 3
    cost, audit, roles = cheapest_edits(np.where(fault >= _BLANK, 0, 1 + 2 * role + fault).astype(np.int64))
    counts = [int((fault == k).sum()) for k in (_BLANK, _DUPLICATE, _TRUNCATED)]
    illegal = int((~_MAY_FOLLOW[role[:-1], role[1:]]).sum())
    return {"conv_id": conversation, **dict(zip(FINDINGS, [*counts, illegal, cost])), "audit": audit, "roles": roles}


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``conv_id``, ``turn``,
    ``role`` and ``text``.

    Counts the turns whose first fault is being ``blank``, ``duplicate`` (said
    before by the same role) or ``truncated`` (no closing mark), and the
    ``illegal`` pairs of neighbours. ``audit`` has the initial of each edit,
    ``roles`` the initial of the role that it sets.
    """
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in FINDINGS],
                        ("audit", pa.string()), ("roles", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            done = []
            ids, codes = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            known, value = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            starts = np.flatnonzero((np.diff(value) != 0) | (known[1:] != known[:-1])) + 1
            for first, part in zip([0, *starts.tolist()], np.split(codes, starts)):
                conversation = ids[first].as_py()
                if parts and conversation != now:
                    done.append(_judge(now, parts))
                    parts = []
                now = conversation
                parts.append(part)
            yield pa.RecordBatch.from_pylist(done, schema)
        if parts:
            yield pa.RecordBatch.from_pylist([_judge(now, parts)], schema)

    return (_turn_bytes(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content", "byte")
            .select("conv_id", "byte").mapInArrow(
                judge, f"conv_id long, {', '.join(f'{c} long' for c in FINDINGS)}, audit string, roles string"))


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``edit``, ``role``, ``text``.

    A conversation's rows stand next to each other, in order, in one partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, edits = None, 0, iter(())
        out: list[tuple] = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place
            place += 1
            out.append((now, place, edit, role, text))

        for batch in batches:
            for conversation, audit, roles, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if audit is not None:  # a conversation's edits stand before its turns
                    for edit, new in edits:
                        put(edit, ROLE_NAMES[new], "")
                    now, place, edits = conversation, 0, zip(audit, roles)
                    continue
                for edit, new in edits:
                    if edit == "I":
                        put(edit, ROLE_NAMES[new], "")
                        continue
                    if edit != "D":
                        put(edit, ROLE_NAMES.get(new, role), text)
                    break
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else
                                             [pa.array([], f.type) for f in schema], schema=schema)
            out.clear()
        for edit, new in edits:
            put(edit, ROLE_NAMES[new], "")
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    said = turns.select("conv_id", "turn", record_hash("role", "text").alias("content"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = said.unionByName(plan.select("conv_id", "audit", "roles"), allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content")
            .select("conv_id", "audit", "roles", "role", "text").mapInArrow(
                apply, "conv_id long, place long, edit string, role string, text string"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 over the lines ``role:text`` of each repaired conversation."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for conversation, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 1:
                    if running:
                        done.append((now, running.hexdigest()))
                    now, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield _digests(done)
        if running:
            yield _digests([(now, running.hexdigest())])

    def _digests(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()),
                                           pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """One row for each conversation of ``expected`` (``conv_id``), with turns or without.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last. A conversation without turns has zeros and an empty ``audit``.
    """
    checkpoint_root(turns.sparkSession)
    plan = plan_repairs(turns).checkpoint()
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    parts = [expected.select("conv_id", F.lit(1).alias("wanted")), plan.drop("roles"),
             turns.groupBy("conv_id").agg(span.alias("gaps")), text_digests(apply_repairs(turns, plan))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", *FINDINGS]
    one = rows.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "conv_id"]).where("wanted = 1")
    return one.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
