"""Audit and repair of the structure of conversations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm import edit_paths
from sparkpulse.llm.staging import staged
from sparkpulse.operators.ranking import row_index

WHITE_SPACE = " \t\n\x0b\f\r"
# Turns of a conversation that are searched at a time; longer ones are put together from such segments.
SEGMENT = 4096
LEGAL_PAIRS = {"su", "ua", "au"}


@dataclass
class Repair:
    """``audits`` has one row per conversation, ``turns`` the repaired turns."""

    audits: DataFrame
    turns: DataFrame


def _with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``code``: the first letter of the role (``x`` if it is none of s, u and a) and the first fault of each row."""
    keyed = rows.select("conv_id", "position", "role", F.btrim("text", F.lit(WHITE_SPACE)).alias("plain"), F.sha2("text", 256).alias("same"))
    seen_first = keyed.groupBy("conv_id", "role", "same").agg(F.min("position").alias("position")).select(
        "conv_id", "position", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(F.col("plain") == "", "b").when(F.col("new").isNull(), "d")
        .when(~F.substring("plain", -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    )
    return keyed.join(seen_first, ["conv_id", "position"], "left").select(
        "conv_id", "position", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("code"))


def _search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of each segment for every state it can begin in."""
    for batch in batches:
        found = []
        for segment, rows in zip(batch.column("segment").to_pylist(), batch.column("rows").to_pylist()):
            starts = edit_paths.STATES if segment else [edit_paths.START]
            found.append([
                {"from": start, "to": end, "cost": cost, "edits": edits.text()}
                for start in starts for end, (cost, edits) in edit_paths.segment_edits(rows, start).items()
            ])
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "paths"])


def _segments_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in ("conv_id", "rows", "paths")])


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and the best edits of whole conversations, whose segments come in order."""
    for conv_id, segments in groupby(_segments_in_order(batches), key=lambda x: x[0]):
        best, last, counts = {edit_paths.START: (0, "")}, "", dict.fromkeys("bdt", 0)
        illegal = 0
        for _, rows, paths in segments:
            initials, faults = last + rows[::2], rows[1::2]
            illegal += sum(initials[i:i + 2] not in LEGAL_PAIRS for i in range(len(initials) - 1))
            last = initials[-1]
            for fault in counts:
                counts[fault] += faults.count(fault)
            after: dict[int, list[tuple[int, str]]] = {}
            for path in paths:
                if path["from"] in best:
                    cost, edits = best[path["from"]]
                    after.setdefault(path["to"], []).append((cost + path["cost"], edits + path["edits"]))
            best = {state: min(found) for state, found in after.items()}
        # What is missing at the end: an assistant turn after a user turn, both after a system turn.
        missing = {edit_paths.START: "", edit_paths.SYSTEM: "II", edit_paths.USER: "I", edit_paths.ASSISTANT: ""}
        cost, edits = min((cost + 2 * len(missing[state]), edits + missing[state]) for state, (cost, edits) in best.items())
        yield pa.RecordBatch.from_pylist([{
            "conv_id": conv_id, "blank": counts["b"], "duplicate": counts["d"], "truncated": counts["t"],
            "illegal": illegal, "cost": cost, "audit": edits,
        }])


def _turns_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of the repaired conversations: the row it comes from, and its role where that is new."""
    names, kinds = ["conv_id", "turn", "position", "new_role"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        for conv_id, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist()):
            # User and assistant turns come in pairs, so an odd number of turns begins with a system turn.
            turn, position = 0, 0
            offset = (len(audit) - audit.count(edit_paths.DELETE)) % 2
            for begin in range(0, len(audit), 1 << 16):
                rows = []
                for edit in audit[begin:begin + (1 << 16)]:
                    if edit != edit_paths.DELETE:
                        role = None if edit == edit_paths.KEEP else ("user", "assistant")[(turn - offset) % 2]
                        rows.append((conv_id, turn, None if edit == edit_paths.INSERT else position, role))
                        turn += 1
                    position += edit != edit_paths.INSERT
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repair_conversations(turns: DataFrame) -> Repair:
    """The cheapest edits that make conversations well formed, and the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. A conversation's rows go by ``turn`` (null first), then role and
    text. A null role or text counts as empty; rows without ``conv_id`` belong
    to no conversation and are left out.

    A row has one fault at most: blank (no character but white space),
    duplicate (role and text seen earlier) or truncated (the last character is
    not one of ``.!?``). Well-formed conversations are empty, or pairs of a
    user and an assistant turn after at most one system turn; roles count by
    their first letter. Keeping a row costs 0, giving it the role user or
    assistant 2, deleting it 3 and inserting an empty turn 2; blank and
    duplicate rows must go, and a truncated row that stays costs 1 more. Of
    equally cheap edits those whose letters (K, R, D, I) sort first are taken.

    ``audits`` has, per conversation, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that no
    well-formed conversation has), ``cost`` and the letters ``audit``.
    ``turns`` has ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = staged(row_index(known, "turn", ["conv_id"], "position", ["role", "text"]), "turns")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("position", "code"))), lambda x: x["code"])
    segments = _with_faults(rows).groupBy("conv_id", F.floor(F.col("position") / SEGMENT).alias("segment")).agg(
        F.array_join(in_order, "").alias("rows"))
    paths = "ARRAY<STRUCT<from: INT, to: INT, cost: BIGINT, edits: STRING>>"
    searched = segments.mapInArrow(_search_segments, f"conv_id BIGINT, segment BIGINT, rows STRING, paths {paths}")
    joined = searched.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _join_segments, "conv_id BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING")
    audits = staged(gaps.join(joined, "conv_id"), "audits")

    left = audits.select("conv_id", "audit").mapInArrow(_turns_left, "conv_id BIGINT, turn BIGINT, position BIGINT, new_role STRING")
    repaired = left.join(rows.drop("turn"), ["conv_id", "position"], "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(audits, repaired)
