"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is embedded as the number of set bits in each two-bit segment.
The Manhattan distance of two embeddings never exceeds the number of differing
bits, so a range join under that distance finds every pair that can be close.
The join runs on a grid: the segments form groups, and embeddings at most
``max_bits`` apart agree in all but ``max_bits`` of the groups. Each choice of
agreeing groups gives a fingerprint one cell, and only fingerprints that meet
in a cell are compared bit by bit.

Every join here has two sides that grow with the documents. The merge hint keeps
Spark from broadcasting one whose files compress well, which would pass it
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.components import component_members
from sparkpulse.llm.rows import KEY, LAST_ID, packed
from sparkpulse.llm.staging import staged
from sparkpulse.llm.words import text_bytes

SEED = 42
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
LOW_BITS = 0x5555555555555555  # the lower bit of each segment
# -log2 of the chance that two random two-bit segments hold equally many set bits.
SEGMENT_INFORMATION = -log2(3 / 8)
# Fingerprints compared at a time when a cell holds many.
BLOCK = 512
# Shingles whose bits are unpacked at a time.
SHINGLES = 1 << 15


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: a bit is set where over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        pieces = [joined]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        pieces = [joined[a:b] for a, b in zip((ends - lengths).tolist(), ends[shingle - 1 :].tolist())]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for first in range(0, len(pieces), SHINGLES):
        hashes = np.array([digest(p, SEED) for p in pieces[first : first + SHINGLES]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(pieces)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of each text, as a signed integer.

    Words are runs without ASCII white space, lower-cased in A-Z. A null text
    and one without words have the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t, shingle) for t in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _grid(count: int, max_bits: int) -> list[int]:
    """Masks over the embedding, one for each choice of groups that agree.

    More groups make smaller cells; there are as many as keep the expected
    number of unrelated fingerprints in a cell below one.
    """
    groups = max_bits + 3
    while groups < SEGMENTS and (groups - max_bits) * SEGMENTS / groups * SEGMENT_INFORMATION < log2(count + 1):
        groups += 1
    cuts = [SEGMENTS * g // groups * SEGMENT_BITS for g in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, groups - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one block, one for each node at most."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    open_, links = np.ones(len(prints), bool), []
    for seed in range(len(prints)):
        if not open_[seed]:
            continue
        open_[seed] = False
        front = np.array([seed])
        while len(front):
            front = np.flatnonzero(near[front].any(axis=0) & open_)
            open_[front] = False
            links += [(int(nodes[i]), int(nodes[seed])) for i in front]
    return links


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``fingerprint`` values and an integer ``node`` for
    each. The links span the same components as all close pairs would, but a
    group of many similar fingerprints yields a few links for each member, not
    all pairs. A cell with many fingerprints is cut into blocks, and each pair
    of blocks is a row of its own.
    """
    masks = _grid(prints.count(), max_bits)
    bits, next_bits = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    both = bits.bitwiseAND(next_bits).bitwiseAND(F.lit(LOW_BITS))
    counts = F.shiftleft(both, 1).bitwiseOR(bits.bitwiseXOR(next_bits).bitwiseAND(F.lit(LOW_BITS)))
    cells = prints.withColumn("counts", counts).select(
        "fingerprint", "node",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("choice"), F.col("counts").bitwiseAND(F.lit(_signed(m))).alias("cell"))
            for i, m in enumerate(masks)
        ])).alias("at"),
    ).select("at.*", "fingerprint", "node")
    sizes = cells.groupBy("choice", "cell").agg(
        F.count("*").alias("n"), F.min(F.struct("node", "fingerprint")).alias("x"), F.max(F.struct("node", "fingerprint")).alias("y"),
    ).where("n > 1")
    sizes = staged(sizes, "cells")
    pairs = sizes.where("n = 2").where(
        F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    members = (
        cells.join(sizes.where("n > 2").select("choice", "cell", "n").hint("merge"), ["choice", "cell"])
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("choice", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
        .select("prints", "nodes")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for prints, nodes in zip(batch.column(0), batch.column(1)):
                links += _forest(
                    prints.values.to_numpy(zero_copy_only=False).view(np.uint64),
                    nodes.values.to_numpy(zero_copy_only=False), max_bits,
                )
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return pairs.union(members.mapInArrow(run, "a long, b long"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and the ``group`` of every fingerprint.

    Groups are named by a fingerprint, so ids that are null or repeated link nothing.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    nodes = staged(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "distinct-fingerprints")
    members = component_members(close_links(nodes, max_bits))
    return prints, nodes.join(members.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` apart.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that can be reached over links, for every row of ``docs``.
    Repeated rows get equal results; documents without words share the
    fingerprint 0 and are linked like any other; a null ``doc_id`` never names
    a group. An empty table gives an empty result, and other columns of
    ``docs`` are ignored.
    """
    prints, groups = _grouped(docs, shingle, max_bits)
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(groups.hint("merge"), "fingerprint")
    ids = lowest.groupBy("group").agg(F.min("low").alias("component_id"))
    named = staged(groups.join(ids.hint("merge"), "group"), "groups")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest ``doc_id``.

    Rows without an id come last, and equal ids are decided by a hash of the text.
    """
    prints, groups = _grouped(docs, shingle, max_bits)
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("_row"), F.col("text_hash").alias("_text")))
    firsts = prints.groupBy("fingerprint").agg(first.alias("first")).join(groups.hint("merge"), "fingerprint")
    kept = staged(firsts.groupBy("group").agg(F.min("first").alias("first")).select("first.*"), "kept")
    return packed(docs, null_id=LAST_ID).join(kept.hint("merge"), KEY, "left_semi").dropDuplicates(KEY).select("doc.*")
