"""Prefix trie of conversations, built from bitmaps of who says what where."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged
from sparkpulse.operators.ranking import running_sums

# Conversations whose bitsets share a shard: those with equal ids without the last bits.
SHARD_BITS = 10
NODE = ["node_a", "node_b"]
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Trie:
    """``nodes`` has one row per distinct prefix; ``ends`` lists, per node and shard, who ends there."""

    nodes: DataFrame
    ends: DataFrame


def _members(bits: int, first: int) -> list[int]:
    found = []
    while bits:
        low = bits & -bits
        found.append(first + low.bit_length() - 1)
        bits ^= low
    return found


def _shard_nodes(first: int, above: int, height: int, rows: list[tuple]) -> Iterator[tuple]:
    """The nodes of one shard in the ``height`` positions after ``above``, depth first.

    ``rows`` holds (conversation, position, words, turn hashes, node hashes
    at ``above``, last position). A turn's posting is the bitset of the
    conversations that have it at that position; a node's bitset, intersected
    with the postings of the next position, gives its children.
    """
    postings: dict[tuple, int] = defaultdict(int)
    turns, ending, roots = {}, defaultdict(int), defaultdict(int)
    for conv, position, words, turn_a, turn_b, root_a, root_b, last in rows:
        bit = 1 << (conv - first)
        if position is not None:
            postings[position, turn_a, turn_b] |= bit
            turns[position, conv - first] = turn_a, turn_b, words
        if last is None or position == last:
            ending[last or 0] |= bit
        roots[root_a, root_b] |= bit
    if not above:
        bits = roots[0, 0]
        yield 0, 0, None, None, 0, 0, _members(bits, first), _members(bits & ending[0], first)
    stack = [(node, above, bits) for node, bits in roots.items()]
    while stack:
        node, depth, bits = stack.pop()
        depth += 1
        rest = bits
        while rest:
            low = (rest & -rest).bit_length() - 1
            turn = turns.get((depth, low))
            if turn is None:
                rest ^= 1 << low
                continue
            inside = bits & postings[(depth, *turn[:2])]
            rest &= ~inside
            child = node[0] ^ turn[0], node[1] ^ turn[1]
            yield *child, *node, depth, turn[2], _members(inside, first), _members(inside & ending[depth], first)
            if depth < above + height:
                stack.append((child, depth, inside))


def _search_shards(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    long = pa.int64()
    kinds = [long] * 6 + [pa.list_(long)] * 2
    for (shard, band), own in groupby(rows, key=lambda row: row[:2]):
        found = list(_shard_nodes(shard << SHARD_BITS, band * height, height, [row[2:] for row in own]))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([shard] * len(found), long)],
            ["node_a", "node_b", "parent_a", "parent_b", "depth", "words", "members", "ends", "shard"])


def prefix_trie(turns: DataFrame, height: int = 64) -> Trie:
    """The trie of all distinct beginnings of conversations.

    ``turns`` has ``conv_id``, ``position`` (from 1, each once per
    conversation), ``role`` and ``text``; other columns are not read. A row
    whose ``position`` is null holds no turn and only names its conversation,
    which is how one without turns takes part. A null role or text counts as
    empty; rows without ``conv_id`` are left out. An empty table has no nodes.

    A node is a distinct sequence of the first ``depth`` turns, from the root
    with none. Its members are the conversations that begin with it. ``nodes``
    has, besides the key ``node_a``, ``node_b``: ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (smallest member of the parent), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes below or at it) and
    ``saved_tokens``, the words that are stored once instead of in every member,
    added up over the subtree. ``ends`` has the members that end at a node, one
    ascending list ``conv_ids`` per ``shard``; shards ascend likewise.

    Conversations are dealt into shards of 1,024 ids, and long ones also into
    bands of ``height`` positions, so no task holds more than a shard of one band. Equal
    nodes of several shards are found by a 128-bit hash of their turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    here = F.col("position").isNotNull()
    rows = staged(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("position").cast("long").alias("position"),
        F.coalesce(F.floor((F.col("position") - 1) / height), F.lit(0)).alias("band"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.when(here, F.xxhash64("position", role, text)).alias("turn_a"), F.when(here, F.xxhash64(text, "position", role)).alias("turn_b")), "trie-turns")
    band = Window.partitionBy("conv_id")
    before = band.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    # Turn hashes hold their position, so a sequence is known by their exclusive or, which bands can pass on.
    bands = rows.groupBy("conv_id", "band").agg(
        F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"), F.max("position").alias("last"),
    ).select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"root_{c}") for c in "ab"],
        F.max("last").over(band).alias("last"))
    shard = F.shiftright("conv_id", SHARD_BITS).alias("shard")
    dealt = rows.join(bands, ["conv_id", "band"]).select(
        shard, "band", "conv_id", "position", "words", "turn_a", "turn_b", "root_a", "root_b", "last")
    found = staged(
        dealt.repartition("shard", "band").sortWithinPartitions("shard", "band").mapInArrow(
            partial(_search_shards, height=height), "node_a BIGINT, node_b BIGINT, parent_a BIGINT, parent_b BIGINT, depth BIGINT, words BIGINT, "
            "members ARRAY<BIGINT>, ends ARRAY<BIGINT>, shard BIGINT"),
        "trie",
    )

    nodes = found.groupBy(NODE).agg(
        F.min(F.col("members")[0]).alias("conv_id"), F.sum(F.size("members")).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")])
    children = nodes.where("depth > 0").groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, NODE, "left").join(parents, ["parent_a", "parent_b"], "left").fillna(0, ["n_children"]).withColumns({
        "saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long")})

    # Each node belongs to its smallest member. A subtree holds all nodes that belong to its members, except those
    # that belong to its own smallest member and stand above it.
    placed = staged(
        running_sums(linked, {"saved_upto": "saved", "leaves_upto": "leaf"}, "depth", ["conv_id"],
                     totals={"saved_all": "saved", "leaves_all": "leaf"}),
        "trie-nodes",
    )
    owners = placed.groupBy("conv_id").agg(F.max("saved_all").alias("saved_all"), F.max("leaves_all").alias("leaves_all"))
    below = found.select(*NODE, F.explode("members").alias("conv_id")).join(owners, "conv_id").groupBy(NODE).agg(
        F.sum("saved_all").alias("saved_below"), F.sum("leaves_all").alias("leaves_below"))
    return Trie(
        placed.join(below, NODE).select(
            *NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves_below") - F.col("leaves_upto") + F.col("leaf")).alias("n_leaves"),
            (F.col("saved_below") - F.col("saved_upto") + F.col("saved")).alias("saved_tokens")),
        found.where(F.size("ends") > 0).select(*NODE, "shard", F.col("ends").alias("conv_ids")),
    )
