"""Prefix tries of made-up conversations, compared with plain Python."""

import random
import re
from collections import defaultdict

import pytest

from sparkpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, position long, role string, text string, depth string, node_a int"


def _made(seed, count):
    """Made-up conversations that share beginnings, with copies, long ones and ones without turns; ids are far apart."""
    rng = random.Random(seed)
    made = {}
    for i in range(count):
        length = rng.choice([0, 1, 2, 4, 7, 30])
        made[i * 37 - 200] = [(rng.choice(["user", None]), rng.choice(["a b", "c", None, "d\te  f"])) for _ in range(length)]
    made[9000], made[9001] = made[-200 + 37 * 5] * 2, [("user", "very  long")] * 300
    made[12] = made[9001][:290]
    return made


def python_nodes(conversations):
    filled = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(filled.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * words
    return {
        (own[0], len(node)): (members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], ends[node])
        for node, own in members.items()
    }


@pytest.mark.parametrize("height", [64, 3])
def test_trie_equals_plain_python(spark, height):
    conversations = _made(8, 120)
    rows = [(c, i, role, text, "clash", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns, 1)]
    rows += [(c, None, None, None, None, None) for c in conversations] + [(None, 1, "user", "no conversation", None, None)]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), height)
    ends = defaultdict(list)
    for row in trie.ends.orderBy("shard").collect():
        ends[row.node_a, row.node_b] += row.conv_ids
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends[r.node_a, r.node_b])
        for r in trie.nodes.collect()
    }
    assert got == python_nodes(conversations)


def test_empty_table(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
