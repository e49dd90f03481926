"""Repair of made-up conversations, compared with a search over all edits."""

import hashlib
import math
import random
from collections import defaultdict
from functools import cache

import pytest

from sparkpulse.llm import edit_paths, structure_repair
from sparkpulse.llm.ordered_digest import ordered_sha256
from sparkpulse.llm.structure_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, audit int"


def _cheapest(rows):
    """Least (cost, letters) over every way to edit ``rows`` [(initial, fault)]; more than two inserts in a row never pay."""

    @cache
    def rest(i, last, inserts):
        found = [(0, "")] if i == len(rows) and last in ("", "a") else []
        following = "a" if last == "u" else "u"
        options = [(2, "I", i, following, inserts + 1)] if inserts < 2 else []
        if i < len(rows):
            initial, fault = rows[i]
            options.append((3, "D", i + 1, last, 0))
            if fault not in "bd":
                options.append((2 + (fault == "t"), "R", i + 1, following, 0))
                if initial == following or initial == "s" and not last:
                    options.append((fault == "t", "K", i + 1, initial, 0))
        for cost, letter, *state in options:
            more, letters = rest(*state)
            found.append((cost + more, letter + letters))
        return min(found, default=(math.inf, ""))

    return rest(0, "", 0)


def _made(seed, count):
    """Made-up turns with blank, repeated and cut texts, unknown roles and repeated turn numbers."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice([f"Fine {rng.randint(0, 99)}.", "Same again!", f"cut off {rng.randint(0, 99)}", " \t", "", None, "Why?  \n"])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, text, "clash", 1))
    return rows


def python_repair(rows):
    rows = sorted(((t, r or "", x or "") for _, t, r, x, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, codes = set(), []
    for _, role, text in rows:
        plain = text.strip(" \t\n\x0b\f\r")
        fault = "b" if not plain else "d" if (role, text) in seen else "-" if plain[-1] in ".!?" else "t"
        seen.add((role, text))
        codes.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
    cost, audit = _cheapest(tuple(codes))
    turns, todo = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(todo)[1:]
        if edit == "D":
            continue
        if edit in "RI":
            role = "assistant" if turns and turns[-1][0][0] == "u" else "user"
        turns.append((role, text))
    numbers = {t for t, *_ in rows if t is not None}
    initials = "".join(i for i, _ in codes)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)),
        **{name: sum(f == name[0] for _, f in codes) for name in ("blank", "duplicate", "truncated")}, "cost": cost, "audit": audit,
    }, turns


@pytest.mark.parametrize("segment", [4096, 2])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, segment):
    """Short segments make the conversations as long, in proportion, as those that need several."""
    monkeypatch.setattr(structure_repair, "SEGMENT", segment)
    rows = _made(4, 150)
    repair = repair_conversations(spark.createDataFrame([*rows, (None, 1, "user", "No conversation.", None, None)], SCHEMA))
    by_conv = defaultdict(list)
    for row in rows:
        by_conv[row[0]].append(row)
    turns = defaultdict(list)
    for row in repair.turns.orderBy("conv_id", "turn").collect():
        turns[row.conv_id].append((row.role, row.text))
        assert row.turn == len(turns[row.conv_id]) - 1
    audits = repair.audits.collect()
    assert len(audits) == len(by_conv)
    for got in audits:
        audit, repaired = python_repair(by_conv[got.conv_id])
        assert {k: got[k] for k in audit} == audit
        assert turns[got.conv_id] == repaired


def test_edits_of_long_conversations():
    rng = random.Random(2)
    for length in (40, 300):
        rows = [(rng.choice("uaxs"), rng.choice("--btd")) for _ in range(length)]
        text = "".join(a + b for a, b in rows)
        best = edit_paths.segment_edits(text, edit_paths.START)
        missing = {0: "", 1: "II", 2: "I", 3: ""}
        assert min((c + 2 * len(missing[s]), e.text() + missing[s]) for s, (c, e) in best.items()) == _cheapest(tuple(rows))


def test_comparison_stands_equal_hashes(monkeypatch):
    monkeypatch.setattr(edit_paths, "_PRIME", 2)  # nearly every pair of sequences collides
    made = []
    for text in ("KKRD", "KKDR", "KK", "KKR", "DKRRK", "KKRI"):
        node = edit_paths.Edits()
        for letter in text:
            node = edit_paths.Edits(node, letter)
        made.append(node)
    for a in made:
        for b in made:
            if a is not b:
                assert edit_paths.comes_first(a, b) == (a.text() < b.text())


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.audits.count() == 0 and repair.turns.count() == 0


def test_digest_of_ordered_values(spark):
    rows = [(i % 3 or None, i, None if i == 4 else f"v{i}") for i in range(50)]
    got = ordered_sha256(spark.createDataFrame(rows, "g long, i long, v string"), ["g"], ["i"], "v", ", ").collect()
    assert {r.g: r.sha256 for r in got} == {
        g: hashlib.sha256(", ".join(v or "" for k, _, v in rows if k == g).encode()).hexdigest() for g in (None, 1, 2)}
