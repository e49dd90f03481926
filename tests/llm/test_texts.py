"""Personal data, preference pairs and language-model scores on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import pytest
from made_documents import SCHEMA, made_rows

from sparkpulse.llm import lattice_score, personal_data, preferences

# Invented addresses and numbers in correct and broken forms.
SAMPLES = [
    "write to a.b@mail.example.com, c@d or x@y.zz@w.example", "at 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8, 0001.2.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111111111", "ring +1 (017) 555-7713. or +12 or +123456789012345678",
    "é é 4111111111111111 +44 20 7946 0000 10.1.1.1 me@here.example", "7" * 30_000, "a" * 30_000 + "@", None, "",
    "ring +4 - 9 - 1 - 2 - 3 - 4 - 5 - 6",
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data(spark):
    table = spark.createDataFrame(list(enumerate(SAMPLES * 2)), "doc_id long, text string").withColumnRenamed("doc_id", "row")
    got = personal_data.find_personal_data(table.selectExpr("row as doc_id", "text", "row", "text as base")).collect()
    for row in got:
        text = (SAMPLES * 2)[row.doc_id] or ""
        # Runs of digits beyond a few dozen hold no card; skipping them keeps the plain pattern fast.
        expected = [
            (kind, m.start(), m.end()) for kind, pattern in BASE.items() if len(text) < 1000
            for m in re.finditer(pattern, text) if is_valid(kind, m.group())
        ]
        assert [(s.kind, s.start, s.end) for s in row.base] == expected
        assert {(s.kind, s.start, s.end) for s in row.spans} >= set(expected)
        assert all(text[s.start : s.end] == s.value for s in row.spans)
    assert len(got) == 2 * len(SAMPLES)
    assert personal_data.find_personal_data(table.withColumnRenamed("row", "doc_id").limit(0)).count() == 0


def test_personal_data_in_other_forms(spark):
    # Addresses and numbers are made up for the test; the last four texts hold none.
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    cards = [c for c in (f"4{digits(15)}" for _ in range(3000)) if is_valid("card", c)]
    texts = [f"call +1 ({digits(3)}) 555-{digits(4)} or write to ab.{digits(2)}@mail.example.com now" for _ in range(300)]
    texts += [f"paid with {c} today" for c in cards] + [f"order {digits(7)} of {digits(20)} and {digits(3)}@{digits(3)} came" for _ in range(300)]
    odd = {"call (017) 555-7713 or": "phone:(017) 555-7713", "write to name @ mail.example.com now": "email:name @ mail.example.com",
           "paid with 4111.1111.1111.1111 today": "card:4111.1111.1111.1111", "paid with 4111.1111.1111.1112 today": None,
           "on 2024-01-15 we": None, "sold 1,000,000,000 of": None, "key a8123-456-7890f is": None}
    table = spark.createDataFrame(list(enumerate([*odd, *texts])), "doc_id long, text string")
    got = {r.doc_id: [f"{s.kind}:{s.value}" for s in r.spans] for r in personal_data.find_personal_data(table).where(f"doc_id < {len(odd)}").collect()}
    assert [got[i] for i in range(len(odd))] == [[x] if x else [] for x in odd.values()]


def test_preference_pairs(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why"), (1, 2, "user", "why"), (1, 3, "assistant", "so"),
              (2, 0, None, None), (3, 0, "user", "alone"), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why"), (1, 3, "assistant", "no"), (1, 4, "user", "oh"), (2, 0, None, None)]
    pairs = preferences.preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema), "<", ">")
    got = {r.conv_id: r for r in pairs.collect()}
    assert set(got) == {1, 2} and got[2].shared_turns == 1 and got[2].chosen == got[2].rejected == []
    assert got[1].prompt == "<user\nhi><assistant\nhello><user\nwhy>" and got[1].shared_turns == 3
    assert [tuple(x) for x in got[1].chosen] == [("<assistant\n", False), ("so>", True)]
    assert [tuple(x) for x in got[1].rejected] == [("<assistant\n", False), ("no>", True), ("<user\n", False), ("oh>", False)]


def test_word_probability_sums_over_segmentations():
    pieces = {"▁": -1.0, "▁a": -1.5, "a": -2.0, "b": -2.5, "ab": -1.2, "▁abc": -9.0}
    spelled = {b: -4.0 for b in range(256)}
    ways = [-1 - 2 - 2.5 - 2, -1.5 - 2.5 - 2, -1 - 1.2 - 2]
    got = lattice_score.word_probability("aba", lattice_score.with_prefixes(pieces), spelled)
    assert math.isclose(got, math.log(sum(map(math.exp, ways))))
    assert math.isclose(lattice_score.word_probability("é", lattice_score.with_prefixes(pieces), spelled), -9.0)


@pytest.mark.parametrize("frequent", [1 << 17, 40])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice_score, "FREQUENT", frequent)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(made_rows(), SCHEMA).selectExpr("*", "if(doc_id = 5, null, doc_id % 3 > 0) as training")
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t, *_ in made_rows()}
    counts = Counter(w for i, t, *_ in made_rows() if i % 3 and i != 5 for w in tokens[i])
    total = sum(counts.values())
    rows = lattice_score.score_documents(docs, model).collect()
    assert len(rows) == len(made_rows())
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.tokens, row.known_tokens, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert row.score < 0
    assert lattice_score.score_documents(docs.limit(0), model).count() == 0
