"""Document operators against plain Python on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from made_documents import SCHEMA, made_rows, prose

from sparkpulse.llm import components, decontaminate, language_spans, line_runs, quality_outliers, repeated_spans, simhash, source_mix
from sparkpulse.llm.staging import staged

WHITE = " \t\n\x0b\f\r"
FOLD = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_common_lines(docs, empty):
    key = lambda x: x.strip(WHITE).translate(FOLD)
    counts = Counter(k for _, text, *_ in made_rows() for k in {key(x) for x in (text or "").split("\n")})
    got = line_runs.drop_common_lines(docs, min_docs=5)
    assert got.columns == [*docs.columns, "line_count", "dropped_lines"]
    expected = Counter()
    for i, text, *_ in made_rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < 5]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, got.select("doc_id", "text", "line_count", "dropped_lines").collect())) == expected
    assert sum(n[3] for n in expected) > 10
    assert line_runs.drop_common_lines(empty).count() == 0


def test_runs_merge_level_by_level(spark):
    runs = line_runs.LineRuns(min_docs=3, fanout=2)
    for batch in (["a", "b", "c"], ["a", "b"], ["a"], ["b", "a", "d"], ["d"]):
        runs.add(spark.createDataFrame([(x,) for x in batch], "key string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r.key for r in runs.common().collect()} == {"a", "b"}


def test_line_counts_outlive_their_session(spark, docs, tmp_path):
    """Tables added one by one, each through runs opened anew, lose the lines that a full count finds."""
    folder, parts = str(tmp_path / "runs"), [docs.where(f"coalesce(doc_id, 0) % 3 = {i}") for i in range(3)]
    for i, part in enumerate(parts):
        got = line_runs.drop_common_lines(part, runs=line_runs.LineRuns(5, folder=folder), name=f"part {i}")
    stored = {bytes(r.key) for r in line_runs.LineRuns(5, folder=folder).common().collect()}
    keys = docs.select(line_runs.line_keys(docs.text).alias("keys")).collect()
    full = Counter(bytes(k) for r in keys for k in {bytes(k) for k in r["keys"] if k is not None})
    assert stored == {k for k, n in full.items() if n >= 5} and stored
    assert got.agg({"dropped_lines": "sum"}).first()[0] > 0

    again = line_runs.LineRuns(5, folder=folder)
    before = (again.levels, again.batches)
    line_runs.drop_common_lines(parts[0], runs=again, name="part 0")
    assert (again.levels, again.batches) == before
    with pytest.raises(ValueError):
        line_runs.LineRuns(6, folder=folder)


def test_interrupted_batch_is_not_counted(spark, tmp_path, monkeypatch):
    runs = line_runs.LineRuns(2, folder=str(tmp_path / "runs"))
    batch = spark.createDataFrame([("a",), ("b",)], "key string")
    runs.add(batch, "first")
    with monkeypatch.context() as broken:
        broken.setattr(line_runs, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.add(batch, "second")
    assert runs.common().count() == 0
    line_runs.LineRuns(2, folder=runs.folder).add(batch, "second")
    assert line_runs.LineRuns(2, folder=runs.folder).common().count() == 2


def test_repeated_spans(docs, empty):
    window, first, expected = 50, {}, Counter()
    rows = sorted(((i, words(t)) for i, t, *_ in made_rows()), key=lambda r: r[0])
    for i, w in rows:
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    for i, w in rows:
        gone = {x for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < i for x in range(s, s + window)}
        expected[i, b" ".join(x for n, x in enumerate(w) if n not in gone).decode(), len(w), len(gone)] += 1
    got = repeated_spans.drop_repeated_spans(docs, window)
    assert Counter(map(tuple, got.select("doc_id", "text", "word_count", "removed_words").collect())) == expected
    assert repeated_spans.drop_repeated_spans(empty).count() == 0


def test_repeated_spans_where_paths_branch(spark):
    # Texts put together from a few passages, cut anywhere, so that paths branch, end and return.
    rng = random.Random(4)
    passages = [prose(rng, rng.randint(8, 90)).split() for _ in range(9)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            text += passage[start : rng.choice([len(passage), rng.randint(start, len(passage))])]
        rows.append((rng.choice([i, i // 2, -i]), " ".join(text)))
    window, first, expected = 10, {}, Counter()
    for i, text in sorted(rows):
        w = text.split()
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    for i, text in rows:
        w = text.split()
        gone = {x for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < i for x in range(s, s + window)}
        expected[i, " ".join(x for n, x in enumerate(w) if n not in gone)] += 1
    got = repeated_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), window)
    assert Counter(map(tuple, got.select("doc_id", "text").collect())) == expected


def test_benchmark_overlap(spark, docs, empty):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    texts = [t for _, t, *_ in made_rows()]
    items = [("i1", " ".join(texts[0].split()[:30])), ("i2", texts[7].upper()[:200]), (None, texts[9][:90]), ("i3", "12 34"), ("i4", None), ("i1", "")]
    grams = defaultdict(set)
    for name, text in items:
        w = find((text or "").translate(FOLD))
        n = min(10, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            grams[tuple(w[s : s + n])] |= {name} - {None}
    expected = Counter()
    for i, text, *_ in made_rows():
        w, hit, found = find((text or "").translate(FOLD)), set(), set()
        for n in {len(g) for g in grams}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in grams:
                    hit |= set(range(s, s + n))
                    found |= grams[tuple(w[s : s + n])]
        expected[i, len(w), len(hit), ",".join(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.benchmark_overlap(docs, table)
    assert Counter((r.doc_id, r.word_count, r.hit_words, ",".join(r.item_ids)) for r in got.collect()) == expected
    clean = sorted(k[0] for k, n in expected.items() for _ in range(n) if not k[2])
    assert sorted(r.doc_id for r in decontaminate.clean_documents(docs, table).collect()) == clean
    assert decontaminate.benchmark_overlap(empty, table).count() == 0
    assert decontaminate.clean_documents(docs, table.limit(0)).count() == docs.count()


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: np.uint64(r.fingerprint % (1 << 64)) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in product(prints, prints):
            if int(np.bitwise_count(prints[a] ^ prints[b])) <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group and len(rows) == docs.count()
    kept = simhash.one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("operator", [simhash.one_of_each_group, simhash.near_duplicates])
def test_near_duplicates_pass_no_table_through_the_driver(docs, monkeypatch, operator):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, name)

    for module in (simhash, components):
        monkeypatch.setattr(module, "staged", noted)
    plans.append(operator(docs)._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_odd_ids_link_nothing(spark):
    # Four different texts; two share an id and two have none.
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(5, a), (5, b), (None, c), (None, d), (None, a), (9, b), (5, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert found == {(5, 5), (9, 5), (None, None), (None, 5)}
    assert sorted(simhash.one_of_each_group(table).collect(), key=str) == sorted(table.limit(4).collect(), key=str)


def test_large_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    near = [(1 << a) | (1 << b) for a in range(12) for b in range(a, 12)]
    table = spark.createDataFrame([(x, i) for i, x in enumerate(near)] + [(-1, 999)], "fingerprint long, node long")
    from sparkpulse.llm.components import component_members

    links = simhash.close_links(table, 4)
    members = component_members(links).collect()
    assert {r.component for r in members} == {0} and len(members) == len(near)


def test_source_mix(docs, empty):
    rows = source_mix.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in made_rows():
        sizes[source] += len(words(text))
    assert len(rows) == docs.count() and sorted(rows) == sorted(source_mix.mix_sources(docs).collect())
    assert math.isclose(sum({r.source_size: r.target for r in rows}.values()), 1.5 * sum(sizes.values()))
    largest = max(r["size"] for r in rows)
    for total in set(sizes.values()):
        own = [r for r in rows if r.source_size == total]
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest and own[0].target <= 2 * total
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
    assert source_mix.mix_sources(empty).count() == 0 == source_mix.mixed_documents(empty).count()


def test_best_path_is_the_best():
    rng = np.random.default_rng(0)
    for _ in range(50):
        counts = rng.integers(0, 6, 4)
        scores = 3 * rng.normal(size=(counts.sum(), 3)).astype(np.float32)
        found, end = language_spans.best_path(scores, counts, 2.0), np.cumsum(counts)
        for n, e in zip(counts, end):
            own, path = scores[e - n : e], found[e - n : e]
            value = lambda p: sum(float(own[i, x]) for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
            assert math.isclose(value(path), max(map(value, product(range(3), repeat=int(n)))), abs_tol=1e-4)


def test_languages(spark, docs, empty):
    # Two invented languages with different syllables, and one in Greek letters.
    sample = [("ab", "tolo miru lota rumi " * 9), ("cd", "schen ochst zwerg pfitz " * 9), ("el", "και το νερό " * 9), (None, "x"), ("ab", None)]
    model = language_spans.learn_languages(spark.createDataFrame(sample, "lang string, text string"))
    texts = ["miru tolo lota", "zwerg ochst schen", "νερό και", "12 !!", "", None, "tolo lota miru rumi tolo miru lota " * 3 + "zwerg schen pfitz ochst zwerg " * 2]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_spans.identify_languages(table, model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["ab", "cd", "el", "und", "und", "und", "ab"]
    assert [(s.start, s.end, s.lang) for s in got[6].spans] == [(0, 21, "ab"), (21, 31, "cd")]
    assert got[3].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    none = language_spans.learn_languages(empty)
    assert {r.lang_pred for r in language_spans.identify_languages(docs, none).collect()} == {"und"}
    assert language_spans.identify_languages(empty, model).count() == 0


def test_rare_languages_are_learned(spark):
    # Invented words; one language has a single row beside thousands of another.
    rows = [("ab", f"tolo miru lota rumi {i}") for i in range(3000)] + [("cd", "schen ochst zwerg pfitz")]
    model = language_spans.learn_languages(spark.createDataFrame(rows, "lang string, text string"), sample=20)
    assert model.languages == ["ab", "cd"]


def test_quality(docs, empty):
    expected = {}
    for i, text, *_ in made_rows():
        w = words(text)
        runs = Counter(tuple(w[s : s + 8]) for s in range(len(w) - 7))
        repeated = {x for s in range(len(w) - 7) if runs[tuple(w[s : s + 8])] > 1 for x in range(s, s + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        expected[i] = (len(w), len(repeated), len(lines) - len(set(lines)), len(w) < 20 or len(repeated) > 0.3 * len(w))
    rows = quality_outliers.judge_quality(docs).collect()
    assert {r.doc_id: (r.words, r.repeated_words, r.duplicate_lines, r.base_failed) for r in rows} == expected
    assert len(rows) == docs.count() and not any(r.kept and r.base_failed for r in rows)
    assert quality_outliers.judge_quality(empty).count() == 0


def test_outliers_do_not_bend_the_estimate(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "aa", "s", int(n), int(n * 5 * rng.normal(1, 0.02)), 0, 3, 9, 0, 0, 0) for i, n in enumerate(rng.integers(200, 900, 900))]
    rows += [(1000 + i, "aa", "s", 300, 1500, 280, 3, 9, 0, 0, 0) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, words long, word_chars long, symbols long, "
                                        "capitals long, lines long, duplicate_lines long, repeated_words long, stutters long")
    far = {r.doc_id for r in quality_outliers.outlier_distances(table).where("distance > 20").collect()}
    assert far == set(range(1000, 1150))


def test_small_groups_have_estimates_of_their_own(spark):
    # Invented statistics: one source writes much longer words than the others of its language, and one document is full of symbols.
    rng = np.random.default_rng(2)
    sizes = {("aa", "s"): (900, 5), ("aa", "t"): (40, 12), ("bb", "s"): (40, 15)}
    rows = [(lang, source, 300, int(300 * length * rng.normal(1, 0.02)), 0, 3, 9, 0, 0, 0) for (lang, source), (n, length) in sizes.items() for _ in range(n)]
    rows += [("aa", "t", 300, 3600, 280, 3, 9, 0, 0, 0), ("aa", "alone", 300, 1500, 290, 290, 9, 0, 290, 290)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, source string, words long, word_chars long, "
                                  "symbols long, capitals long, lines long, duplicate_lines long, repeated_words long, stutters long")
    far = {r.doc_id for r in quality_outliers.outlier_distances(table).where("distance > 20").collect()}
    assert far == {980, 981}
