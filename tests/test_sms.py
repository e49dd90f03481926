import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import duck, to_pandas
from sparkpulse.functions.text import tokenize
from sparkpulse.operators.text import tfidf
from sparkpulse.plans import sms as S

WORD = re.compile(r"[^\W_]+")


def py_tokens(text):
    return WORD.findall(text.lower())


def test_tokenize_example(spark):
    df = spark.createDataFrame([("Été_ok! да",), ("  ?? ",)], "t string")
    got = [r.x for r in df.select(tokenize(F.col("t")).alias("x")).collect()]
    assert got == [["été", "ok", "да"], []]


def test_tfidf_example(spark):
    df = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "id int, tokens array<string>")
    got = {(r.id, r.term): r.weight for r in tfidf(df, "id", "tokens").collect()}
    assert got[(1, "aa")] == pytest.approx(0.579739, abs=1e-6)
    assert got[(1, "bb")] == pytest.approx(0.814802, abs=1e-6)


def _lexicon(root):
    lex = duck(root, "SELECT * FROM word_forms")
    return dict(zip(lex.form, lex.lemma)), set(lex.form[lex.stopword])


def test_tokens_stopwords_lemmas(spark, root):
    msgs = duck(root, "SELECT message_id, message FROM sms_messages")
    lemma, stop = _lexicon(root)
    toks = {r.message_id: r.tokens for r in S.sms_tokenize(spark, root).collect()}
    sw = {r.message_id: r.tokens for r in S.sms_stopwords(spark, root).collect()}
    lem = {r.message_id: (r.text, r.n_words) for r in S.sms_lemmatize(spark, root).collect()}
    assert len(toks) == len(sw) == len(lem) == len(msgs)
    for mid, text in zip(msgs.message_id, msgs.message):
        t = py_tokens(text)
        assert list(toks[mid]) == t
        kept = [x for x in t if x not in stop]
        assert list(sw[mid]) == kept
        words = [lemma.get(x, x) for x in kept]
        assert lem[mid] == (" ".join(words), len(words))


def test_tfidf_against_python(spark, root):
    msgs = duck(root, "SELECT message_id, message FROM sms_messages")
    docs = {m: [t for t in py_tokens(x) if len(t) >= 2] for m, x in zip(msgs.message_id, msgs.message)}
    n = len(docs)
    df = Counter(t for ts in docs.values() for t in set(ts))
    got = to_pandas(S.sms_tfidf(spark, root))
    exp = {}
    for m, ts in docs.items():
        tf = Counter(ts)
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            exp[(m, t)] = v / norm
    assert len(got) == len(exp)
    for r in got.itertuples():
        assert r.weight == pytest.approx(exp[(r.message_id, r.term)], rel=1e-9)


def test_split_exact_and_repeatable(spark, root):
    a = to_pandas(S.stratified_train_test_split(spark, root))
    b = to_pandas(S.stratified_train_test_split(spark, root))
    assert a.sort_values("message_id").is_test.tolist() == b.sort_values("message_id").is_test.tolist()
    for cat, g in a.groupby("category"):
        assert g.is_test.sum() == math.ceil(0.3 * len(g))


def test_spam_filter_matches_newton_optimum(spark, root):
    got = to_pandas(S.spam_filter_training(spark, root)).set_index("message_id")
    lem = to_pandas(S.sms_lemmatize(spark, root)).set_index("message_id")
    cats = duck(root, "SELECT message_id, category FROM sms_messages").set_index("message_id")
    terms = {m: [t for t in lem.loc[m].text.split(" ") if len(t) >= 2] for m in lem.index}
    train = [m for m in got.index if not got.loc[m].is_test]
    assert len(got) - len(train) == math.ceil(0.3 * len(got))
    df = Counter(t for m in train for t in set(terms[m]))
    vocab = {t: i for i, t in enumerate(sorted(df))}
    n = len(train)
    idf = np.array([math.log((1 + n) / (1 + df[t])) + 1 for t in sorted(df)])

    def feats(ids):
        x = np.zeros((len(ids), len(vocab)))
        for r, m in enumerate(ids):
            for t, c in Counter(terms[m]).items():
                if t in vocab:
                    x[r, vocab[t]] = c * idf[vocab[t]]
            nrm = np.linalg.norm(x[r])
            if nrm > 0:
                x[r] /= nrm
        return np.column_stack([np.ones(len(ids)), x])

    x = feats(train)
    y = np.array([cats.loc[m].category == "spam" for m in train], dtype=float)
    w = np.zeros(x.shape[1])
    reg = np.ones(x.shape[1])
    reg[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + reg * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(reg)
        w -= np.linalg.solve(hess, grad)
    ids = list(got.index)
    p_all = 1 / (1 + np.exp(-feats(ids) @ w))
    assert np.abs(p_all - got.p_spam.values).max() < 1e-3
