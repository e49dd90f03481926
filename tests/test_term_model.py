import numpy as np
import pytest

from sparkpulse.operators import term_model
from sparkpulse.operators.term_model import fit_term_weights, term_probability


def optimum(x, y, c):
    """Newton's method on the whole matrix; the last column is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty, w = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(c * (x.T * (p * (1 - p))) @ x + penalty, c * x.T @ (p - y) + penalty @ w)
    return w


@pytest.mark.parametrize("c", [1.0, 50.0])
def test_weights_equal_the_optimum(spark, c):
    """Made-up documents: one term in all of them, rare terms, long documents and one without terms."""
    rng = np.random.default_rng(5)
    x = np.where(rng.random((80, 12)) < 0.3, rng.normal(size=(80, 12)) * 3, 0.0)
    x[:, 0], x[7] = 1.5, 0.0
    y = (x[:, 1] - x[:, 2] + rng.normal(size=80) > 1).astype(int)
    entries = spark.createDataFrame([(i, f"t{j}", float(x[i, j])) for i in range(80) for j in range(12) if x[i, j]], "doc int, term string, value double")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)], "doc int, label int")
    weights, intercept = fit_term_weights(entries, labels, "doc", c)
    expected = optimum(x, y, c)
    found = {r.term: r.w for r in weights.collect()}
    assert [found[f"t{j}"] for j in range(12)] == pytest.approx(expected[:-1], abs=2e-3)
    assert intercept == pytest.approx(expected[-1], abs=5e-3)

    scored = {r.doc: r.probability for r in term_probability(entries, labels, "doc", weights, intercept).collect()}
    assert scored[7] == pytest.approx(1 / (1 + np.exp(-expected[-1])), abs=1e-3) and len(scored) == 80


def test_no_documents_and_a_single_label(spark):
    entries = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0)], "doc int, term string, value double")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc int, label int")
    weights, intercept = fit_term_weights(entries.limit(0), labels.limit(0), "doc")
    assert weights.count() == 0 and intercept == 0
    weights, intercept = fit_term_weights(entries, labels, "doc", tolerance=0.05)
    assert min(r.probability for r in term_probability(entries, labels, "doc", weights, intercept).collect()) > 0.95


def test_steps_stay_few_with_many_documents(spark, monkeypatch):
    """Made-up documents that a few terms tell apart, so that the log loss flattens on the way to the optimum."""
    rng, steps = np.random.default_rng(3), []
    x = np.where(rng.random((600, 20)) < np.linspace(0.9, 0.02, 20), 0.5, 0.0)
    y = (x[:, 6:12].sum(1) > 1).astype(int)
    entries = spark.createDataFrame([(int(i), f"t{j}", float(x[i, j])) for i, j in np.argwhere(x)], "doc int, term string, value double")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)], "doc int, label int")
    replace = term_model.StepTable.replace
    monkeypatch.setattr(term_model.StepTable, "replace", lambda self, rows: steps.append(1) or replace(self, rows))
    weights, intercept = term_model.fit_term_weights(entries, labels, "doc", 30.0)
    found, expected = {r.term: r.w for r in weights.collect()}, optimum(x, y, 30.0)
    assert [found[f"t{j}"] for j in range(20)] == pytest.approx(expected[:-1], abs=2e-3)
    assert len(steps) <= 40
