"""Penalised logistic regression on a long table of terms.

Weights, gradient and search direction are columns of a table with one row per
term, so the vocabulary never passes through the driver, which holds a few sums
and the intercept. Each step joins terms to documents for the margins, and
documents to terms for the gradient."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.sources.steps import StepTable

NEWTON_STEPS = 4  # at most, along the directions of one step
SMALL_CHANGE = 0.01  # of a margin, after which another of Newton's steps would add next to nothing


def logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def margins(entries: DataFrame, terms: DataFrame, documents: DataFrame, key: str, **weights: Column) -> DataFrame:
    """``documents`` with, for each named weight of the terms, the sum of value
    times weight over a document's terms; 0 without any."""
    chosen = terms.select("term", *[w.alias(name) for name, w in weights.items()])
    sums = entries.join(chosen, "term").groupBy(key).agg(*[F.sum(F.col("value") * F.col(name)).alias(name) for name in weights])
    return documents.join(sums, key, "left").fillna(0.0, list(weights))


def fit_term_weights(entries: DataFrame, labels: DataFrame, key: str, c: float = 1.0, tolerance: float = 1e-3,
                     max_steps: int = 500) -> tuple[DataFrame, float]:
    """Minimises ``0.5 ||w||^2 + c * sum(log loss)`` with a free intercept.

    ``entries`` holds (key, term, value) and ``labels`` one row (key, label 0 or 1)
    per document, also for those without terms. Each step goes to the lowest point
    along three directions: the scaled gradient, the last step and the intercept. Stops
    when the gradient is shorter than ``tolerance``; the penalty keeps the weights within
    that distance of the optimum. Returns the table (term, w) and the intercept."""
    entries = entries.select(key, "term", F.col("value").cast("double").alias("value")).repartition(key).cache()
    labels = labels.select(key, F.col("label").cast("double").alias("label")).repartition(key).cache()
    table, value = StepTable(labels.sparkSession, "models/term_weights"), F.col("value")
    ones, count = labels.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    share = (ones + 0.5) / (count + 1)
    intercept = math.log(share / (1 - share))
    # h, the diagonal of the Hessian, evens out frequent and rare terms
    terms = table.replace(entries.join(labels, key).groupBy("term").agg(
        (1 + c * share * (1 - share) * F.sum(value * value)).alias("h"), (c * F.sum(value * (share - F.col("label")))).alias("g"),
    ).select("term", "h", F.lit(0.0).alias("w"), "g", F.lit(0.0).alias("last")))
    for _ in range(max_steps):
        scaled = F.col("g") / F.col("h")
        docs = margins(entries, terms, labels, key, m=F.col("w"), m0=scaled, m1=F.col("last")).cache()
        move, length = _best_move(docs, terms, scaled, intercept, c)
        if length <= tolerance:
            docs.unpersist()
            break
        w = F.col("w") + move[0] * scaled + move[1] * F.col("last")
        intercept += move[2]
        p = logistic(F.col("m") + move[0] * F.col("m0") + move[1] * F.col("m1") + intercept)
        moved = docs.select(key, (p - F.col("label")).alias("off"), (p * (1 - p)).alias("bend"))
        pull = entries.join(moved, key).groupBy("term").agg(
            (c * F.sum(value * F.col("off"))).alias("pull"), (1 + c * F.sum(value * value * F.col("bend"))).alias("h"))
        terms = table.replace(terms.drop("h").join(pull, "term").select(
            "term", "h", w.alias("w"), (w + F.col("pull")).alias("g"), (w - F.col("w")).alias("last")))
        docs.unpersist()
    entries.unpersist()
    labels.unpersist()
    return terms.select("term", "w"), intercept


def _best_move(docs: DataFrame, terms: DataFrame, scaled: Column, intercept: float, c: float) -> tuple[list[float], float]:
    """How far to go along each direction, and the length of the gradient.

    The margins of ``docs`` are known along all directions, so a few of Newton's
    steps cost one sum over the documents each, without a join. With s the largest
    change of a margin, the log loss bends at most exp(s) times as much along a step as
    at its start. The objective therefore falls all the way up to log(1 + s) / s of
    Newton's step, and no trial steps are needed."""
    along = [F.col("m0"), F.col("m1"), F.lit(1.0)]
    pairs = [(i, j) for i in range(3) for j in range(i + 1)]
    on, w, g = [scaled, F.col("last")], F.col("w"), F.col("g")
    penalty = terms.agg(F.sum(w * on[0]), F.sum(w * on[1]), *[F.sum(on[i] * on[j]) for i, j in pairs if i < 2], F.sum(g * g)).first()
    penalty = [x or 0.0 for x in penalty]
    ridge = np.zeros((3, 3))
    for (i, j), x in zip(pairs, penalty[2:5]):
        ridge[i, j] = ridge[j, i] = x

    move, length = np.zeros(3), None
    for _ in range(NEWTON_STEPS):
        p = logistic(F.col("m") + intercept + sum(float(x) * d for x, d in zip(move, along)))
        loss = docs.agg(*[F.sum((p - F.col("label")) * x) for x in along], *[F.sum(p * (1 - p) * along[i] * along[j]) for i, j in pairs],
                        *[F.max(F.abs(x)) for x in along]).first()
        loss = [x or 0.0 for x in loss]
        slope = c * np.array(loss[:3]) + [*penalty[:2], 0.0] + ridge @ move
        length = math.hypot(math.sqrt(penalty[5]), slope[2]) if length is None else length
        bend = ridge.copy()
        for (i, j), x in zip(pairs, loss[3:9]):
            bend[i, j] = bend[j, i] = c * x + ridge[i, j]
        unit = np.sqrt(np.where(np.diag(bend) > 0, np.diag(bend), 1.0))
        step = -np.linalg.lstsq(bend / np.outer(unit, unit), slope / unit, rcond=1e-12)[0] / unit
        change = float(np.abs(step) @ loss[9:])
        move += step * (math.log1p(change) / change if change > 0 else 1.0)
        if change < SMALL_CHANGE:
            break
    return [float(x) for x in move], length


def term_probability(entries: DataFrame, documents: DataFrame, key: str, weights: DataFrame, intercept: float) -> DataFrame:
    """``documents`` with ``probability``, that of label 1; terms without a weight are ignored."""
    scored = margins(entries, weights, documents, key, __margin=F.col("w"))
    return scored.withColumn("probability", logistic(F.col("__margin") + intercept)).drop("__margin")
