"""Bootstrap and resampling with the replicate as a column.

Randomness is hashed from ``(seed, id, replicate)``, so results do not depend
on partitioning or task retries. No bootstrap copies rows: means are treated
through their characteristic function, and tables with few distinct rows through the counts
of those rows. Draws of a fixed size use hashed indices into a numbered table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.operators.ranking import row_index
from sparkpulse.session import checkpoint_root

_TWO53 = float(2 ** 53)


def uniform_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO53)


# The distribution of a resampled difference is put together from this many waves over REACH
# standard errors to both sides, which tells apart what lies a hundredth of a standard error apart.
WAVES, REACH, BLUR = 1024, 8.0, 0.01
_FREQUENCY = np.arange(1, WAVES + 1) * np.pi / REACH


def _wave_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per segment and arm the sums of ``exp(i w x) - 1`` over this task's values, one row per frequency."""
    sums: dict[tuple, np.ndarray] = {}
    for pdf in batches:
        for key, own in pdf.groupby(["segment", "arm"], dropna=False):
            for begin in range(0, len(own), 1000):
                part = own.iloc[begin:begin + 1000]
                angle = np.outer(part.x.to_numpy(), _FREQUENCY)
                waves = -2 * np.sin(angle / 2) ** 2 + 1j * np.sin(angle)
                sums[key] = sums.get(key, 0) + part.n.to_numpy(float) @ waves
    for (segment, arm), total in sums.items():
        yield pd.DataFrame({"segment": segment, "arm": arm, "wave": np.arange(WAVES), "re": total.real, "im": total.imag})


def _percentiles(batches: Iterator[pd.DataFrame], probs: Sequence[float]) -> Iterator[pd.DataFrame]:
    """Percentiles, in standard errors from the mean, of a distribution given by its waves."""
    points = 8 * WAVES
    grid = np.arange(points) * 2 * REACH / points - REACH
    start = np.cos(_FREQUENCY * REACH)
    for pdf in batches:
        found = []
        for waves in pdf.waves:
            re, im = (np.array([w[c] for w in sorted(waves, key=lambda w: w["wave"])]) for c in ("re", "im"))
            integral = np.exp(re + 1j * im - (BLUR * _FREQUENCY) ** 2 / 2) / (-1j * _FREQUENCY)
            turned = np.fft.fft(np.concatenate(([0], integral * start)), points)
            below = (grid + REACH) / (2 * REACH) + (turned.real - (integral * start).real.sum()) / REACH
            found.append(np.interp(probs, np.maximum.accumulate(below), grid).tolist())
        yield pd.DataFrame({"segment": pdf.segment, "bounds": found})


def mean_difference_bounds(values: DataFrame, value: str, group: str, a, b, by: str, level: float = 0.95) -> DataFrame:
    """Bootstrap percentile interval of mean(``a``) - mean(``b``) per ``by``, without drawing.

    Resampling an arm of ``n`` values at its own size adds up ``n`` independent
    draws. The characteristic function of their mean is therefore that of one
    draw to the power of ``n``, and those of both arms multiply. It is summed
    over the values at fixed frequencies and turned back into the distribution
    that ever more replicates would approach, for arms of any size. Bounds are
    good to about 0.02 standard errors; where the distribution has steps, a
    bound lies on one. Equal values are counted first, and an arm without values
    gives no row.
    """
    arms = values.where(F.col(value).isNotNull() & F.col(group).isin(a, b)).groupBy(
        F.col(by).alias("segment"), (F.col(group) == F.lit(a)).alias("arm"), F.col(value).cast("double").alias("x"),
    ).agg(F.count("*").alias("n"))
    checkpoint_root(values.sparkSession)
    arms = arms.checkpoint()  # read five times
    moments = arms.groupBy("segment", "arm").agg(
        F.sum("n").alias("size"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"),
        F.min("x").alias("least"), F.max("x").alias("most"))
    centred = arms.join(moments, ["segment", "arm"]).withColumn("x", F.col("x") - F.col("mean"))
    spread = centred.groupBy("segment", "arm", "size", "mean", "least", "most").agg(
        (F.sum(F.col("n") * F.col("x") * F.col("x")) / F.col("size") / F.col("size")).alias("variance"))
    sign = F.when(F.col("arm"), 1).otherwise(-1)
    shape = spread.groupBy("segment").agg(
        F.sum(sign * F.col("mean")).alias("d"), F.count("*").alias("arms"),
        F.when(F.max(F.col("least") < F.col("most")), F.sqrt(F.sum("variance"))).otherwise(0.0).alias("se"),
    ).where("arms = 2")

    scaled = centred.join(shape.where("se > 0"), "segment").select(
        "segment", "arm", (sign * F.col("x") / F.col("size") / F.col("se")).alias("x"), "n")
    kind = values.schema[by].dataType.simpleString()
    sums = scaled.mapInPandas(_wave_sums, f"segment {kind}, arm boolean, wave int, re double, im double").groupBy("segment", "arm", "wave").agg(
        F.sum("re").alias("re"), F.sum("im").alias("im"))
    # log((1 + s / n) ** n) of both arms, added up
    re, im, n = F.col("re") / F.col("size"), F.col("im") / F.col("size"), F.col("size")
    logs = sums.join(moments.select("segment", "arm", "size"), ["segment", "arm"]).groupBy("segment", "wave").agg(
        F.sum(n * F.greatest(F.log1p(2 * re + re * re + im * im) / 2, F.lit(-700.0))).alias("re"), F.sum(n * F.atan2(im, 1 + re)).alias("im"))
    waves = logs.groupBy("segment").agg(F.collect_list(F.struct("wave", "re", "im")).alias("waves"))
    probs = ((1 - level) / 2, (1 + level) / 2)
    bounds = waves.mapInPandas(partial(_percentiles, probs=probs), f"segment {kind}, bounds array<double>")
    at = [F.col("d") + F.col("se") * F.coalesce(F.col("bounds")[i], F.lit(0.0)) for i in range(2)]
    return shape.join(bounds, "segment", "left").select(F.col("segment").alias(by), at[0].alias("ci_low"), at[1].alias("ci_high"))


def resampled_cells(cells: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Counts of each cell after resampling the whole table with replacement.

    ``cells`` has an integer ``cell`` and its row count ``n``; there must be
    few cells, whatever the number of rows. Resampling rows is then one
    multinomial draw over the cells per replicate. Returns ``replicate``,
    ``cell`` and ``n``.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat(list(batches)).sort_values("cell")
        total = int(known.n.sum())
        if total:
            drawn = np.random.default_rng(seed).multinomial(total, known.n / total, size=replicates)
            yield pd.DataFrame({"replicate": np.repeat(np.arange(replicates), len(known)), "cell": np.tile(known.cell, replicates), "n": drawn.ravel()})

    return cells.select("cell", "n").coalesce(1).mapInPandas(draw, "replicate long, cell int, n long")


def hashed_draws(spark, sizes: dict, group: str, size: int, replicates: int, seed: int) -> DataFrame:
    """``size`` draws with replacement per replicate from each group: rows
    (replicate, group, idx) with idx uniform in [0, n) for the group's size
    ``n`` in ``sizes`` (a small mapping of group to row count)."""
    items = sorted(sizes.items(), key=lambda kv: str(kv[0]))
    per_group = replicates * size
    ids = spark.range(per_group * len(items))
    gi = (F.col("id") / F.lit(per_group)).cast("long")
    local = F.col("id") - gi * F.lit(per_group)
    names = F.array(*[F.lit(k) for k, _ in items])
    counts = F.array(*[F.lit(int(v)) for _, v in items])
    draws = ids.select(
        names[gi.cast("int")].alias(group),
        counts[gi.cast("int")].alias("__n"),
        ((local / F.lit(size)).cast("long") + F.lit(1)).alias("replicate"),
        (local % F.lit(size)).alias("draw"),
    )
    u = uniform_hash(F.lit(seed), F.col(group), F.col("replicate"), F.col("draw"))
    return draws.select("replicate", group, F.floor(u * F.col("__n")).cast("long").alias("idx"))


def numbered(df: DataFrame, group: str, id_col: str, seed: int = 0) -> DataFrame:
    """Numbers the rows of each group 0..n-1 in a hashed order of ``id_col``."""
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(id_col)))
    return row_index(keyed, "__h", by=[group], out="idx", tie_break=[id_col]).drop("__h")


def poisson_sums(df: DataFrame, by: Sequence[str], sums: Sequence[str], replicates: int, seed: int) -> DataFrame:
    """Sums of integer columns per group under independent Poisson(1) weights.

    Equal rows are counted first: the weights of ``n`` equal rows add up to one
    Poisson(n) draw, so the work grows with the distinct rows. Each task sends
    on one row per group and replicate. The draws depend on the values alone.
    Returns ``replicate``, ``by`` and ``sums`` (as doubles).
    """
    by, sums = list(by), list(sums)
    cells = df.groupBy(*by, *sums).agg(F.count("*").alias("__n")).withColumn("__seed", F.shiftrightunsigned(F.xxhash64(*by, *sums), 1))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            values = pdf[sums].to_numpy(float)
            for key, own, n, start in zip(pdf[by].itertuples(index=False, name=None), values, pdf["__n"], pdf["__seed"]):
                weights = np.random.default_rng([seed, int(start)]).poisson(n, replicates)
                totals[key] = totals.get(key, 0) + weights[:, None] * own
        for key, total in totals.items():
            yield pd.DataFrame({"replicate": np.arange(replicates), **dict(zip(by, key)), **dict(zip(sums, total.T))})

    keys = ", ".join(f"{name} {kind}" for name, kind in df.select(*by).dtypes)
    schema = f"replicate long, {keys}, " + ", ".join(f"{c} double" for c in sums)
    return cells.mapInPandas(draw, schema).groupBy("replicate", *by).agg(*[F.sum(c).alias(c) for c in sums])
