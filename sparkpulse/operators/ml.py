"""Models over DataFrames. Spark aggregates the sufficient statistics
(moments, class means, scatter matrices); only model-sized results (a few
coefficients, d x d matrices) reach the driver, where a small NumPy solve
finishes the fit. Scoring is plain column arithmetic. MLlib is used for
logistic regression; k-means runs all its starts in shared passes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.operators.ranking import row_index


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Adds ``c + suffix`` = (c - mean) / population sd for each column;
    NULL when the sd is 0. The moments are scalar subqueries over ``df``."""
    out = df
    for c in cols:
        m = df.select(F.avg(c)).scalar()
        s = df.select(F.stddev_pop(c)).scalar()
        out = out.withColumn(c + suffix, F.when(s > 0, (F.col(c) - m) / s))
    return out


def train_test_split(df: DataFrame, id_col: str, test_size: float, seed: int, stratify: str | None = None,
                     out: str = "is_test") -> DataFrame:
    """Marks exactly ``ceil(test_size * n)`` rows per stratum as test. Rows
    are ordered by a hash of (seed, id), so the split is the same on every
    run and any partitioning."""
    keys = [stratify] if stratify else []
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(id_col)))
    indexed = row_index(keyed, "__h", by=keys, out="__idx", tie_break=[id_col])
    if keys:
        joined = indexed.join(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), keys)
    else:
        joined = indexed.withColumn("__n", df.select(F.count(F.lit(1))).scalar())
    return joined.withColumn(out, F.col("__idx") < F.ceil(F.lit(float(test_size)) * F.col("__n"))).drop(
        "__h", "__idx", "__n")


def ols_fit(df: DataFrame, features: Sequence[str], label: str) -> tuple[float, np.ndarray]:
    """Least squares with intercept from centred second moments (Spark's
    co-moment aggregates are numerically stable); returns (b0, b)."""
    cols = list(features)
    aggs = [F.avg(c).alias(f"m_{c}") for c in cols] + [F.avg(label).alias("m_y")]
    for i, a in enumerate(cols):
        aggs.append(F.covar_pop(a, label).alias(f"cy_{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c_{i}_{j}"))
    r = df.agg(*aggs).collect()[0]
    d = len(cols)
    s = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            s[i, j] = s[j, i] = r[f"c_{i}_{j}"]
    cy = np.array([r[f"cy_{i}"] for i in range(d)])
    b = np.linalg.solve(s, cy)
    means = np.array([r[f"m_{c}"] for c in cols])
    return float(r["m_y"] - b @ means), b


def linear_predict(b0: float, b: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(float(b0))
    for coef, c in zip(b, features):
        expr = expr + F.lit(float(coef)) * F.col(c).cast("double")
    return expr


def r_squared(df: DataFrame, actual: str, predicted: str) -> Column:
    """Aggregate ``1 - SSE/SST`` (NULL when SST is 0)."""
    sse = F.sum(F.pow(F.col(predicted) - F.col(actual), 2))
    sst = F.var_pop(actual) * F.count(actual)
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def polynomial_fit(df: DataFrame, x: str, y: str, degree: int) -> tuple[np.ndarray, float, float]:
    """Least-squares polynomial of ``y`` on ``x``. Powers of the centred and
    scaled x are aggregated in one pass and the small normal system solved;
    returns the coefficients in the centred basis and the centre and scale."""
    st = df.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).collect()[0]
    m, s = float(st["m"]), float(st["s"]) or 1.0
    t = (F.col(x).cast("double") - F.lit(m)) / F.lit(s)
    sums = df.agg(*[F.sum(F.pow(t, k)).alias(f"t{k}") for k in range(2 * degree + 1)],
                  *[F.sum(F.col(y) * F.pow(t, k)).alias(f"y{k}") for k in range(degree + 1)]).collect()[0]
    a = np.array([[sums[f"t{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    rhs = np.array([sums[f"y{k}"] for k in range(degree + 1)], dtype=float)
    return np.linalg.lstsq(a, rhs, rcond=None)[0], m, s


def centred_poly(coefs: np.ndarray, m: float, s: float, x: Column) -> Column:
    t = (x.cast("double") - F.lit(m)) / F.lit(s)
    expr = F.lit(0.0)
    for k in range(len(coefs) - 1, -1, -1):
        expr = expr * t + F.lit(float(coefs[k]))
    return expr


def raw_coefficients(coefs: np.ndarray, m: float, s: float) -> list[float]:
    """Coefficients c0..cd of the same polynomial in powers of raw x."""
    d = len(coefs) - 1
    out = np.zeros(d + 1)
    for k, a in enumerate(coefs):
        # a * ((x - m) / s)^k expanded binomially
        for j in range(k + 1):
            out[j] += a * math.comb(k, j) * (-m) ** (k - j) / s ** k
    return [float(v) for v in out]


def lda_fit(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Linear discriminant: class means, pooled covariance over n - K, and
    priors from class shares. Returns per class the linear score
    ``x' S^-1 m_k - m_k' S^-1 m_k / 2 + ln(prior_k)`` as weights and bias."""
    cols = list(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.coalesce(F.covar_samp(a, cols[j]), F.lit(0.0)).alias(f"c_{i}_{j}"))
    rows = df.groupBy(label).agg(*aggs).collect()
    d, total, k = len(cols), sum(r["n"] for r in rows), len(rows)
    scatter = np.zeros((d, d))
    for r in rows:
        for i in range(d):
            for j in range(i, d):
                scatter[i, j] += (r["n"] - 1) * r[f"c_{i}_{j}"]
                scatter[j, i] = scatter[i, j]
    pooled = scatter / (total - k)
    inv = np.linalg.inv(pooled)
    model = {"features": cols, "classes": {}}
    for r in rows:
        mk = np.array([r[f"m_{c}"] for c in cols])
        w = inv @ mk
        model["classes"][r[label]] = (w, float(-0.5 * mk @ inv @ mk + math.log(r["n"] / total)))
    return model


def lda_scores(model: dict, prefix: str = "__score_") -> list[tuple[object, Column]]:
    out = []
    for cls, (w, bias) in model["classes"].items():
        expr = F.lit(bias)
        for coef, c in zip(w, model["features"]):
            expr = expr + F.lit(float(coef)) * F.col(c).cast("double")
        out.append((cls, expr))
    return out


def lda_probability(model: dict, target, scores: list[tuple[object, Column]]) -> Column:
    """Softmax probability of class ``target`` from the class scores."""
    top = F.greatest(*[s for _, s in scores]) if len(scores) > 1 else scores[0][1]
    denom = None
    num = None
    for cls, s in scores:
        e = F.exp(s - top)
        denom = e if denom is None else denom + e
        if cls == target:
            num = e
    return num / denom


def lda_predict(scores: list[tuple[object, Column]], preferred) -> Column:
    """Class with the largest score; ties go to ``preferred``, then to the
    first class in sorted order."""
    ordered = sorted(scores, key=lambda cs: (cs[0] != preferred, str(cs[0])))
    best_cls, best = ordered[0]
    expr, best_val = F.lit(best_cls), best
    for cls, s in ordered[1:]:
        expr = F.when(s > best_val, F.lit(cls)).otherwise(expr)
        best_val = F.greatest(best_val, s)
    return expr


def logistic_fit(df: DataFrame, features: Sequence[str] | str, label: str, c: float = 1.0, assembled: bool = False):
    """Binary logistic regression minimising ``0.5 ||w||^2 + C * sum(log
    loss)`` with an unpenalised intercept on unscaled features: MLlib with
    ``regParam = 1 / (C n)`` and no standardisation of the penalty."""
    data = df if assembled else VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    n = data.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12, fitIntercept=True)
    return lr.fit(data), data


def probability_of_one(pred: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


_MASK64 = (1 << 64) - 1


def _salt(*parts: int) -> np.uint64:
    z = 0x9E3779B97F4A7C15
    for p in parts:
        z = ((z ^ (p & _MASK64)) * 0xBF58476D1CE4E5B9) & _MASK64
        z ^= z >> 31
    return np.uint64(z)


def _uniform(h: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Uniform (0, 1) numbers from 64-bit row hashes and a salt (splitmix64
    finaliser), so every draw depends only on the row and the salt."""
    with np.errstate(over="ignore"):
        z = h ^ salt
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def kmeans_fits(df: DataFrame, features: Sequence[str], key: Sequence[str], ks: Sequence[int], n_init: int = 10,
                max_iter: int = 100, seed: int = 0, tol: float = 1e-4) -> dict[int, tuple[np.ndarray, float]]:
    """Best of ``n_init`` k-means runs (k-means++ seeding, then Lloyd steps)
    for every k in ``ks``, on the unscaled features. Returns
    ``{k: (centres, within-cluster sum of squares)}``.

    All (k, start) runs advance together: each seeding step and each Lloyd
    step is a single Spark job in which every task reduces its rows to
    partial sums per (run, cluster), so a pass over the data serves every
    run, and only those partial sums (runs x k rows, fixed by the
    parameters) are shuffled and collected. Seeding draws come from a hash
    of the ``key`` columns, so results do not depend on partitioning or
    retries. A run stops when its centres move less than ``tol`` times the
    mean feature variance (squared), or after ``max_iter`` steps; an empty
    cluster keeps its centre. Ties between starts keep the earlier start.
    """
    d = len(features)
    xs = [f"__x{j}" for j in range(d)]
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    data = (df.where(complete)
              .select(F.xxhash64(*[F.col(c) for c in key]).alias("__h"),
                      *[F.col(c).cast("double").alias(x) for c, x in zip(features, xs)])
              .cache())
    var = data.agg(*[F.var_pop(x).alias(x) for x in xs]).collect()[0]
    threshold = tol * float(np.mean([var[x] or 0.0 for x in xs]))

    runs = [(int(k), i) for k in ks for i in range(n_init)]
    kof = {r: k for r, (k, _) in enumerate(runs)}
    centres = {r: np.zeros((0, d)) for r in kof}

    def pick_schema() -> str:
        return "run int, score double, " + ", ".join(f"{x} double" for x in xs)

    # k-means++ seeding: each step draws one new centre per run with
    # probability proportional to the squared distance to its nearest centre
    # (exponential keys log(u) / w, the largest key wins).
    for step in range(max(kof.values(), default=0)):
        active = [r for r in kof if kof[r] > step]
        chosen = {r: centres[r] for r in active}

        def pick(batches, chosen=chosen, step=step):
            best: dict[int, tuple] = {}
            for pdf in batches:
                if pdf.empty:
                    continue
                h = pdf["__h"].to_numpy().astype(np.int64).view(np.uint64)
                x = pdf[xs].to_numpy(dtype=np.float64)
                for r, c in chosen.items():
                    logu = np.log(_uniform(h, _salt(seed, r, step)))
                    if step == 0:
                        score = logu
                    else:
                        w = _squared_distances(x, c).min(axis=1)
                        with np.errstate(divide="ignore"):
                            score = np.where(w > 0, logu / np.where(w > 0, w, 1.0), -np.inf)
                    i = int(np.argmax(score))
                    if r not in best or score[i] > best[r][0]:
                        best[r] = (float(score[i]), x[i])
            yield pd.DataFrame([[r, sc, *map(float, v)] for r, (sc, v) in best.items()],
                               columns=["run", "score", *xs])

        picked = (data.mapInPandas(pick, pick_schema())
                  .groupBy("run").agg(F.max_by(F.struct(*xs), "score").alias("c"))
                  .collect())
        for row in picked:
            centres[row["run"]] = np.vstack([centres[row["run"]], [row["c"][x] for x in xs]])

    def partial_sums(current: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def reduce(batches):
            acc = {r: (np.zeros((len(c), d)), np.zeros(len(c)), np.zeros(len(c))) for r, c in current.items()}
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[xs].to_numpy(dtype=np.float64)
                for r, c in current.items():
                    d2 = _squared_distances(x, c)
                    lab = d2.argmin(axis=1)
                    k = len(c)
                    sums, counts, sse = acc[r]
                    counts += np.bincount(lab, minlength=k)
                    sse += np.bincount(lab, weights=d2[np.arange(len(lab)), lab], minlength=k)
                    for j in range(d):
                        sums[:, j] += np.bincount(lab, weights=x[:, j], minlength=k)
            rows = [[r, ci, float(counts[ci]), float(sse[ci]), *map(float, sums[ci])]
                    for r, (sums, counts, sse) in acc.items() for ci in range(len(counts)) if counts[ci] > 0]
            yield pd.DataFrame(rows, columns=["run", "cluster", "n", "sse", *xs])

        schema = "run int, cluster int, n double, sse double, " + ", ".join(f"{x} double" for x in xs)
        got = (data.mapInPandas(reduce, schema)
               .groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in ["n", "sse", *xs]])
               .collect())
        out = {r: (np.zeros((len(c), d)), np.zeros(len(c)), np.zeros(len(c))) for r, c in current.items()}
        for row in got:
            sums, counts, sse = out[row["run"]]
            counts[row["cluster"]] = row["n"]
            sse[row["cluster"]] = row["sse"]
            sums[row["cluster"]] = [row[x] for x in xs]
        return out

    active = dict(centres)
    for _ in range(max_iter):
        if not active:
            break
        stats = partial_sums(active)
        moving = {}
        for r, (sums, counts, _) in stats.items():
            old = active[r]
            new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], old)
            centres[r] = new
            if float(((new - old) ** 2).sum()) > threshold:
                moving[r] = new
        active = moving

    cost = {r: float(sse.sum()) for r, (_, _, sse) in partial_sums(centres).items()}
    data.unpersist()
    best: dict[int, tuple[np.ndarray, float]] = {}
    for r, k in kof.items():
        if k not in best or cost[r] < best[k][1]:
            best[k] = (centres[r], cost[r])
    return best


def total_sum_of_squares(df: DataFrame, features: Sequence[str]) -> float:
    """Within-cluster sum of squares of the single cluster k = 1."""
    r = df.agg(*[(F.var_pop(c) * F.count(c)).alias(c) for c in features]).collect()[0]
    return float(sum(r[c] or 0.0 for c in features))


def nearest_center(centers: Sequence[Sequence[float]], features: Sequence[str]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest of the given centres."""
    dists = []
    for ci, center in enumerate(centers):
        d2 = F.lit(0.0)
        for v, c in zip(center, features):
            d2 = d2 + F.pow(F.col(c).cast("double") - F.lit(float(v)), 2)
        dists.append((ci, d2))
    best_i, best_d = F.lit(dists[0][0]), dists[0][1]
    for ci, d2 in dists[1:]:
        best_i = F.when(d2 < best_d, F.lit(ci)).otherwise(best_i)
        best_d = F.least(best_d, d2)
    return best_i, best_d


def lloyd_polish(df: DataFrame, features: Sequence[str], centers: list) -> list:
    """Lloyd steps in Spark from the given centres until the centres stop
    moving, so each final centre is the mean of the rows nearest to it. Every step
    lowers the squared distances, so the steps end; centres that come back
    after moving on would mean that rounding keeps them from settling."""
    seen = set()
    while True:
        idx, _ = nearest_center(centers, features)
        means = df.groupBy(idx.alias("c")).agg(*[F.avg(c).alias(c) for c in features]).collect()
        new = [list(c) for c in centers]
        for r in means:
            new[r["c"]] = [float(r[c]) for c in features]
        if np.allclose(np.array(new), np.array(centers), rtol=1e-12, atol=0):
            return new
        if str(new) in seen:
            raise ArithmeticError("k-means centres do not settle")
        seen.add(str(new))
        centers = new


def _cell_tree(cells: pd.DataFrame, depth: int) -> dict[str, np.ndarray]:
    """The finest cells and everything above them: four cells make one of the next
    level, up to one root per cluster. Roots come first."""
    levels, fine = [], cells.sort_values(["c", "cx", "cy"], ignore_index=True)
    for level in range(depth + 1):
        levels.append(fine)
        merged = fine.assign(cx=fine.cx // 2, cy=fine.cy // 2, sx=fine.w * fine.px, sy=fine.w * fine.py)
        for a, b in ("xx", "yy", "xy"):
            merged[f"m{a}{b}"] = fine.w * (fine[f"s{a}{b}"] + fine[f"p{a}"] * fine[f"p{b}"])
        sums = merged.groupby(["c", "cx", "cy"], as_index=False)[["w", "sx", "sy", "mxx", "myy", "mxy"]].sum()
        sums["px"], sums["py"] = sums.sx / sums.w, sums.sy / sums.w
        for a, b in ("xx", "yy", "xy"):
            sums[f"s{a}{b}"] = sums[f"m{a}{b}"] / sums.w - sums[f"p{a}"] * sums[f"p{b}"]
        fine = sums
    tree = pd.concat(levels[::-1], ignore_index=True)
    starts = np.cumsum([0, *map(len, levels[::-1])])
    children = np.full((len(tree), 4), -1)
    for level in range(depth):
        above, below = tree.iloc[starts[level]:starts[level + 1]], tree.iloc[starts[level + 1]:starts[level + 2]]
        parent = pd.MultiIndex.from_frame(above[["c", "cx", "cy"]]).get_indexer(
            pd.MultiIndex.from_arrays([below.c, below.cx // 2, below.cy // 2]))
        children[starts[level] + parent, (below.cx % 2 * 2 + below.cy % 2).astype(int)] = below.index
    kept = {name: tree[name].to_numpy(float) for name in ("c", "w", "px", "py", "sxx", "syy", "sxy")}
    return kept | {"children": children, "roots": np.arange(starts[1])}


def _distance_sums(x: np.ndarray, y: np.ndarray, tree: dict[str, np.ndarray], tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Per point and cluster, the sum of distances to its members and a bound on the error."""
    clusters = len(tree["roots"])
    sums, errors = np.zeros(len(x) * clusters), np.zeros(len(x) * clusters)
    order = tree["c"][tree["roots"]]
    row, cell = np.repeat(np.arange(len(x)), clusters), np.tile(tree["roots"], len(x))
    while len(row):
        dx, dy = x[row] - tree["px"][cell], y[row] - tree["py"][cell]
        r2 = dx * dx + dy * dy
        r, trace = np.sqrt(r2), np.maximum(tree["sxx"][cell] + tree["syy"][cell], 0)
        most = np.sqrt(r2 + trace)
        children = tree["children"][cell]
        done = (most - r <= tolerance * most) | (children < 0).all(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            along = (dx * dx * tree["sxx"][cell] + 2 * dx * dy * tree["sxy"][cell] + dy * dy * tree["syy"][cell]) / r2
            mean = np.where(r2 > 0, np.clip(r + (trace - along) / (2 * r), r, most), most)
        at = row[done] * clusters + np.searchsorted(order, tree["c"][cell[done]])
        weight = tree["w"][cell[done]]
        sums += np.bincount(at, weight * mean[done], len(sums))
        errors += np.bincount(at, weight * np.maximum(most - mean, mean - r)[done], len(sums))
        row, cell = np.repeat(row[~done], 4), children[~done].ravel()
        row, cell = row[cell >= 0], cell[cell >= 0]
    return sums.reshape(-1, clusters), errors.reshape(-1, clusters)


def silhouette_by_cells(df: DataFrame, features: Sequence[str], cluster: str, depth: int = 6, tolerance: float = 0.05) -> DataFrame:
    """Silhouette ``(b - a) / max(a, b)`` of every row on Euclidean distance in two dimensions.

    The exact score is quadratic. Here each cluster is a tree of cells: its
    bounding box, halved ``depth`` times both ways, with the count, centroid
    and covariance of each cell. The tree has at most clusters x 4^depth leaves
    whatever the number of rows, so every task gets all of it and scores its
    rows in place. Coming from the root, a row opens a cell only if the mean
    distance to its points is not known to ``tolerance``: it lies between the
    distance ``r`` to the centroid and ``sqrt(r^2 + trace S)`` (Jensen). Within
    these bounds the second-order expansion around the centroid is taken.

    Returns ``cluster``, ``silhouette`` and ``error``, a bound on how far it can
    be from the exact score. ``a`` leaves the row itself out; a cluster of one
    row scores 0, and with a single cluster there is no score.
    """
    x, y = (F.col(c).cast("double") for c in features)
    rows = df.select(F.col(cluster).cast("int").alias("c"), x.alias("x"), y.alias("y")).where("c IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    bounds = rows.groupBy("c").agg(*[f(v).alias(f"{n}_{v}") for v in "xy" for n, f in (("least", F.min), ("most", F.max))])
    side = 1 << depth

    def cell(v: str) -> Column:
        width = F.col(f"most_{v}") - F.col(f"least_{v}")
        place = F.floor(F.try_divide(F.col(v) - F.col(f"least_{v}"), width) * side)
        return F.coalesce(F.least(place, F.lit(side - 1)), F.lit(0)).alias(f"c{v}")

    cells = rows.join(bounds, "c").groupBy("c", cell("x"), cell("y")).agg(
        F.count("*").alias("w"), F.avg("x").alias("px"), F.avg("y").alias("py"),
        F.var_pop("x").alias("sxx"), F.var_pop("y").alias("syy"), F.covar_pop("x", "y").alias("sxy")).toPandas()
    tree = _cell_tree(cells, depth)
    sizes = tree["w"][tree["roots"]]
    order = tree["c"][tree["roots"]]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                own = batch.iloc[begin:begin + 2000]
                sums, errors = _distance_sums(own.x.to_numpy(), own.y.to_numpy(), tree, tolerance)
                at, each = np.searchsorted(order, own.c), np.arange(len(own))
                divisor = np.tile(sizes, (len(own), 1))
                divisor[each, at] = np.maximum(divisor[each, at] - 1, 1)
                means, errors = sums / divisor, errors / divisor
                a, a_error = means[each, at], errors[each, at]
                means[each, at] = np.inf
                nearest = means.min(axis=1)
                b_error = np.maximum((means + errors).min(axis=1) - nearest, nearest - (means - errors).min(axis=1))
                largest = np.maximum(a, nearest)
                with np.errstate(divide="ignore", invalid="ignore"):  # empty cases are replaced below
                    found = np.where(sizes[at] == 1, 0.0, np.where(largest > 0, (nearest - a) / largest, 0.0))
                    error = np.where((sizes[at] == 1) | (largest == 0), 0.0, np.minimum(2 * (a_error + b_error) / largest, 2.0))
                found[~np.isfinite(nearest)] = np.nan
                yield pd.DataFrame({"cluster": own.c, "silhouette": found, "error": error})

    return rows.mapInPandas(score, "cluster int, silhouette double, error double")
