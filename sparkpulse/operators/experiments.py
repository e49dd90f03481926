"""Hypothesis tests over long tables.

Each test takes a table with one row per observation, reduces it in Spark
to sufficient statistics per ``by`` segment (counts, means, variances, rank
sums), and computes the tail probability on those few rows. Rank tests use
``value_ranks``, which ranks distinct values without a single-partition
window. Degenerate input (an empty arm, fewer than two values, zero
variance) gives NULL rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkpulse.functions import distributions as D
from sparkpulse.operators.ranking import value_ranks
from sparkpulse.session import checkpoint_root


def _global_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Gives an ungrouped test a constant segment column, so that every test
    is a grouped aggregate with exactly one output row per segment."""
    if by:
        return df, list(by)
    return df.withColumn("__segment", F.lit(1)), ["__segment"]


def _finish(out: DataFrame, by: Sequence[str]) -> DataFrame:
    return out.drop("__segment") if not by else out


def welch_from_moments(n_a, n_b, m_a, m_b, v_a, v_b) -> tuple[Column, Column]:
    """Welch t and Welch-Satterthwaite df from per-arm moments; NULL with
    fewer than two values in an arm or both variances 0."""
    sa, sb = v_a / n_a, v_b / n_b
    se2 = sa + sb
    valid = (n_a >= 2) & (n_b >= 2) & (se2 > 0)
    t = F.when(valid, (m_a - m_b) / F.sqrt(se2))
    dof = F.when(valid, se2 * se2 / (sa * sa / (n_a - 1) + sb * sb / (n_b - 1)))
    return t, dof


def welch_ttest(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Welch test of the mean of ``value`` between groups ``a`` and
    ``b``: n, mean per arm, t, df and p per segment, in one pass."""
    # without ``by`` this is a global aggregate, which has a row for empty input too
    df, keys = df.where(F.col(value).isNotNull()), list(by)
    x = F.col(value).cast("double")
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    mom = df.groupBy(*keys).agg(
        F.count(F.when(in_a, x)).alias("n_a"), F.count(F.when(in_b, x)).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"), F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("var_a"), F.var_samp(F.when(in_b, x)).alias("var_b"),
    )
    t, dof = welch_from_moments(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"),
                                   F.col("var_a"), F.col("var_b"))
    out = mom.select(*keys, "n_a", "n_b", "mean_a", "mean_b", t.alias("t_stat"), dof.alias("df"))
    return out.withColumn("p_value", D.t_two_sided_p(F.col("t_stat"), F.col("df")))


def one_sample_ttest(df: DataFrame, value: str, mu, alternative: str = "two-sided", by: Sequence[str] = ()) -> DataFrame:
    """t = (mean - mu) / (s / sqrt(n)), df = n - 1, per segment. ``mu`` is a
    number or the name of a column holding it. ``alternative`` is
    ``two-sided``, ``greater`` or ``less``."""
    df, keys = _global_key(df.where(F.col(value).isNotNull()), by)
    x = F.col(value).cast("double")
    mu_col = F.col(mu) if isinstance(mu, str) else F.lit(float(mu))
    mom = df.groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
        F.first(mu_col).alias("__mu"),
    )
    valid = (F.col("n") >= 2) & (F.col("sd") > 0)
    t = F.when(valid, (F.col("mean") - F.col("__mu")) / (F.col("sd") / F.sqrt("n")))
    out = mom.select(*keys, "n", "mean", t.alias("t_stat"), (F.col("n") - 1).alias("df"))
    if alternative == "greater":
        p = D.t_greater_p(F.col("t_stat"), F.col("df"))
    elif alternative == "less":
        p = D.t_greater_p(-F.col("t_stat"), F.col("df"))
    else:
        p = D.t_two_sided_p(F.col("t_stat"), F.col("df"))
    return _finish(out.withColumn("p_value", p), by)


def paired_ttest(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """One-sample test of ``x - y`` against 0 over complete pairs."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        "__d", F.col(x).cast("double") - F.col(y).cast("double"))
    out = one_sample_ttest(pairs, "__d", 0.0, "two-sided", by)
    return out.withColumnRenamed("mean", "mean_diff")


def mann_whitney(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney U of arm ``a``: ``R_a - n_a(n_a+1)/2`` with average ranks;
    two-sided normal approximation with tie-corrected variance and a
    continuity correction of 0.5."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isin(a, b))
    rows, keys = _global_key(rows, by)
    ranks = value_ranks(rows, value, keys)
    counts = rows.groupBy(*keys, value).agg(
        F.count_if(F.col(group) == F.lit(a)).alias("c_a"), F.count_if(F.col(group) == F.lit(b)).alias("c_b"))
    joined = counts.join(ranks, [*keys, value])
    s = joined.groupBy(*keys).agg(
        F.sum("c_a").cast("double").alias("n_a"), F.sum("c_b").cast("double").alias("n_b"),
        F.sum(F.col("c_a") * F.col("rank")).alias("r_a"),
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie_sum"),
    )
    n = F.col("n_a") + F.col("n_b")
    u = F.col("r_a") - F.col("n_a") * (F.col("n_a") + 1) / 2
    mean = F.col("n_a") * F.col("n_b") / 2
    var = F.col("n_a") * F.col("n_b") / 12 * ((n + 1) - F.col("tie_sum") / (n * (n - 1)))
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (var > 0)
    z = F.when(valid, (F.abs(u - mean) - F.lit(0.5)) / F.sqrt(var))
    out = s.select(
        *keys, F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
        F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), u).alias("u"), z.alias("__z"),
    ).withColumn("p_value", F.least(F.lit(1.0), F.lit(2.0) * D.normal_cdf_col(-F.col("__z")))).drop("__z")
    return _finish(out, by)


def wilcoxon_signed_rank(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Signed-rank test of ``x - y``: zero differences dropped, average ranks
    of absolute differences, statistic ``min(W+, W-)``, normal approximation
    with tie correction and no continuity correction. A group whose pairs are
    all equal keeps its row, with n = 0 and neither statistic nor p-value.
    The differences are used several times, so they are written to the
    checkpoint folder when the function is called."""
    pairs, keys = _global_key(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        "__d", F.col(x).cast("double") - F.col(y).cast("double")), by)
    checkpoint_root(df.sparkSession)
    pairs = pairs.select(*keys, "__d").checkpoint()
    d = pairs.where(F.col("__d") != 0).withColumn("__abs", F.abs("__d"))
    ranks = value_ranks(d, "__abs", keys)
    signs = d.groupBy(*keys, "__abs").agg(
        F.count_if(F.col("__d") > 0).alias("pos"), F.count_if(F.col("__d") < 0).alias("neg"))
    s = signs.join(ranks, [*keys, "__abs"]).groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("double").alias("n"),
        F.sum(F.col("pos") * F.col("rank")).alias("w_pos"),
        F.sum(F.col("neg") * F.col("rank")).alias("w_neg"),
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie_sum"),
    )
    n = F.col("n")
    stat = F.least("w_pos", "w_neg")
    var = n * (n + 1) * (2 * n + 1) / 24 - F.col("tie_sum") / 48
    z = F.when(var > 0, (stat - n * (n + 1) / 4) / F.sqrt(var))
    out = pairs.select(*keys).distinct().join(
        s.select(*keys, n.cast("long").alias("n"), stat.alias("statistic"), z.alias("__z")), keys, "left").fillna(0, ["n"])
    p = F.least(F.lit(1.0), D.normal_two_sided_p(F.col("__z")))
    return _finish(out.withColumn("p_value", F.when(F.col("__z").isNotNull(), p)).drop("__z"), by)


def kruskal_wallis(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """H = 12/(N(N+1)) * sum(R_i^2/n_i) - 3(N+1), divided by the tie factor
    1 - sum(t^3 - t)/(N^3 - N); chi-square with k - 1 df."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    rows, keys = _global_key(rows, by)
    ranks = value_ranks(rows, value, keys)
    per_group = rows.groupBy(*keys, group, value).agg(F.count(F.lit(1)).alias("c")).join(ranks, [*keys, value])
    sums = per_group.groupBy(*keys, group).agg(
        F.sum("c").cast("double").alias("n_i"), F.sum(F.col("c") * F.col("rank")).alias("r_i"))
    stats = sums.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("n"),
        F.sum(F.col("r_i") * F.col("r_i") / F.col("n_i")).alias("r2"))
    ties = ranks.groupBy(*keys).agg(F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie_sum"))
    s = stats.join(ties, keys)
    n = F.col("n")
    factor = F.lit(1.0) - F.col("tie_sum") / (n * n * n - n)
    h_raw = F.lit(12.0) / (n * (n + 1)) * F.col("r2") - 3 * (n + 1)
    h = F.when((F.col("k") >= 2) & (factor > 0), h_raw / factor)
    out = s.select(*keys, F.col("k").cast("long").alias("k"), n.cast("long").alias("n"), h.alias("h_stat"),
                   (F.col("k") - 1).cast("long").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("h_stat").isNotNull(),
                                          D.chi2_upper_p(F.col("h_stat"), F.col("df"))))
    return _finish(out, by)


def anova_oneway(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA from per-group moments: F = (SSB/(k-1)) / (SSW/(n-k))."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    rows, keys = _global_key(rows, by)
    x = F.col(value).cast("double")
    g = rows.groupBy(*keys, group).agg(
        F.count(x).cast("double").alias("n_i"), F.avg(x).alias("m_i"),
        F.coalesce(F.var_samp(x), F.lit(0.0)).alias("v_i"))
    s = g.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("n"),
        F.sum(F.col("n_i") * F.col("m_i")).alias("sx"),
        F.sum(F.col("n_i") * F.col("m_i") * F.col("m_i")).alias("sxx_means"),
        F.sum((F.col("n_i") - 1) * F.col("v_i")).alias("ssw"),
    )
    n, k = F.col("n"), F.col("k")
    ssb = F.col("sxx_means") - F.col("sx") * F.col("sx") / n
    valid = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    f = F.when(valid, (ssb / (k - 1)) / (F.col("ssw") / (n - k)))
    out = s.select(*keys, k.cast("long").alias("k"), n.cast("long").alias("n"), f.alias("f_stat"),
                   (k - 1).cast("long").alias("df_between"), (n - k).cast("long").alias("df_within"))
    out = out.withColumn("p_value", F.when(F.col("f_stat").isNotNull(),
                                          D.f_upper_p(F.col("f_stat"), F.col("df_between"), F.col("df_within"))))
    return _finish(out, by)


def two_by_two(n_a: Column, x_a: Column, n_b: Column, x_b: Column) -> Column:
    """Pearson chi-square of a 2 x 2 table (arm x success) with expected counts
    from the pooled rate and no continuity correction; NULL for an empty arm
    or a pooled rate of 0 or 1."""
    n_a, x_a, n_b, x_b = (c.cast("double") for c in (n_a, x_a, n_b, x_b))
    p = (x_a + x_b) / (n_a + n_b)
    cells = []
    for n_i, x_i in ((n_a, x_a), (n_b, x_b)):
        e1, e0 = n_i * p, n_i * (F.lit(1.0) - p)
        cells.append((x_i - e1) * (x_i - e1) / e1 + ((n_i - x_i) - e0) * ((n_i - x_i) - e0) / e0)
    valid = (n_a > 0) & (n_b > 0) & (p > 0) & (p < 1)
    return F.when(valid, cells[0] + cells[1])


def proportions_chisquare(df: DataFrame, arm: str, success: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Per segment: users and success rate of arms ``a`` and ``b``, Pearson
    chi-square with 1 df and its upper-tail p."""
    df, keys = _global_key(df, by)
    ok = F.col(success).cast("boolean")
    s = df.groupBy(*keys).agg(
        F.count_if(F.col(arm) == F.lit(a)).alias("n_a"), F.count_if((F.col(arm) == F.lit(a)) & ok).alias("x_a"),
        F.count_if(F.col(arm) == F.lit(b)).alias("n_b"), F.count_if((F.col(arm) == F.lit(b)) & ok).alias("x_b"),
    )
    chi2 = two_by_two(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    out = s.select(
        *keys, "n_a", "n_b",
        F.try_divide(F.col("x_a").cast("double"), F.col("n_a")).alias("rate_a"),
        F.try_divide(F.col("x_b").cast("double"), F.col("n_b")).alias("rate_b"),
        chi2.alias("chi2"), F.lit(1).cast("long").alias("df"),
    ).withColumn("p_value", F.when(F.col("chi2").isNotNull(), D.chi2_upper_p(F.col("chi2"), F.col("df"))))
    return _finish(out, by)


def effect_w(p0: Column, p1: Column) -> Column:
    """Effect size sqrt((p0 - p1)^2 / p0) of the conversion test; NULL when p0 is 0."""
    return F.when(p0 > 0, F.sqrt((p0 - p1) * (p0 - p1) / p0))


def chisquare_power(w: Column, n: Column, alpha: float = 0.05) -> Column:
    """Power Phi(w sqrt(n) - z) + Phi(-w sqrt(n) - z), z = z(1 - alpha/2)."""
    z = D.norm_ppf(1.0 - alpha / 2.0)
    r = w * F.sqrt(n.cast("double"))
    return D.normal_cdf_col(r - F.lit(z)) + D.normal_cdf_col(-r - F.lit(z))


def required_per_arm(w: Column, alpha: float = 0.05, power: float = 0.8) -> Column:
    """Users per arm, ``ceil(lambda / w^2)``, NULL when w is 0 or NULL."""
    lam = D.chi2_power_noncentrality(alpha, power)
    return F.when(w > 0, F.ceil(F.lit(lam) / (w * w))).cast("long")


def noncentrality(alpha: float = 0.05, power: float = 0.8) -> float:
    return D.chi2_power_noncentrality(alpha, power)


def adjusted_difference(df: DataFrame, value: str, covariate: str, group: str, control, by: Sequence[str] = ()) -> DataFrame:
    """Every group against ``control``, with and without taking out what ``covariate`` explains.

    ``covariate`` is the same measure before the experiment. Over both arms
    together ``theta`` is its slope on ``value``, and ``value - theta *
    covariate`` varies less from user to user, so smaller effects show (CUPED).
    All comes from the moments of each arm, so rows are read once. Returns, per
    ``by`` and group other than ``control``: ``users``, ``diff``,
    ``diff_adjusted`` and the ``p_value`` of a Welch test of the adjusted values.
    """
    by = list(by)
    x, y = F.col(covariate).cast("double"), F.col(value).cast("double")
    moments = {"n": F.count(y), "x": F.avg(x), "y": F.avg(y), "xx": F.var_pop(x), "yy": F.var_pop(y), "xy": F.covar_pop(x, y),
               "moves": F.min(x) < F.max(x), "at": F.min(x)}
    arms = df.groupBy(*by, group).agg(*[m.alias(f"a_{name}") for name, m in moments.items()])
    base = arms.where(F.col(group) == F.lit(control)).select(*by, *[F.col(f"a_{name}").alias(f"b_{name}") for name in moments])
    tested = arms.where(F.col(group) != F.lit(control))
    both = tested.join(base, by, "left") if by else tested.join(F.broadcast(base), how="left")

    a, b = ({name: F.col(f"{arm}_{name}") for name in moments} for arm in "ab")
    total = a["n"] + b["n"]

    def pooled(u: str, v: str) -> Column:
        within = (a["n"] * a[u + v] + b["n"] * b[u + v]) / total
        return within + a["n"] * b["n"] * (a[u] - b[u]) * (a[v] - b[v]) / (total * total)

    varies = a["moves"] | b["moves"] | (a["at"] != b["at"])
    both = both.withColumn("__theta", F.when(varies, pooled("x", "y") / pooled("x", "x")).otherwise(0.0))
    theta = F.col("__theta")

    def spread(arm: dict[str, Column]) -> Column:
        explained = theta * theta * arm["xx"]
        left = arm["yy"] + explained - 2 * theta * arm["xy"]
        # what rounding leaves of values that the covariate explains entirely is no spread
        return F.when(left > 1e-12 * (arm["yy"] + explained), F.try_divide(left * arm["n"], arm["n"] - 1)).otherwise(0.0)

    adjusted = [arm["y"] - theta * arm["x"] for arm in (a, b)]
    t, dof = welch_from_moments(a["n"], b["n"], *adjusted, spread(a), spread(b))
    return both.select(*by, group, a["n"].alias("users"), (a["y"] - b["y"]).alias("diff"), (adjusted[0] - adjusted[1]).alias("diff_adjusted"),
                       D.t_two_sided_p(t, dof).alias("p_value"))


def with_holm(tests: DataFrame, p_value: str = "p_value", out: str = "p_holm") -> DataFrame:
    """Adds p-values corrected for the number of tests (Holm). ``tests`` has one
    row per test; those without a p-value don't count."""
    known, order = F.col(p_value).isNotNull(), Window.orderBy(F.col(p_value).asc_nulls_last())
    left = F.count(p_value).over(Window.partitionBy()) - F.row_number().over(order) + 1
    stepped = tests.withColumn(out, F.when(known, F.least(F.lit(1.0), left * F.col(p_value))))
    return stepped.withColumn(out, F.when(known, F.max(out).over(order)))
