"""Experiments on per-user click-through of the feed: per-user and pooled
CTR, smoothing toward the pooled rate, A/B and A/A tests, tests across all
groups, paired month-over-month tests and the histogram behind the charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.operators import experiments as E
from sparkpulse.operators.distributions import histogram
from sparkpulse.operators.metrics import between_days, normalise_actions
from sparkpulse.operators.resampling import hashed_draws, numbered, poisson_sums
from sparkpulse.functions.columns import safe_ratio, str_clean, utc_day
from sparkpulse.sources.sinks import dealt_out, row_key
from sparkpulse.sources.tables import read_table

AB_START, AB_END, AB_GROUPS = dt.date(2024, 6, 3), dt.date(2024, 6, 9), (0, 1)
AA_START, AA_END, AA_GROUPS = dt.date(2024, 5, 20), dt.date(2024, 5, 26), (2, 3)


def per_user_ctr(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                 groups=None) -> DataFrame:
    """Views, likes and ``ctr = likes / views`` (a fraction, NULL without
    views) per (user_id, exp_group) over normalised, deduplicated rows whose
    UTC date lies in [start, end]. Partial aggregation per task keeps even a
    user with a tenth of all rows to one row per task before the shuffle."""
    rows = feed
    if start is not None:
        rows = between_days(rows, "time", start, end)
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(list(groups)))
    rows = normalise_actions(rows)
    agg = rows.groupBy("user_id", "exp_group").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    return agg.withColumn("ctr", safe_ratio("likes", "views"))


USER_CTR_BY_GROUP_SQL = """
SELECT user_id, exp_group, CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM (SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os, source,
             exp_group FROM feed_actions
      WHERE time >= TIMESTAMPTZ '2024-06-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-10 00:00:00+00'
        AND exp_group IN (0, 1))
GROUP BY user_id, exp_group
"""


def user_ctr_by_group(spark: SparkSession, root: str, start: dt.date = AB_START, end: dt.date = AB_END,
                      groups=AB_GROUPS) -> DataFrame:
    """Per-user views, likes and CTR of the chosen groups in a date range."""
    return per_user_ctr(read_table(spark, root, "feed_actions"), start, end, groups)


def smooth(users: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Adds ``smoothed_ctr = (likes + alpha * g) / (views + alpha)`` with ``g``
    the pooled CTR of all rows of ``users``; the pooled rate is a scalar
    subquery, computed once."""
    g = users.select(safe_ratio(F.sum("likes"), F.sum("views"))).scalar()
    return users.withColumn("smoothed_ctr", (F.col("likes") + F.lit(alpha) * g) / (F.col("views") + F.lit(alpha)))


SMOOTHED_CTR_SQL = f"""
WITH u AS ({USER_CTR_BY_GROUP_SQL}),
g AS (SELECT sum(likes) / sum(views) AS g FROM u)
SELECT user_id, exp_group, views, likes, (likes + 5 * g) / (views + 5) AS smoothed_ctr FROM u, g
"""


def smoothed_ctr(spark: SparkSession, root: str, alpha: float = 5.0) -> DataFrame:
    """Per-user CTR smoothed toward the pooled CTR of both arms."""
    return smooth(user_ctr_by_group(spark, root), alpha).select("user_id", "exp_group", "views", "likes", "smoothed_ctr")


POOLED_CTR_BY_GROUP_SQL = """
SELECT exp_group, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM (SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os, source,
             exp_group FROM feed_actions
      WHERE time >= TIMESTAMPTZ '2024-06-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-10 00:00:00+00')
GROUP BY exp_group
"""


def pooled_ctr_by_group(spark: SparkSession, root: str, start: dt.date = AB_START, end: dt.date = AB_END) -> DataFrame:
    """Users, view and like totals and the ratio-of-sums CTR of each group."""
    rows = normalise_actions(between_days(read_table(spark, root, "feed_actions"), "time", start, end))
    agg = rows.groupBy("exp_group").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    return agg.withColumn("ctr", safe_ratio("likes", "views"))


def ctr_split_test(spark: SparkSession, root: str, alpha: float = 5.0) -> DataFrame:
    """Welch and Mann-Whitney tests of group 0 against group 1 on raw CTR
    (users with a CTR) and on smoothed CTR (all users)."""
    users = smooth(user_ctr_by_group(spark, root), alpha).cache()
    a, b = AB_GROUPS
    parts = []
    for measure in ("ctr", "smoothed_ctr"):
        vals = users.where(F.col(measure).isNotNull())
        w = E.welch_ttest(vals, measure, "exp_group", a, b).select(
            F.lit(measure).alias("measure"), F.lit("welch").alias("test"), "n_a", "n_b", "mean_a", "mean_b",
            F.col("t_stat").alias("statistic"), "df", "p_value")
        mean_a = vals.select(F.avg(F.when(F.col("exp_group") == a, F.col(measure)))).scalar()
        mean_b = vals.select(F.avg(F.when(F.col("exp_group") == b, F.col(measure)))).scalar()
        mw = E.mann_whitney(vals, measure, "exp_group", a, b).select(
            F.lit(measure).alias("measure"), F.lit("mann_whitney").alias("test"), "n_a", "n_b",
            mean_a.alias("mean_a"), mean_b.alias("mean_b"),
            F.col("u").alias("statistic"), F.lit(None).cast("double").alias("df"), "p_value")
        parts += [w, mw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aa_split_check(spark: SparkSession, root: str, replicates: int = 10000, size: int = 500,
                   alpha: float = 0.05, seed: int = 42) -> DataFrame:
    """A/A check of groups 2 and 3: each replicate draws ``size`` users with
    replacement from each group and runs a Welch test; the share of p <= alpha
    should stay near alpha. Draws are generated as rows from hashed indices
    into the numbered users, so all replicates run as one job."""
    a, b = AA_GROUPS
    users = per_user_ctr(read_table(spark, root, "feed_actions"), AA_START, AA_END, AA_GROUPS).where(
        F.col("ctr").isNotNull()).select("user_id", "exp_group", "ctr")
    sizes = {r.exp_group: r.n for r in users.groupBy("exp_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_a, n_b = sizes.get(a, 0), sizes.get(b, 0)
    if not n_a or not n_b:
        return spark.createDataFrame(
            [(replicates, n_a, n_b, None, None)],
            "replicates bigint, n_a bigint, n_b bigint, share_rejected double, healthy boolean")
    indexed = numbered(users, "exp_group", "user_id", seed)
    draws = hashed_draws(spark, sizes, "exp_group", size, replicates, seed)
    sample = draws.join(indexed, ["exp_group", "idx"])
    tests = E.welch_ttest(sample, "ctr", "exp_group", a, b, by=["replicate"])
    share = tests.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg(F.coalesce((F.col("p_value") <= alpha).cast("double"), F.lit(0.0))).alias("share_rejected"))
    return share.select(
        "replicates", F.lit(n_a).cast("long").alias("n_a"), F.lit(n_b).cast("long").alias("n_b"),
        "share_rejected", (F.col("share_rejected") <= alpha).alias("healthy"))


def _all_user_ctr(spark: SparkSession, root: str) -> DataFrame:
    return per_user_ctr(read_table(spark, root, "feed_actions")).where(F.col("ctr").isNotNull())


def exp_group_ctr_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of per-user CTR across all experiment groups."""
    return E.anova_oneway(_all_user_ctr(spark, root), "ctr", "exp_group")


def exp_group_ctr_kruskal(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis test of per-user CTR across all experiment groups."""
    return E.kruskal_wallis(_all_user_ctr(spark, root), "ctr", "exp_group")


def monthly_pairs(feed: DataFrame) -> DataFrame:
    """Per user with rows in both May and June 2024: x = May rows, y = June
    rows (exact repeats once) and the user's smallest exp_group."""
    rows = feed.where(
        (F.col("time") >= F.to_timestamp(F.lit("2024-05-01"))) & (F.col("time") < F.to_timestamp(F.lit("2024-07-01"))))
    june = F.col("time") >= F.to_timestamp(F.lit("2024-06-01"))
    # repeats are found by the rows' keys, so that tasks need not hold all columns
    keyed = rows.select("user_id", "exp_group", june.alias("june"), *row_key(rows.columns))
    per_user = dealt_out(keyed, rows.count(), "user_id", "__key_a").distinct().groupBy("user_id").agg(
        F.count_if(~F.col("june")).alias("x"), F.count_if("june").alias("y"), F.min("exp_group").alias("exp_group"))
    return per_user.where((F.col("x") > 0) & (F.col("y") > 0))


def user_activity_paired_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Paired t-test of each user's May rows against June rows, per group."""
    pairs = monthly_pairs(read_table(spark, root, "feed_actions"))
    return E.paired_ttest(pairs, "x", "y", by=["exp_group"]).select(
        "exp_group", "n", "mean_diff", "t_stat", "df", "p_value")


def user_activity_signed_rank(spark: SparkSession, root: str) -> DataFrame:
    """Wilcoxon signed-rank test of May against June activity, per group."""
    pairs = monthly_pairs(read_table(spark, root, "feed_actions"))
    return E.wilcoxon_signed_rank(pairs, "x", "y", by=["exp_group"]).select("exp_group", "n", "statistic", "p_value")


def ctr_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """50 equal-width bins of per-user CTR for groups 0 and 1."""
    users = user_ctr_by_group(spark, root).where(F.col("ctr").isNotNull())
    return histogram(users, "ctr", ["exp_group"], bins)


def exp_group_ctr_bootstrap(spark: SparkSession, root: str, replicates: int = 10000, level: float = 0.95, seed: int = 11) -> DataFrame:
    """Bootstrap interval of the pooled CTR of group 1 minus that of group 0,
    beside the p-values of the Welch and rank tests on per-user CTR."""
    control, test = AB_GROUPS
    users = user_ctr_by_group(spark, root).cache()
    rated = users.where("ctr is not null")

    def ratio(arm: int, likes: str = "likes", views: str = "views") -> Column:
        own = F.col("exp_group") == arm
        return safe_ratio(F.sum(F.when(own, F.col(likes))), F.sum(F.when(own, F.col(views))))

    drawn = poisson_sums(users, ["exp_group"], ["views", "likes"], replicates, seed)
    diffs = drawn.groupBy("replicate").agg((ratio(test) - ratio(control)).alias("diff")).where("diff is not null")
    edges = diffs.select(F.percentile("diff", F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))).scalar()
    p_value = lambda test_of: test_of(rated, "ctr", "exp_group", control, test).select("p_value").scalar()
    return users.agg(
        F.count_if(F.col("exp_group") == control).alias("n_control"), F.count_if(F.col("exp_group") == test).alias("n_test"),
        ratio(control).alias("ctr_control"), ratio(test).alias("ctr_test"),
    ).withColumn("diff", F.col("ctr_test") - F.col("ctr_control")).select(
        "*", F.when(F.col("diff").isNotNull(), edges).alias("edges"),
    ).select(
        "n_control", "n_test", "ctr_control", "ctr_test", "diff", F.col("edges")[0].alias("ci_low"), F.col("edges")[1].alias("ci_high"),
        ((F.col("edges")[0] > 0) | (F.col("edges")[1] < 0)).alias("significant"),
        p_value(E.welch_ttest).alias("welch_p"), p_value(E.mann_whitney).alias("rank_p"))


SCORECARD_MEASURES = ("views", "likes", "active_days", "messages_sent")


def june_measures(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user of June and measure: the value ``y`` in June and ``x`` in May.
    Users whose rows name more than one group are left out."""
    months = {"x": 5, "y": 6}
    month = F.when((F.col("time") >= "2024-05-01") & (F.col("time") < "2024-06-01"), 5).when(
        (F.col("time") >= "2024-06-01") & (F.col("time") < "2024-07-01"), 6)
    action = str_clean("action")
    # one row per user and day first, so that a busy user's rows shrink before they meet
    days = feed.dropDuplicates().groupBy("user_id", utc_day("time").alias("day"), month.alias("month")).agg(
        F.count_if(action == "view").alias("views"), F.count_if(action == "like").alias("likes"),
        F.min("exp_group").alias("first"), F.max("exp_group").alias("last"))
    per_month = lambda value, m: F.sum(F.when(F.col("month") == m, value).otherwise(0))
    users = days.groupBy("user_id").agg(
        F.min("first").alias("exp_group"), F.max("last").alias("last"), F.count_if(F.col("month") == 6).alias("june_days"),
        *[per_month(F.lit(1) if c == "active_days" else F.col(c), m).alias(f"{c}_{n}") for c in SCORECARD_MEASURES[:3] for n, m in months.items()],
    ).where("june_days > 0 AND exp_group = last")
    sent = messages.dropDuplicates().groupBy("user_id").agg(*[F.count_if(month == m).alias(f"messages_sent_{n}") for n, m in months.items()])
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.coalesce(f"{c}_x", F.lit(0)).alias("x"), F.coalesce(f"{c}_y", F.lit(0)).alias("y"))
                     for c in SCORECARD_MEASURES])
    return users.join(sent, "user_id", "left").select("user_id", "exp_group", F.inline(rows))


def experiment_scorecard(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Every experiment group against group 0 on four activity measures in June,
    adjusted for each user's May and for the number of tests."""
    measures = june_measures(read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions"))
    tests = E.with_holm(E.adjusted_difference(measures, "y", "x", "exp_group", 0, ["measure"]))
    return tests.select("measure", "exp_group", "users", "diff", "diff_adjusted", "p_value", "p_holm", (F.col("p_holm") <= alpha).alias("significant"))
