"""The level-gate test of a mobile game: retention by version (chi-square
and bootstrap), rounds played (rank test) and players outside the IQR
fences of their version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpulse.operators import experiments as E
from sparkpulse.operators.distributions import iqr_outliers
from sparkpulse.operators.ranking import exact_quantiles, row_index
from sparkpulse.operators.resampling import resampled_cells
from sparkpulse.sources.tables import read_table

GATE_A, GATE_B = "gate_30", "gate_40"
MEASURES = ("retention_1", "retention_7")


def _retention_long(players: DataFrame) -> DataFrame:
    return players.select(
        "userid", "version",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("retained")) for m in MEASURES])).alias("e"),
    ).select("userid", "version", "e.measure", "e.retained")


GATE_RETENTION_CHISQUARE_SQL = """
WITH l AS (SELECT version, 'retention_1' AS measure, retention_1 AS r FROM game_players
           UNION ALL SELECT version, 'retention_7', retention_7 FROM game_players),
c AS (SELECT measure, count(*) FILTER (WHERE version = 'gate_30') AS n0,
             count(*) FILTER (WHERE version = 'gate_30' AND r) AS x0,
             count(*) FILTER (WHERE version = 'gate_40') AS n1,
             count(*) FILTER (WHERE version = 'gate_40' AND r) AS x1 FROM l GROUP BY measure),
p AS (SELECT *, (x0 + x1) / (n0 + n1) AS pr FROM c)
SELECT measure, CAST(n0 AS BIGINT) AS n_gate_30, CAST(n1 AS BIGINT) AS n_gate_40,
  x0 / n0 AS rate_gate_30, x1 / n1 AS rate_gate_40,
  CASE WHEN pr <= 0 OR pr >= 1 THEN NULL ELSE
    (x0 - n0 * pr) ^ 2 / (n0 * pr) + ((n0 - x0) - n0 * (1 - pr)) ^ 2 / (n0 * (1 - pr))
  + (x1 - n1 * pr) ^ 2 / (n1 * pr) + ((n1 - x1) - n1 * (1 - pr)) ^ 2 / (n1 * (1 - pr)) END AS chi2
FROM p
"""


def gate_retention_chisquare(spark: SparkSession, root: str) -> DataFrame:
    """Pearson chi-square of 1-day and 7-day retention between versions."""
    long = _retention_long(read_table(spark, root, "game_players"))
    t = E.proportions_chisquare(long, "version", "retained", GATE_A, GATE_B, by=["measure"])
    return t.select("measure", F.col("n_a").alias("n_gate_30"), F.col("n_b").alias("n_gate_40"),
                    F.col("rate_a").alias("rate_gate_30"), F.col("rate_b").alias("rate_gate_40"), "chi2", "p_value")


def gate_rounds_rank_test(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney test of rounds played, gate_30 against gate_40, with the
    median of each version."""
    players = read_table(spark, root, "game_players")
    mw = E.mann_whitney(players, "sum_gamerounds", "version", GATE_A, GATE_B)
    med = exact_quantiles(players, "sum_gamerounds", [0.5], ["version"], names=["median"])
    median_a = med.select(F.max(F.when(F.col("version") == GATE_A, F.col("median")))).scalar()
    median_b = med.select(F.max(F.when(F.col("version") == GATE_B, F.col("median")))).scalar()
    return mw.select("n_a", "n_b", median_a.alias("median_a"), median_b.alias("median_b"), "u", "p_value")


ROUNDS_IQR_OUTLIERS_SQL = """
WITH q AS (SELECT version, quantile_cont(sum_gamerounds, 0.25) AS q1, quantile_cont(sum_gamerounds, 0.75) AS q3
           FROM game_players GROUP BY version)
SELECT userid, p.version, sum_gamerounds, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM game_players p JOIN q USING (version)
WHERE sum_gamerounds < q1 - 1.5 * (q3 - q1) OR sum_gamerounds > q3 + 1.5 * (q3 - q1)
"""


def rounds_iqr_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Players whose rounds lie strictly outside the fences of their version."""
    players = read_table(spark, root, "game_players")
    return iqr_outliers(players, "sum_gamerounds", ["version"], k).select(
        "userid", "version", "sum_gamerounds", "fence_low", "fence_high")


def gate_retention_bootstrap(spark: SparkSession, root: str, replicates: int = 100_000, seed: int = 11) -> DataFrame:
    """Bootstrap of retention by version: the whole table is resampled, and per
    replicate the difference gate_30 - gate_40 of mean retention is taken.
    Players fall into a few cells (version and both flags), so a replicate is
    one draw over the cells. Reports observed means, the 2.5 and 97.5
    percentiles of the difference and the share of replicates where gate_30
    retains better."""
    flags = [F.coalesce(F.col("version") == GATE_A, F.lit(False)), *[F.coalesce(m, F.lit(False)) for m in MEASURES]]
    cell = sum((flag.cast("int") * 2**i for i, flag in enumerate(flags)), F.lit(0))
    players = read_table(spark, root, "game_players").where(F.col("version").isin(GATE_A, GATE_B))
    drawn = resampled_cells(players.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")), replicates, seed)
    holds = lambda i: F.col("cell").bitwiseAND(F.lit(2**i)) > 0
    share = lambda kept, measure: F.try_divide(
        F.sum(F.when(kept & measure, F.col("n")).otherwise(0)), F.sum(F.when(kept, F.col("n")).otherwise(0)))
    wide = drawn.groupBy("replicate").agg(*[
        (share(holds(0), holds(i)) - share(~holds(0), holds(i))).alias(m) for i, m in enumerate(MEASURES, 1)])
    diffs = wide.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("d")) for m in MEASURES])).alias("e")).select("e.*")
    # one row per replicate and measure: the percentile buffer is bounded by
    # the number of replicates
    ci = diffs.groupBy("measure").agg(
        F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"),
        F.avg((F.col("d") > 0).cast("double")).alias("prob_gate_30_better"))
    obs = _retention_long(read_table(spark, root, "game_players")).groupBy("measure").agg(
        F.avg(F.when(F.col("version") == GATE_A, F.col("retained").cast("double"))).alias("mean_gate_30"),
        F.avg(F.when(F.col("version") == GATE_B, F.col("retained").cast("double"))).alias("mean_gate_40"))
    return obs.join(ci, "measure", "left").select(
        "measure", "mean_gate_30", "mean_gate_40", F.col("ci")[0].alias("diff_low"), F.col("ci")[1].alias("diff_high"),
        "prob_gate_30_better")


PLAYER_LEADERBOARD_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY sum_gamerounds DESC, userid) AS rank, userid, version, sum_gamerounds
FROM game_players QUALIFY rank BETWEEN 51 AND 100
"""


def player_leaderboard_page(spark: SparkSession, root: str, offset: int = 50, limit: int = 50) -> DataFrame:
    """Players ``offset`` + 1 to ``offset`` + ``limit`` by rounds played, ties by id.
    Each task keeps its best rows only, and the ranks are given to those."""
    players = read_table(spark, root, "game_players").select("userid", "version", "sum_gamerounds")
    order = [F.col("sum_gamerounds").desc(), F.col("userid")]
    best = players.orderBy(*order).limit(offset + limit)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "*").where(F.col("rank") > offset)


GATE_ROUNDS_SIDE_BY_SIDE_SQL = """
WITH r AS (SELECT version, sum_gamerounds, row_number() OVER (PARTITION BY version ORDER BY sum_gamerounds, userid) AS position
           FROM game_players WHERE version IN ('gate_30', 'gate_40'))
SELECT position, max(sum_gamerounds) FILTER (WHERE version = 'gate_30') AS gate_30,
       max(sum_gamerounds) FILTER (WHERE version = 'gate_40') AS gate_40 FROM r GROUP BY position
"""


def gate_rounds_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Rounds of both versions, each sorted and paired position by position."""
    players = read_table(spark, root, "game_players").where(F.col("version").isin(GATE_A, GATE_B))
    placed = row_index(players.select("userid", "version", "sum_gamerounds"), "sum_gamerounds", by=["version"], tie_break=["userid"])
    return placed.groupBy((F.col("idx") + 1).cast("long").alias("position")).agg(
        *[F.max(F.when(F.col("version") == v, F.col("sum_gamerounds"))).alias(v) for v in (GATE_A, GATE_B)])
