"""Fitness-club load analyses: daily load with empty days, trainer
workload of incumbents, no-show rates, weekday profile, the trainer x
weekday matrix, paying clients after a trial and client profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import bin_by_edges, day_name, utc_day, weekday_monday1
from sparkpulse.operators.metrics import data_calendar, ts_lit
from sparkpulse.operators.ranking import exact_quantiles
from sparkpulse.sources.tables import read_table

# right-closed age bands: <=20, (20,25], ..., (45,50], then over 50
AGE_EDGES = (20, 25, 30, 35, 40, 45, 50)
AGE_LABELS = ("0-20", "21-25", "26-30", "31-35", "36-40", "41-45", "46-50", "50+")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def daily_load(workouts: DataFrame) -> DataFrame:
    """Workouts and successful workouts per day, every date from the first
    to the last present with zeros."""
    per_day = workouts.groupBy(utc_day("start_at").alias("day")).agg(
        F.count(F.lit(1)).alias("workouts"), F.count_if(F.col("status") == "success").alias("successful"))
    days = data_calendar(workouts.select(utc_day("start_at").alias("d")), "d")
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("workouts", F.lit(0)).cast("long").alias("workouts"),
        F.coalesce("successful", F.lit(0)).cast("long").alias("successful"))


GYM_DAILY_LOAD_SQL = """
WITH b AS (SELECT CAST(timezone('UTC', min(start_at)) AS DATE) AS lo, CAST(timezone('UTC', max(start_at)) AS DATE) AS hi
           FROM workouts),
d AS (SELECT CAST(x AS DATE) AS day FROM b, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
w AS (SELECT CAST(timezone('UTC', start_at) AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE status = 'success') AS s
      FROM workouts GROUP BY 1)
SELECT d.day, CAST(coalesce(n, 0) AS BIGINT) AS workouts, CAST(coalesce(s, 0) AS BIGINT) AS successful
FROM d LEFT JOIN w USING (day)
"""


def gym_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Workouts booked and held per day, empty days as zero."""
    return daily_load(read_table(spark, root, "workouts"))


TRAINER_WORKLOAD_SQL = """
WITH inc AS (SELECT DISTINCT trainer_id FROM workouts WHERE start_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')
SELECT trainer_id, trainer_department, CAST(count(*) AS BIGINT) AS workouts
FROM workouts WHERE start_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND start_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND trainer_id IN (SELECT trainer_id FROM inc)
GROUP BY 1, 2
"""


def trainer_workload(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 6, 1),
                     end: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Workouts per (trainer, department) in [start, end), only for trainers
    with a workout before ``start`` (a semi join to the distinct ids)."""
    w = read_table(spark, root, "workouts")
    incumbents = w.where(F.col("start_at") < ts_lit(start)).select("trainer_id").distinct()
    period = w.where((F.col("start_at") >= ts_lit(start)) & (F.col("start_at") < ts_lit(end)))
    return period.join(incumbents, "trainer_id", "left_semi").groupBy("trainer_id", "trainer_department").agg(
        F.count(F.lit(1)).alias("workouts"))


NO_SHOW_RATES_SQL = """
WITH j AS (SELECT w.*, c.age FROM workouts w LEFT JOIN gym_clients c ON w.client_id = c.user_id),
k AS (SELECT *, CASE status WHEN 'success' THEN 0 WHEN 'failed_by_client' THEN 1 END AS no_show FROM j
      WHERE workout_schedule_type <> 'trial' AND status IS NOT NULL AND cost IS NOT NULL AND age IS NOT NULL),
r AS (SELECT * FROM k WHERE no_show IS NOT NULL)
SELECT 'age_band' AS dimension,
  CASE WHEN age <= 20 THEN '0-20' WHEN age <= 25 THEN '21-25' WHEN age <= 30 THEN '26-30' WHEN age <= 35 THEN '31-35'
       WHEN age <= 40 THEN '36-40' WHEN age <= 45 THEN '41-45' WHEN age <= 50 THEN '46-50' ELSE '50+' END AS value,
  CAST(count(*) AS BIGINT) AS workouts, CAST(sum(no_show) AS BIGINT) AS no_shows, sum(no_show) / count(*) AS rate
FROM r GROUP BY 1, 2
UNION ALL
SELECT 'cost', CASE WHEN cost = floor(cost) THEN CAST(CAST(cost AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(cost AS VARCHAR) END,
  count(*), sum(no_show), sum(no_show) / count(*) FROM r GROUP BY 1, 2
"""


def no_show_rates(spark: SparkSession, root: str) -> DataFrame:
    """No-show share by client age band and by workout cost, trials and
    incomplete rows removed, statuses other than success and client failure
    left out of the denominator."""
    w = read_table(spark, root, "workouts")
    clients = read_table(spark, root, "gym_clients").select(F.col("user_id").alias("client_id"), "age")
    j = w.join(clients, "client_id", "left").where(
        (F.col("workout_schedule_type") != "trial") & F.col("status").isNotNull() & F.col("cost").isNotNull()
        & F.col("age").isNotNull())
    flagged = j.withColumn("no_show", F.when(F.col("status") == "success", F.lit(0))
                           .when(F.col("status") == "failed_by_client", F.lit(1))).where(F.col("no_show").isNotNull())
    long = flagged.select("no_show", F.explode(F.array(
        F.struct(F.lit("age_band").alias("dimension"), bin_by_edges("age", AGE_EDGES, AGE_LABELS).alias("value")),
        F.struct(F.lit("cost").alias("dimension"), F.col("cost").cast("string").alias("value")),
    )).alias("e")).select("e.dimension", "e.value", "no_show")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("workouts"), F.sum("no_show").cast("long").alias("no_shows"),
        (F.sum("no_show") / F.count(F.lit(1))).alias("rate"))


WEEKDAY_PROFILE_SQL = """
WITH b AS (SELECT CAST(timezone('UTC', min(start_at)) AS DATE) AS lo, CAST(timezone('UTC', max(start_at)) AS DATE) AS hi
           FROM workouts),
d AS (SELECT CAST(x AS DATE) AS day FROM b, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
w AS (SELECT CAST(timezone('UTC', start_at) AS DATE) AS day, count(*) AS n FROM workouts GROUP BY 1),
dl AS (SELECT d.day, coalesce(n, 0) AS workouts FROM d LEFT JOIN w USING (day))
SELECT CAST(isodow(day) AS INTEGER) AS weekday, dayname(day) AS day_name, CAST(count(*) AS BIGINT) AS days,
       avg(workouts) AS mean_workouts, (SELECT avg(workouts) FROM dl) AS overall_mean
FROM dl GROUP BY 1, 2
"""


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean workouts per calendar day for each weekday, empty days counted,
    beside the overall daily mean (a scalar subquery)."""
    days = daily_load(read_table(spark, root, "workouts")).cache()
    per = days.groupBy(weekday_monday1("day").cast("int").alias("weekday"), day_name("day").alias("day_name")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("workouts").alias("mean_workouts"))
    return per.withColumn("overall_mean", days.select(F.avg("workouts")).scalar())


TRAINER_WEEKDAY_MATRIX_SQL = """
WITH c AS (SELECT trainer_id, isodow(timezone('UTC', start_at)) AS d, count(*) AS n FROM workouts GROUP BY 1, 2)
SELECT trainer_id,
  CAST(max(n) FILTER (WHERE d = 1) AS BIGINT) AS mon, CAST(max(n) FILTER (WHERE d = 2) AS BIGINT) AS tue,
  CAST(max(n) FILTER (WHERE d = 3) AS BIGINT) AS wed, CAST(max(n) FILTER (WHERE d = 4) AS BIGINT) AS thu,
  CAST(max(n) FILTER (WHERE d = 5) AS BIGINT) AS fri, CAST(max(n) FILTER (WHERE d = 6) AS BIGINT) AS sat,
  CAST(max(n) FILTER (WHERE d = 7) AS BIGINT) AS sun, CAST(sum(n) AS BIGINT) AS total
FROM c GROUP BY trainer_id
"""


def trainer_weekday_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Workouts per trainer and weekday as a wide table; a weekday without
    workouts stays NULL. The pivot values are fixed, so no extra pass runs."""
    w = read_table(spark, root, "workouts").select(
        "trainer_id", weekday_monday1("start_at").cast("int").alias("wd"))
    wide = w.groupBy("trainer_id").pivot("wd", list(range(1, 8))).agg(F.count(F.lit(1)))
    cols = [F.col(str(i)).cast("long").alias(name) for i, name in enumerate(WEEKDAYS, start=1)]
    out = wide.select("trainer_id", *cols)
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in WEEKDAYS), F.lit(0)).cast("long")
    return out.withColumn("total", total)


TRIAL_CONVERSION_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (client_id) client_id, trainer_id, trainer_department, start_at FROM workouts
           WHERE workout_schedule_type = 'trial' AND status = 'success' ORDER BY client_id, start_at, workout_id),
c AS (SELECT t.*, (SELECT min(w.start_at) FROM workouts w WHERE w.client_id = t.client_id AND w.status = 'success' AND w.cost > 0
                   AND w.workout_schedule_type <> 'trial' AND w.start_at > t.start_at) AS paid FROM t)
SELECT trainer_id, trainer_department, count(*) AS trials, count(paid) AS converted, count(paid) / count(*) AS rate,
       quantile_cont((epoch_us(paid) - epoch_us(start_at)) / 86400e6, 0.5) AS median_days
FROM c GROUP BY ALL
"""


def trial_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Clients who came to a first trial with each trainer, how many of them
    later paid for a workout with anyone, and after how many days."""
    held = read_table(spark, root, "workouts").where("status = 'success'")
    trial = F.col("workout_schedule_type") == "trial"
    first = held.where(trial).groupBy("client_id").agg(
        F.min(F.struct("start_at", "workout_id", "trainer_id", "trainer_department")).alias("trial"))
    paid = held.where(~trial & (F.col("cost") > 0)).select("client_id", F.col("start_at").alias("paid_at"))
    later = F.when(F.col("paid_at") > F.col("trial.start_at"), F.unix_micros("paid_at") - F.unix_micros("trial.start_at"))
    clients = first.join(paid, "client_id", "left").groupBy("client_id", "trial").agg((F.min(later) / 86_400_000_000).alias("days")).select(
        "trial.trainer_id", "trial.trainer_department", "days")
    keys = ["trainer_id", "trainer_department"]
    counts = clients.groupBy(*keys).agg(F.count("*").alias("trials"), F.count("days").alias("converted"))
    medians = exact_quantiles(clients, "days", [0.5], keys, ["median_days"]).drop("n")
    return counts.join(medians, keys, "left").select(*keys, "trials", "converted", (F.col("converted") / F.col("trials")).alias("rate"), "median_days")


GYM_CLIENT_PROFILES_SQL = """
WITH w AS (SELECT *, CAST(timezone('UTC', start_at) AS DATE) AS day FROM workouts),
a AS (SELECT * FROM w WHERE status = 'success'),
d AS (SELECT client_id, isodow(day) AS weekday FROM a GROUP BY client_id, isodow(day)
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, isodow(day)) = 1),
p AS (SELECT client_id, trainer_department AS department FROM a GROUP BY client_id, trainer_department
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, trainer_department) = 1)
SELECT w.client_id, any_value(age) AS age, any_value(gender) AS gender, count(*) FILTER (WHERE status = 'success') AS attended,
       count(*) FILTER (WHERE status = 'failed_by_client') AS no_shows,
       coalesce(sum(cost) FILTER (WHERE status = 'success'), 0) AS spent, CAST(any_value(weekday) AS INT) AS weekday, any_value(department) AS department,
       CASE WHEN count(DISTINCT day) FILTER (WHERE status = 'success') > 1
            THEN (max(day) FILTER (WHERE status = 'success') - min(day) FILTER (WHERE status = 'success'))
                 / (count(DISTINCT day) FILTER (WHERE status = 'success') - 1) END AS gap_days
FROM w LEFT JOIN d USING (client_id) LEFT JOIN p USING (client_id) LEFT JOIN gym_clients g ON g.user_id = w.client_id GROUP BY w.client_id
"""


def gym_client_profiles(spark: SparkSession, root: str) -> DataFrame:
    """How often, when and where each client trains, and what they spend and miss."""
    workouts = read_table(spark, root, "workouts").withColumn("day", utc_day("start_at"))
    held = F.col("status") == "success"
    totals = workouts.groupBy("client_id").agg(
        F.count_if(held).alias("attended"), F.count_if(F.col("status") == "failed_by_client").alias("no_shows"),
        F.coalesce(F.sum(F.when(held, F.col("cost"))), F.lit(0.0)).alias("spent"),
        F.try_divide(F.datediff(F.max(F.when(held, F.col("day"))), F.min(F.when(held, F.col("day")))),
                     F.count_distinct(F.when(held, F.col("day"))) - 1).alias("gap_days"))

    def usual(habit: Column, name: str) -> DataFrame:
        """The value with most attended workouts, of equal ones the smallest."""
        counts = workouts.where(held).groupBy("client_id", habit.alias(name)).agg(F.count("*").alias("times"))
        return counts.groupBy("client_id").agg(F.min(F.struct(-F.col("times"), name))[name].alias(name))

    clients = read_table(spark, root, "gym_clients").select(F.col("user_id").alias("client_id"), "age", "gender")
    return totals.join(usual(weekday_monday1("day"), "weekday"), "client_id", "left").join(
        usual(F.col("trainer_department"), "department"), "client_id", "left").join(clients, "client_id", "left").select(
        "client_id", "age", "gender", "attended", "no_shows", "spent", F.col("weekday").cast("int").alias("weekday"), "department", "gap_days")
