"""Alert jobs: 15-minute metrics of the feed and messenger tested against
seasonal bands built from the previous eight days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import str_clean, utc_day
from sparkpulse.operators import monitoring as MON
from sparkpulse.operators.metrics import as_timestamp, ts_lit
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import outbox_rows, write_outbox
from sparkpulse.sources.tables import read_table

ALERT_AS_OF = "2024-06-30 18:07:00"
HISTORY_DAYS = 8


def _clock(as_of: str, history_days: int):
    now = as_timestamp(as_of)
    today = dt.datetime(now.year, now.month, now.day)
    return now, today, today - dt.timedelta(days=history_days), MON.floor_minutes(now)


def _metrics_since(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bucket metrics for rows with time in [start, end); the range reaches the
    Parquet scans as pushed filters."""
    rng = (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))
    feed = read_table(spark, root, "feed_actions").where(rng)
    messages = read_table(spark, root, "message_actions").where(rng)
    return MON.bucket_metrics(feed, messages)


BUCKET_METRICS_15MIN_SQL = """
WITH f AS (SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os,
                  source, exp_group FROM feed_actions),
fb AS (SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS b, count(DISTINCT user_id) AS users_feed,
              count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
       FROM f GROUP BY 1),
mb AS (SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS b, count(DISTINCT user_id) AS users_msg,
              count(*) AS msgs FROM (SELECT DISTINCT * FROM message_actions) GROUP BY 1)
SELECT coalesce(fb.b, mb.b) AS bucket_start, strftime(timezone('UTC', coalesce(fb.b, mb.b)), '%H:%M') AS slot,
  CAST(coalesce(users_feed, 0) AS BIGINT) AS users_feed, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
  CAST(coalesce(views, 0) AS BIGINT) AS views,
  CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE 100.0 * likes / views END AS ctr,
  CAST(coalesce(users_msg, 0) AS BIGINT) AS users_msg, CAST(coalesce(msgs, 0) AS BIGINT) AS msgs
FROM fb FULL JOIN mb ON fb.b = mb.b
"""


def bucket_metrics_15min(spark: SparkSession, root: str) -> DataFrame:
    """Six activity metrics per 15-minute bucket over the whole tables."""
    feed = read_table(spark, root, "feed_actions")
    messages = read_table(spark, root, "message_actions")
    return MON.bucket_metrics(feed, messages).drop("has_feed", "has_msg")


_LONG_SQL = BUCKET_METRICS_15MIN_SQL.replace(
    "SELECT coalesce(fb.b, mb.b) AS bucket_start",
    "SELECT fb.b IS NOT NULL AS has_feed, mb.b IS NOT NULL AS has_msg, coalesce(fb.b, mb.b) AS bucket_start",
)

SEASONAL_BASELINE_SQL = f"""
WITH w AS ({_LONG_SQL}),
long AS (
  SELECT bucket_start, slot, 'users_feed' AS metric, CAST(users_feed AS DOUBLE) AS value FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'likes', likes FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'views', views FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'ctr', ctr FROM w WHERE has_feed AND ctr IS NOT NULL
  UNION ALL SELECT bucket_start, slot, 'users_msg', users_msg FROM w WHERE has_msg
  UNION ALL SELECT bucket_start, slot, 'msgs', msgs FROM w WHERE has_msg
)
SELECT metric, slot, quantile_cont(value, 0.1) AS lower, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.9) AS upper, CAST(count(value) AS BIGINT) AS n_days
FROM long
WHERE bucket_start >= TIMESTAMPTZ '2024-06-22 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2024-06-30 00:00:00+00'
GROUP BY metric, slot
"""


def _baseline(spark: SparkSession, root: str, as_of: str, history_days: int):
    now, today, start, cutoff = _clock(as_of, history_days)
    metrics = _metrics_since(spark, root, start, cutoff)
    long = MON.to_long(metrics)
    return long, MON.seasonal_baseline(long, start, today), today, cutoff


def seasonal_baseline(spark: SparkSession, root: str, as_of: str = ALERT_AS_OF, history_days: int = HISTORY_DAYS) -> DataFrame:
    """10th, 50th and 90th percentiles per metric and slot over the previous
    ``history_days`` days."""
    return _baseline(spark, root, as_of, history_days)[1]


def _today_values(long: DataFrame, today: dt.datetime, cutoff: dt.datetime) -> DataFrame:
    return long.where((F.col("bucket_start") >= ts_lit(today)) & (F.col("bucket_start") < ts_lit(cutoff)))


ANOMALY_BANDS_SQL = f"""
WITH w AS ({_LONG_SQL}),
long AS (
  SELECT bucket_start, slot, 'users_feed' AS metric, CAST(users_feed AS DOUBLE) AS value FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'likes', likes FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'views', views FROM w WHERE has_feed
  UNION ALL SELECT bucket_start, slot, 'ctr', ctr FROM w WHERE has_feed AND ctr IS NOT NULL
  UNION ALL SELECT bucket_start, slot, 'users_msg', users_msg FROM w WHERE has_msg
  UNION ALL SELECT bucket_start, slot, 'msgs', msgs FROM w WHERE has_msg
),
base AS (
  SELECT metric, slot, quantile_cont(value, 0.1) AS lower, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.9) AS upper
  FROM long
  WHERE bucket_start >= TIMESTAMPTZ '2024-06-22 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2024-06-30 00:00:00+00'
  GROUP BY metric, slot
),
banded AS (
  SELECT *, CASE WHEN metric IN ('likes', 'views') THEN 1.5 ELSE 3.0 END AS k FROM base
),
today AS (
  SELECT metric, slot, value FROM long
  WHERE bucket_start >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2024-06-30 18:00:00+00'
)
SELECT b.metric, b.slot, lower, median, upper, k, lower - k * (upper - lower) AS band_low,
       upper + k * (upper - lower) AS band_high, t.value,
       CASE WHEN t.value IS NULL THEN NULL
            ELSE t.value < lower - k * (upper - lower) OR t.value > upper + k * (upper - lower) END AS is_anomaly
FROM banded b LEFT JOIN today t ON b.metric = t.metric AND b.slot = t.slot
"""


def anomaly_bands(spark: SparkSession, root: str, as_of: str = ALERT_AS_OF, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Widened percentile bands per metric and slot beside today's closed
    bucket values."""
    long, baseline, today, cutoff = _baseline(spark, root, as_of, history_days)
    return MON.anomaly_bands(baseline, _today_values(long, today, cutoff))


ANOMALY_ALERT_RUN_SQL = ANOMALY_BANDS_SQL.split("SELECT b.metric, b.slot")[0].replace(
    "today AS (\n  SELECT metric, slot, value FROM long",
    "today AS (\n  SELECT bucket_start, metric, slot, value FROM long",
) + """, latest AS (SELECT max(bucket_start) AS m FROM today)
SELECT t.bucket_start, t.metric, t.value, b.median,
       lower - k * (upper - lower) AS band_low, upper + k * (upper - lower) AS band_high,
       CAST(CASE WHEN median = 0 THEN NULL ELSE round_even(abs(100 * (1 - t.value / median)), 0) END AS BIGINT)
         AS deviation_pct
FROM today t JOIN latest ON t.bucket_start = latest.m
JOIN banded b ON b.metric = t.metric AND b.slot = t.slot
WHERE t.value < lower - k * (upper - lower) OR t.value > upper + k * (upper - lower)
"""


def anomaly_alert_run(spark: SparkSession, root: str, as_of: str = ALERT_AS_OF, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Tests the latest closed bucket of today and publishes one alert per
    anomalous metric; the outbox partition is keyed by ``as_of``, so a rerun
    replaces its alerts instead of repeating them."""
    long, baseline, today, cutoff = _baseline(spark, root, as_of, history_days)
    todays = _today_values(long, today, cutoff)
    alerts = MON.detect_latest(todays, MON.with_band(baseline)).cache()
    run_key = as_timestamp(as_of).strftime("%Y-%m-%dT%H:%M:%S")
    write_outbox(outbox_rows(alerts, "anomaly_alert", run_key, MON.alert_text(alerts)), work_dir(spark, "outbox"))
    return alerts


def outage_zero_fill_alerts(spark: SparkSession, root: str, as_of: str = ALERT_AS_OF, history_days: int = HISTORY_DAYS) -> DataFrame:
    """As ``anomaly_bands``, but every bucket of the history and of today's
    closed part exists, empty sides counting as zero, so a total outage in a
    closed bucket raises alerts."""
    now, today, start, cutoff = _clock(as_of, history_days)
    metrics = MON.zero_filled(spark, _metrics_since(spark, root, start, cutoff), start, cutoff)
    long = MON.to_long(metrics)
    baseline = MON.with_band(MON.seasonal_baseline(long, start, today))
    todays = _today_values(MON.to_long(metrics, keep_null=True), today, cutoff)
    tested = todays.join(baseline, ["metric", "slot"], "left")
    return tested.select(
        "metric", "bucket_start", "band_low", "band_high", "value",
        MON.outside(F.col("value"), F.col("band_low"), F.col("band_high")).alias("is_anomaly"),
    )


ALERT_THRESHOLD_BACKTEST_SQL = f"""
WITH w AS ({_LONG_SQL}),
long AS (
  SELECT CAST(timezone('UTC', bucket_start) AS DATE) AS day, slot, metric, value FROM (
    SELECT bucket_start, slot, 'users_feed' AS metric, CAST(users_feed AS DOUBLE) AS value FROM w WHERE has_feed
    UNION ALL SELECT bucket_start, slot, 'likes', likes FROM w WHERE has_feed
    UNION ALL SELECT bucket_start, slot, 'views', views FROM w WHERE has_feed
    UNION ALL SELECT bucket_start, slot, 'ctr', ctr FROM w WHERE has_feed AND ctr IS NOT NULL
    UNION ALL SELECT bucket_start, slot, 'users_msg', users_msg FROM w WHERE has_msg
    UNION ALL SELECT bucket_start, slot, 'msgs', msgs FROM w WHERE has_msg)
),
tested AS (
  SELECT t.metric, t.day, t.value, quantile_cont(h.value, 0.1) AS lower, quantile_cont(h.value, 0.9) AS upper
  FROM long t JOIN long h ON h.metric = t.metric AND h.slot = t.slot AND h.day BETWEEN t.day - 8 AND t.day - 1
  WHERE t.day >= (SELECT min(day) FROM long) + 8 GROUP BY t.metric, t.slot, t.day, t.value
),
judged AS (
  SELECT metric, k, day, value < lower - k * (upper - lower) - 1e-9 OR value > upper + k * (upper - lower) + 1e-9 AS alert
  FROM tested, (VALUES (1.5), (3.0)) ks(k)
)
SELECT metric, CAST(k AS DOUBLE) AS k, count(j.day) AS buckets, count(*) FILTER (WHERE alert) AS alerts,
       count(DISTINCT j.day) FILTER (WHERE alert) AS days_alerted
FROM (SELECT unnest(['users_feed', 'likes', 'views', 'ctr', 'users_msg', 'msgs']) AS metric) CROSS JOIN (VALUES (1.5), (3.0)) ks(k)
LEFT JOIN judged j USING (metric, k) GROUP BY metric, k
"""


def alert_threshold_backtest(spark: SparkSession, root: str, factors: tuple[float, ...] = (1.5, 3.0)) -> DataFrame:
    """How many alerts each band width would have raised over the whole history."""
    feed, messages = read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions")
    first = F.least(*[t.select(F.min(utc_day("time"))).scalar() for t in (feed, messages)])
    return MON.backtest(MON.to_long(MON.bucket_metrics(feed, messages)), first, factors, HISTORY_DAYS)


ALERT_SLICE_BREAKDOWN_SQL = """
WITH e AS (SELECT lower(trim(action)) || 's' AS metric, time, country, os, source, exp_group FROM (SELECT DISTINCT * FROM feed_actions)
           UNION ALL SELECT 'msgs', time, country, os, source, exp_group FROM (SELECT DISTINCT * FROM message_actions)),
b AS (SELECT max(time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS start FROM e
      WHERE time >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-30 18:00:00+00'),
n AS (SELECT e.*, date_diff('day', CAST(timezone('UTC', time) AS DATE), CAST(start AS DATE)) AS ago FROM e, b
      WHERE CAST(time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS TIME) = CAST(start AS TIME) AND metric IN ('views', 'likes', 'msgs')),
s AS (UNPIVOT (SELECT metric, ago, country, os, source, CAST(exp_group AS VARCHAR) AS exp_group FROM n WHERE ago BETWEEN 0 AND 8)
      ON country, os, source, exp_group INTO NAME dimension VALUE slice)
SELECT metric, dimension, slice, count(*) FILTER (WHERE ago = 0) AS value, count(*) FILTER (WHERE ago > 0) / 8 AS expected, value - expected AS change
FROM s GROUP BY ALL
"""
SLICES = ("country", "os", "source", "exp_group")


def alert_slice_breakdown(spark: SparkSession, root: str, as_of: str = ALERT_AS_OF, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Which countries, systems, sources and groups make the latest closed
    bucket differ from the same quarter of an hour on the days before."""
    _, today, start, cutoff = _clock(as_of, history_days)
    recent = (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(cutoff))
    feed = read_table(spark, root, "feed_actions").where(recent).dropDuplicates()
    messages = read_table(spark, root, "message_actions").where(recent).dropDuplicates()
    action = str_clean("action")
    metric = F.when(action == "view", "views").when(action == "like", "likes")
    dimensions = [F.col(c).cast("string").alias(c) for c in SLICES]
    events = feed.select("time", metric.alias("metric"), *dimensions).union(messages.select("time", F.lit("msgs").alias("metric"), *dimensions))

    latest = events.where(F.col("time") >= ts_lit(today)).agg(F.max(F.unix_seconds("time"))).scalar()
    bucket = latest - latest % 900
    age = bucket + 900 - F.unix_seconds("time")  # the bucket and its like before it begin whole days apart
    near = events.where("metric IS NOT NULL").withColumn("age", age).where("age > 0 AND (age - 1) % 86400 < 900")
    sliced = near.select("metric", "age", F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("slice")) for c in SLICES])))
    counts = sliced.where("slice IS NOT NULL").groupBy("metric", "dimension", "slice").agg(
        F.count_if(F.col("age") <= 900).alias("value"), (F.count_if(F.col("age") > 900) / history_days).alias("expected"))
    return counts.withColumn("change", F.col("value") - F.col("expected"))
