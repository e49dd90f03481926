"""Streaming jobs bound to a folder of tables: each table is read as a
stream of its files, processed until caught up, and the job's output table
is returned. Checkpoints and outputs live in a stable folder per source, so
running a job again resumes from its checkpoint instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.plans.ingest import FEED_COLUMNS
from sparkpulse.session import path_exists
from sparkpulse.streaming import jobs as S


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Feed events ingested from a stream, exactly once across restarts."""
    source = S.table_glob(root, "feed_actions")
    base = S.stream_dirs(spark, "feed_ingest", source)
    S.stream_feed_ingest(spark, source, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(*FEED_COLUMNS, "event_date")


STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT DISTINCT * FROM feed_actions) WHERE time IS NOT NULL GROUP BY 1
"""


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct users and distinct rows per day, final values."""
    source = S.table_glob(root, "feed_actions")
    base = S.stream_dirs(spark, "daily_active", source)
    S.stream_daily_active(spark, source, f"{base}/state", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/state/days").select("day", "dau", "events")


def stream_bucket_metrics(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """15-minute metrics, written as buckets close."""
    feed, msgs = S.table_glob(root, "feed_actions"), S.table_glob(root, "message_actions")
    base = S.stream_dirs(spark, "closed_buckets", feed + msgs)
    S.run_bucket_metrics(spark, feed, msgs, f"{base}/out", f"{base}/checkpoint", lateness)
    return spark.read.schema(S.BUCKETS).parquet(f"{base}/out").drop("has_feed", "has_msg", "batch_id")


def stream_alerts(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    """Alerts of each newly closed bucket against its seasonal band."""
    feed, msgs = S.table_glob(root, "feed_actions"), S.table_glob(root, "message_actions")
    base = S.stream_dirs(spark, "closed_bucket_alerts", feed + msgs)
    outbox = f"{base}/outbox"
    S.run_stream_alerts(spark, feed, msgs, f"{base}/buckets", f"{base}/checkpoint", outbox, lateness)
    cols = ["bucket_start", "metric", "value", "median", "band_low", "band_high", "deviation_pct", "message"]
    if not path_exists(spark, outbox):
        return spark.createDataFrame([], "bucket_start timestamp, metric string, value double, median double, "
                                         "band_low double, band_high double, deviation_pct bigint, message string")
    return spark.read.parquet(outbox).where(F.col("kind") == "stream_alert").select(*cols)


STREAM_LAPSED_USERS_SQL = """
WITH a AS (SELECT user_id, time FROM feed_actions UNION SELECT user_id, time FROM message_actions),
g AS (SELECT *, lead(time) OVER w AS next, lag(time) OVER w AS prev FROM a WINDOW w AS (PARTITION BY user_id ORDER BY time)),
s AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR time > prev + INTERVAL 168 HOUR) OVER (PARTITION BY user_id ORDER BY time) AS spell FROM g)
SELECT user_id, max(time) AS last_seen, count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days
FROM s GROUP BY user_id, spell HAVING max(time) + INTERVAL 240 HOUR <= (SELECT max(time) FROM a)
"""


def stream_lapsed_users(spark: SparkSession, root: str) -> DataFrame:
    """Users without any activity for seven days, each time it happens."""
    feed, msgs = S.table_glob(root, "feed_actions"), S.table_glob(root, "message_actions")
    base = S.stream_dirs(spark, "lapsed_users_by_day", feed + msgs)
    S.run_lapsed_users(spark, feed, msgs, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema("user_id BIGINT, last_seen TIMESTAMP, active_days BIGINT").parquet(f"{base}/out")
