"""How people use the feed: sessions per day, and which habits go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpulse.functions.columns import str_clean, utc_day
from sparkpulse.operators.distributions import correlation_matrix
from sparkpulse.operators.ranking import exact_quantiles
from sparkpulse.sources.sinks import dealt_out
from sparkpulse.sources.tables import read_table

SESSION_GAP_MINUTES = 30
MEASURES = ["views", "likes", "posts", "active_days", "messages_sent"]


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, repeats: bool = True) -> DataFrame:
    """``started``, ``ended`` and ``events`` of each session of each ``user_id``.

    A pause of more than ``gap_minutes`` between two rows ends a session. Rows
    are first joined to pieces within hours, so even a user with a tenth of
    all rows brings only a few pieces an hour to the step that follows users
    through time. Rows without a ``time`` belong to no session. Unless ``repeats``
    is set, rows identical in all columns count once.
    """
    pause = F.make_dt_interval(mins=F.lit(gap_minutes))

    def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started", "ended")
        is_new = F.col("started") - F.lag("ended").over(order) > pause
        return rows.withColumn("_new", F.coalesce(is_new, F.lit(True)).cast("int")).withColumn("_part", F.sum("_new").over(order))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        return numbered(rows, keys).groupBy(*keys, "_part").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"))

    count = events.count()
    rows = dealt_out(events.where("time is not null").withColumn("_hour", F.date_trunc("hour", "time")), count, "user_id", "_hour")
    rows = rows if repeats else rows.dropDuplicates()
    moments = rows.groupBy("user_id", "_hour", F.col("time").alias("started")).agg(F.count("*").alias("events"))
    pieces = joined(moments.withColumn("ended", F.col("started")), ["user_id", "_hour"]).drop("_part", "_hour")
    return joined(dealt_out(pieces, count, "user_id"), ["user_id"]).drop("_part")


FEED_SESSION_REPORT_SQL = """
WITH r AS (SELECT user_id, time, time - lag(time) OVER w > INTERVAL 30 MINUTE AS pause
           FROM (SELECT DISTINCT * FROM feed_actions) WINDOW w AS (PARTITION BY user_id ORDER BY time)),
n AS (SELECT user_id, time, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY time) AS part FROM r),
s AS (SELECT user_id, min(time) AS started, (epoch(max(time)) - epoch(min(time))) / 60 AS minutes, count(*) AS events
      FROM n GROUP BY user_id, part)
SELECT CAST(timezone('UTC', started) AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(events) AS BIGINT) AS events, avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS median_minutes
FROM s GROUP BY 1
"""


def feed_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that start on each day: how many, by how many users, with how
    many events, and how long they last."""
    minutes = (F.unix_micros("ended") - F.unix_micros("started")) / 60_000_000
    found = sessions(read_table(spark, root, "feed_actions"), repeats=False).select(
        utc_day("started").alias("day"), "user_id", "events", minutes.alias("minutes"))
    # per user first, where a user's sessions already are
    per_user = found.groupBy("user_id", "day").agg(F.count("*").alias("sessions"), F.sum("events").alias("events"), F.sum("minutes").alias("minutes"))
    days = per_user.groupBy("day").agg(
        F.sum("sessions").alias("sessions"), F.count("user_id").alias("users"), F.sum("events").alias("events"),
        (F.sum("minutes") / F.sum("sessions")).alias("mean_minutes"))
    return days.join(exact_quantiles(found, "minutes", [0.5], ["day"], ["median_minutes"]).drop("n"), "day")


def user_measures(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user of the feed with the counts in ``MEASURES``."""
    action = str_clean("action")
    # by user and post, so that a busy user's rows are spread until they are counted
    count = feed.count()
    rows = dealt_out(feed, count, "user_id", "post_id").dropDuplicates()
    per_post = rows.groupBy("user_id", "post_id").agg(
        F.count_if(action == "view").alias("views"), F.count_if(action == "like").alias("likes"))
    users = per_post.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.count("post_id").alias("posts"))
    user_days = dealt_out(feed.select("user_id", utc_day("time").alias("day")), count, "user_id", "day").distinct()
    active = user_days.groupBy("user_id").agg(F.count("day").alias("active_days"))
    sent = dealt_out(messages, messages.count(), "user_id", "receiver_id").dropDuplicates().groupBy("user_id").agg(
        F.count("*").alias("messages_sent"))
    # a null user is one of the users, but has no messages
    same = users.user_id.eqNullSafe(active.user_id)
    return users.join(active, same).drop(active.user_id).join(sent, "user_id", "left").fillna(0, ["messages_sent"])


USER_ACTIVITY_CORRELATIONS_SQL = """
WITH f AS (SELECT user_id, count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
                  count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes, count(DISTINCT post_id) AS posts,
                  count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY user_id),
m AS (SELECT user_id, count(*) AS messages_sent FROM (SELECT DISTINCT * FROM message_actions) GROUP BY user_id),
u AS (SELECT row_number() OVER () AS id, views, likes, posts, active_days, coalesce(messages_sent, 0) AS messages_sent
      FROM f LEFT JOIN m USING (user_id)),
long AS (UNPIVOT u ON views, likes, posts, active_days, messages_sent INTO NAME measure VALUE v),
ranked AS (SELECT id, measure, CAST(v AS DOUBLE) AS v,
                  rank() OVER (PARTITION BY measure ORDER BY v) + (count(*) OVER (PARTITION BY measure, v) - 1) / 2 AS r FROM long),
both_ways AS (SELECT 'pearson' AS method, id, measure, v FROM ranked UNION ALL SELECT 'spearman', id, measure, r FROM ranked)
SELECT method, a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
FROM both_ways a JOIN both_ways b USING (method, id) GROUP BY ALL
"""


def user_activity_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlations between the activity measures of users."""
    users = user_measures(read_table(spark, root, "feed_actions"), read_table(spark, root, "message_actions"))
    return correlation_matrix(users, MEASURES).withColumnsRenamed({"a": "measure_a", "b": "measure_b"})
