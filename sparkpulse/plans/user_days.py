"""Every user's daily activity in feed and messenger together, the base that
reports and experiments read instead of the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import str_clean, utc_day
from sparkpulse.session import work_dir
from sparkpulse.sources.day_tables import read_days, refresh_days
from sparkpulse.sources.tables import read_table

COUNTS = ["views", "likes", "posts", "messages_sent", "messages_received", "users_written", "users_heard"]

USER_DAY_MART_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions), m AS (SELECT DISTINCT * FROM message_actions),
fd AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id,
              count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
              count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes, count(DISTINCT post_id) AS posts
       FROM f GROUP BY 1, 2),
s AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, count(*) AS messages_sent,
             count(DISTINCT receiver_id) AS users_written FROM m GROUP BY 1, 2),
r AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_heard FROM m GROUP BY 1, 2)
SELECT day, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(posts, 0) AS posts,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received,
       coalesce(users_written, 0) AS users_written, coalesce(users_heard, 0) AS users_heard
FROM fd FULL JOIN s USING (day, user_id) FULL JOIN r USING (day, user_id)
WHERE day IS NOT NULL AND user_id IS NOT NULL
"""


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per day and user with a feed row, a message sent or one received.
    The three sides are joined on the key they were grouped by, without another shuffle."""
    day = utc_day("time").alias("day")
    messages = messages.dropDuplicates()
    action = str_clean("action")
    read = feed.dropDuplicates().groupBy(day, "user_id").agg(
        F.count_if(action == "view").alias("views"), F.count_if(action == "like").alias("likes"),
        F.count_distinct("post_id").alias("posts"))
    sent = messages.groupBy(day, "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_written"))
    received = messages.groupBy(day, F.col("receiver_id").alias("__user")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_heard"),
    ).withColumnRenamed("__user", "user_id")
    joined = read.join(sent, ["day", "user_id"], "full").join(received, ["day", "user_id"], "full")
    return joined.where("user_id IS NOT NULL").select("day", "user_id", *COUNTS).fillna(0, COUNTS)


def user_day_mart(spark: SparkSession, root: str) -> DataFrame:
    """Brings the stored table of user days up to date with the events under ``root`` and reads it."""
    table = work_dir(spark, "tables/user_days")
    refresh_days({"feed": read_table(spark, root, "feed_actions"), "messages": read_table(spark, root, "message_actions")},
                 user_days, table)
    return read_days(spark, table).select("day", "user_id", *COUNTS)
