"""Ingest jobs: validate and normalise raw event and invoice rows, drop
exact repeats, quarantine invalid rows with a reason and write clean tables
partitioned by event date.

Each run publishes a complete new version of its table under a fixed name, so
the table holds exactly the rows of its input and nothing is appended twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpulse.functions.columns import collapse_space, safe_ratio, str_clean, utc_day
from sparkpulse.session import path_exists, work_dir
from sparkpulse.sources.sinks import append_new_rows, write_partitioned
from sparkpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, read_table
from sparkpulse.sources.versions import current_version, publish

FEED_COLUMNS = [f.name for f in FEED_ACTIONS.fields]
MESSAGE_COLUMNS = [f.name for f in MESSAGE_ACTIONS.fields]


def _reason(checks: list[tuple[F.Column, str]]) -> F.Column:
    """The first failed check's reason, NULL for a valid row."""
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def tagged_feed(raw: DataFrame, repeats: bool = False) -> DataFrame:
    """Feed rows with the action trimmed and lower-cased, exact repeats once
    unless ``repeats`` is set, ``event_date`` (the UTC date of ``time``) and ``reason``, NULL for a valid row."""
    norm = raw.select(*FEED_COLUMNS).withColumn("action", str_clean("action"))
    norm = norm if repeats else norm.dropDuplicates()
    return norm.withColumns({"event_date": utc_day("time"), "reason": _reason([
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("post_id").isNull(), "missing post_id"),
        (F.col("time").isNull(), "missing time"),
        (~F.coalesce(F.col("action").isin("view", "like"), F.lit(False)), "unknown action"),
    ])})


def tagged_messages(raw: DataFrame) -> DataFrame:
    """Message rows, tagged like feed rows."""
    return raw.select(*MESSAGE_COLUMNS).dropDuplicates().withColumns({"event_date": utc_day("time"), "reason": _reason([
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("receiver_id").isNull(), "missing receiver_id"),
        (F.col("time").isNull(), "missing time"),
    ])})


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason)"""
    return tagged.where("reason IS NULL").drop("reason"), tagged.where("reason IS NOT NULL").drop("event_date")


def ingest(tagged: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publishes tagged rows as the current version of ``table`` in one write,
    split into ``part=clean`` and ``part=quarantine``, and reads the clean ones back."""
    part = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    publish(tagged.withColumn("part", part), table, ["part", *partition_by])
    return clean_rows(tagged.sparkSession, table, tagged.schema)


def clean_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The valid rows of the current version of an ingested table."""
    stored = spark.read.schema(T.StructType([*schema, T.StructField("part", T.StringType())])).parquet(current_version(spark, table))
    return stored.where("part = 'clean'").drop("part", "reason")


FEED_EVENTS_INGEST_SQL = """
SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os, source,
       exp_group, CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
"""


def feed_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated feed events in a table partitioned by event date."""
    return ingest(tagged_feed(read_table(spark, root, "feed_actions")), work_dir(spark, "tables/feed_events"), ["event_date"])


MESSAGE_EVENTS_INGEST_SQL = """
SELECT DISTINCT user_id, receiver_id, time, source, os, country, exp_group,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL
"""


def message_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated messenger events partitioned by event date."""
    return ingest(tagged_messages(read_table(spark, root, "message_actions")), work_dir(spark, "tables/message_events"), ["event_date"])


INVOICE_LINES_INGEST_SQL = """
SELECT invoice_id, trim(stock_code) AS stock_code,
       lower(trim(regexp_replace(description, '\\s+', ' ', 'g'))) AS description, quantity, price,
       price * quantity AS amount, invoice_date, customer_id, country, starts_with(invoice_id, 'C') AS is_cancel
FROM (SELECT DISTINCT * FROM invoice_lines) WHERE price >= 0 AND quantity <> 0
"""


def tagged_invoice_lines(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates().select(
        "invoice_id", F.trim("stock_code").alias("stock_code"),
        F.lower(collapse_space("description")).alias("description"),
        "quantity", "price", (F.col("price") * F.col("quantity")).alias("amount"), "invoice_date",
        "customer_id", "country", F.col("invoice_id").startswith("C").alias("is_cancel"),
        _reason([
            (F.col("price").isNull() | (F.col("price") < 0), "negative or missing price"),
            (F.col("quantity").isNull() | (F.col("quantity") == 0), "zero or missing quantity"),
        ]).alias("reason"))


def invoice_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean invoice lines (trimmed codes, normalised descriptions, flagged
    cancellations); invalid lines are quarantined with a reason."""
    return ingest(tagged_invoice_lines(read_table(spark, root, "invoice_lines")), work_dir(spark, "tables/invoice_lines"))


def daily_kpi_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """KPIs per day from deduplicated feed and message rows."""
    f = feed.groupBy(F.col("event_date").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    m = messages.groupBy(F.col("event_date").alias("day")).agg(
        F.count_distinct("user_id").alias("senders"), F.count(F.lit(1)).alias("msgs"))
    joined = f.join(m, "day", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "day", F.coalesce("dau", zero).alias("dau"), F.coalesce("views", zero).alias("views"),
        F.coalesce("likes", zero).alias("likes"),
        safe_ratio(F.coalesce("likes", zero), F.coalesce("views", zero), 100.0).alias("ctr"),
        F.coalesce("senders", zero).alias("senders"), F.coalesce("msgs", zero).alias("msgs"))


def dated_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that have a time, with their UTC date; unlike ``tagged_feed``
    this keeps rows with an action other than view and like, since their users were active."""
    rows = raw.select(*columns).where("time IS NOT NULL")
    if "action" in columns:
        rows = rows.withColumn("action", str_clean("action"))
    return rows.withColumn("event_date", utc_day("time"))


def upsert_daily_metrics(feed_batch: DataFrame, message_batch: DataFrame, state: str) -> list:
    """Merges one batch into the daily KPI table under ``state``.

    The batch's rows join the event tables (new rows only), then the
    KPIs of exactly the days the batch touches are recomputed from those
    partitions and replace the same days of the KPI table; other days stay.
    Rerunning a batch changes nothing. Returns the touched days."""
    feed, messages = dated_rows(feed_batch, FEED_COLUMNS), dated_rows(message_batch, MESSAGE_COLUMNS)
    days = sorted(set(append_new_rows(feed, f"{state}/feed_events", "event_date"))
                  | set(append_new_rows(messages, f"{state}/message_events", "event_date")))
    if not days:
        return days
    spark = feed_batch.sparkSession

    def read_days(path: str, columns: list[str]) -> DataFrame:
        if path_exists(spark, path):
            return spark.read.parquet(path).where(F.col("event_date").isin(days))
        schema = FEED_ACTIONS if "action" in columns else MESSAGE_ACTIONS
        return spark.createDataFrame([], schema).withColumn("event_date", utc_day("time"))

    kpis = daily_kpi_rows(read_days(f"{state}/feed_events", FEED_COLUMNS),
                          read_days(f"{state}/message_events", MESSAGE_COLUMNS))
    write_partitioned(kpis.withColumn("kpi_day", F.col("day")), f"{state}/daily_kpis", ["kpi_day"])
    return days


def read_daily_metrics(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/daily_kpis").select("day", "dau", "views", "likes", "ctr", "senders", "msgs")


DAILY_METRICS_UPSERT_SQL = """
WITH f AS (SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os,
                  source, exp_group FROM feed_actions WHERE time IS NOT NULL),
fa AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT user_id) AS dau,
              count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1),
ma AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT user_id) AS senders, count(*) AS msgs
       FROM (SELECT DISTINCT * FROM message_actions WHERE time IS NOT NULL) GROUP BY 1)
SELECT coalesce(fa.day, ma.day) AS day, CAST(coalesce(dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE 100.0 * likes / views END AS ctr,
       CAST(coalesce(senders, 0) AS BIGINT) AS senders, CAST(coalesce(msgs, 0) AS BIGINT) AS msgs
FROM fa FULL JOIN ma ON fa.day = ma.day
"""
