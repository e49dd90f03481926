"""Structured Streaming jobs over event files.

Sources are read with an explicit schema, a bounded number of files per
micro-batch and a checkpoint, so a stopped job resumes where it left off.
Sinks are idempotent: the file sink commits each batch once, and the
``foreachBatch`` writers either append only rows the target does not hold
yet or overwrite partitions keyed by what the batch covers, so replaying a
batch after a failure writes nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpulse.functions.columns import safe_ratio, slot_label, str_clean, time_bucket, utc_day
from sparkpulse.operators import monitoring as MON
from sparkpulse.plans.ingest import split_tagged, tagged_feed
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import append_new_rows, dealt_out, row_key, write_partitioned
from sparkpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from sparkpulse.streaming.keyed_state import DAY, Lapses, SlotPercentiles, keyed_state


HISTORY_DAYS = 8
BUCKETS = ("bucket_start TIMESTAMP, slot STRING, users_feed BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE, "
           "users_msg BIGINT, msgs BIGINT, has_feed BOOLEAN, has_msg BOOLEAN, batch_id INT")
OPEN_EVENTS = "bucket_start TIMESTAMP, side STRING, user_id BIGINT, action STRING, __key_a BIGINT, __key_b BIGINT"
USER_DAYS = "user_id BIGINT, first TIMESTAMP, last TIMESTAMP"


def table_glob(root: str, name: str) -> str:
    """A pattern matching the one file ``<root>/<name>.parquet``; the file
    source watches folders or patterns, not single files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """``files_per_batch`` bounds a micro-batch; without it a batch takes all files that wait."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def stream_dirs(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's checkpoint and outputs, one per source, so a
    rerun resumes from its checkpoint."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return work_dir(spark, f"streams/{job}/{key}")


def run_until_caught_up(writer) -> None:
    """Processes everything available now in micro-batches, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_feed_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Continuous feed ingest into ``table`` partitioned by event date: the
    rules of the batch ingest, repeats dropped across batches, invalid rows
    written to ``quarantine`` under their batch id."""

    def process(df: DataFrame, batch_id: int) -> None:
        clean, bad = split_tagged(tagged_feed(df, repeats=True))
        append_new_rows(clean, table, "event_date")
        write_partitioned(bad.dropDuplicates().withColumn("batch_id", F.lit(batch_id)), quarantine, ["batch_id"])

    raw = read_stream(spark, source, FEED_ACTIONS, files_per_batch)
    run_until_caught_up(raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def stream_daily_active(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Running distinct daily users and distinct rows per day. Each batch
    adds its new distinct rows to a state table partitioned by day and then
    recomputes exactly the days it touched, so late rows of any age count
    and a replay changes nothing."""
    rows_table, days_table = f"{state}/rows", f"{state}/days"

    def process(df: DataFrame, batch_id: int) -> None:
        rows = df.where(F.col("time").isNotNull()).withColumn("event_date", utc_day("time"))
        touched = append_new_rows(rows, rows_table, "event_date")
        if not touched:
            return
        per_day = spark.read.parquet(rows_table).where(F.col("event_date").isin(touched)).groupBy(
            F.col("event_date").alias("day")).agg(
            F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("events"))
        write_partitioned(per_day.withColumn("p_day", F.col("day")), days_table, ["p_day"])

    raw = read_stream(spark, source, FEED_ACTIONS, files_per_batch)
    run_until_caught_up(raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def _side(rows: DataFrame, side: str) -> DataFrame:
    """What buckets need of an event; the two keys stand for all its columns."""
    action = F.col("action") if "action" in rows.columns else F.lit(None).cast("string")
    return rows.select("time", F.lit(side).alias("side"), "user_id", action.alias("action"), *row_key(rows.columns))


def closed_metrics(events: DataFrame, rows: int) -> DataFrame:
    """Six metrics per bucket of about ``rows`` events. They are dealt out by bucket,
    side and user, so that repeats and the rows of a user meet in a single shuffle,
    and no task holds all users of a bucket or grows with the batch."""
    is_feed, is_msg = F.col("side") == "feed", F.col("side") == "msg"
    per_user = dealt_out(events, rows, "bucket_start", "side", "user_id").distinct().groupBy("bucket_start", "side", "user_id").agg(
        F.count_if(is_feed & (F.col("action") == "like")).alias("likes"),
        F.count_if(is_feed & (F.col("action") == "view")).alias("views"),
        F.count_if(is_msg).alias("msgs"))
    return per_user.groupBy("bucket_start").agg(
        F.count_if(is_feed & F.col("user_id").isNotNull()).alias("users_feed"),
        F.sum("likes").alias("likes"), F.sum("views").alias("views"),
        F.count_if(is_msg & F.col("user_id").isNotNull()).alias("users_msg"),
        F.sum("msgs").alias("msgs"), F.bool_or(is_feed).alias("has_feed"), F.bool_or(is_msg).alias("has_msg"),
    ).select("bucket_start", slot_label("bucket_start").alias("slot"), "users_feed", "likes", "views",
             safe_ratio("likes", "views", 100.0).alias("ctr"), "users_msg", "msgs", "has_feed", "has_msg")


def _clock(newest: dict[str, int], lateness: str) -> Column:
    """``lateness`` before the newest event of the slower stream; NULL until both had one."""
    slower = min(newest.values()) if len(newest) == 2 else None
    return F.timestamp_micros(F.lit(slower).cast("long")) - F.expr(f"INTERVAL '{lateness}'")


def run_bucket_metrics(spark: SparkSession, feed_source: str, message_source: str, out: str, checkpoint: str,
                       lateness: str = "1 hour", files_per_batch: int | None = None, minutes: int = 15) -> None:
    """Writes six metrics of every bucket to ``out`` once the bucket closes.

    A clock runs ``lateness`` behind the slower stream. It closes buckets, and
    events that arrive behind it are dropped. From one batch to the next only the
    events of open buckets are kept, in a table beside the checkpoint. Each batch
    writes folders of its own, so a replay after a failure repeats nothing."""
    state = f"{checkpoint}-open"

    def process(df: DataFrame, batch_id: int) -> None:
        def before(table: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{state}/{table}-{batch_id - 1}") if batch_id else spark.createDataFrame([], schema)

        known, kept = before("newest", "side STRING, at BIGINT"), before("events", OPEN_EVENTS)
        past = {r.side: r.at for r in known.collect()}
        new = df.where("time IS NOT NULL").groupBy("side").agg(F.max(F.unix_micros("time")).alias("at"), F.count("*").alias("rows")).collect()
        now = past | {r.side: max(r.at, past.get(r.side, r.at)) for r in new}
        rows = sum(r.rows for r in new) + kept.count()

        in_time = F.col("time").isNotNull() & F.coalesce(F.col("time") > _clock(past, lateness), F.lit(True))
        events = df.where(in_time).select(time_bucket("time", minutes).alias("bucket_start"), *df.drop("time").columns)
        events = events.union(kept)
        closed = F.coalesce(F.col("bucket_start") + F.make_dt_interval(mins=F.lit(minutes)) <= _clock(now, lateness), F.lit(False))
        write_partitioned(closed_metrics(events.where(closed), rows).withColumn("batch_id", F.lit(batch_id)), out, ["batch_id"])
        events.where(~closed).distinct().write.mode("overwrite").parquet(f"{state}/events-{batch_id}")
        spark.createDataFrame([*now.items()], known.schema).coalesce(1).write.mode("overwrite").parquet(f"{state}/newest-{batch_id}")

    feed = read_stream(spark, feed_source, FEED_ACTIONS, files_per_batch).withColumn("action", str_clean("action"))
    messages = read_stream(spark, message_source, MESSAGE_ACTIONS, files_per_batch)
    events = _side(feed, "feed").union(_side(messages, "msg"))
    run_until_caught_up(events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def slot_alerts(buckets: DataFrame, history_days: int = HISTORY_DAYS, k=MON.DEFAULT_K) -> DataFrame:
    """Alerts of a stream of closed buckets: each value against the band of its
    metric and slot over the ``history_days`` dates before it. Spark keeps those
    few values as state of the slot, so no batch reads a history."""
    long = MON.to_long(buckets).select(
        "metric", "slot", F.unix_date(utc_day("bucket_start")).alias("day"), F.unix_micros("bucket_start").alias("at"), F.col("value").cast("double"))
    seen = long.groupBy("metric", "slot").transformWithStateInPandas(
        SlotPercentiles(history_days), SlotPercentiles.COLUMNS, outputMode="append", timeMode="None")
    banded = MON.with_band(seen, k).withColumn("bucket_start", F.timestamp_micros("at"))
    out = banded.where((F.col("value") < F.col("band_low")) | (F.col("value") > F.col("band_high")))
    return out.select("bucket_start", "metric", "value", "median", "band_low", "band_high",
                      F.bround(F.abs(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("value"), F.col("median")))))
                      .cast("long").alias("deviation_pct"))


def run_stream_alerts(spark: SparkSession, feed_source: str, message_source: str, buckets: str, checkpoint: str,
                      outbox: str, lateness: str = "1 hour", files_per_batch: int | None = None) -> None:
    """Tests every newly closed bucket against its seasonal band and writes
    one alert per anomalous metric to the outbox. One stream writes closed
    buckets to the table ``buckets``, a second one follows that table. Outbox
    partitions are keyed by bucket, so a restart repeats none."""

    def process(alerts: DataFrame, batch_id: int) -> None:
        rows = alerts.select(F.lit("stream_alert").alias("kind"),
                             F.date_format("bucket_start", "yyyy-MM-dd'T'HH:mm:ss").alias("run_key"),
                             MON.alert_text(alerts).alias("message"), "bucket_start", "metric", "value", "median",
                             "band_low", "band_high", "deviation_pct")
        write_partitioned(rows, outbox, ["kind", "run_key"])

    run_bucket_metrics(spark, feed_source, message_source, buckets, f"{checkpoint}/buckets", lateness, files_per_batch)
    closed = spark.readStream.schema(BUCKETS).parquet(buckets)
    with keyed_state(spark):
        run_until_caught_up(slot_alerts(closed).writeStream.outputMode("append").foreachBatch(process)
                            .option("checkpointLocation", f"{checkpoint}/alerts"))


def user_days(events: DataFrame) -> DataFrame:
    """The first and last event of each user and UTC day. A busy user's events
    shrink to a row per day before they are shuffled."""
    at = F.unix_micros("time")
    return events.groupBy("user_id", (at - F.pmod(at, F.lit(DAY))).alias("day")).agg(
        F.min("time").alias("first"), F.max("time").alias("last")).drop("day")


def run_lapsed_users(spark: SparkSession, feed_source: str, message_source: str, out: str, checkpoint: str,
                     days: int = 7, lateness: str = "3 days", files_per_batch: int | None = None) -> None:
    """Writes a user to ``out`` when ``days`` days have passed without a feed
    row or sent message of theirs, with the dates of activity since they were
    last reported. The clock is the latest event of both streams, less
    ``lateness``; late rows are never dropped.

    One stream reduces events to the days of each user, in a table beside the
    checkpoint. A second one follows that table and keeps the spells of each user."""
    active = f"{checkpoint}-days"

    def process(df: DataFrame, batch_id: int) -> None:
        user_days(df).write.mode("overwrite").parquet(f"{active}/batch-{batch_id}")

    feed = read_stream(spark, feed_source, FEED_ACTIONS, files_per_batch).select("user_id", "time")
    messages = read_stream(spark, message_source, MESSAGE_ACTIONS, files_per_batch).select("user_id", "time")
    events = feed.union(messages).where("user_id IS NOT NULL AND time IS NOT NULL")
    run_until_caught_up(events.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/days"))

    # as plain numbers the times move the clock, but are not compared with it
    seen = spark.readStream.schema(USER_DAYS).parquet(f"{active}/batch-*").withWatermark("last", lateness).select(
        "user_id", F.unix_micros("first").alias("first"), F.unix_micros("last").alias("last"))
    lapsed = seen.groupBy("user_id").transformWithState(Lapses(days), Lapses.COLUMNS, outputMode="append", timeMode="EventTime")
    with keyed_state(spark):
        run_until_caught_up(lapsed.withColumn("last_seen", F.timestamp_micros("last_seen")).writeStream.format("parquet")
                            .outputMode("append").option("checkpointLocation", f"{checkpoint}/lapses").option("path", out))
