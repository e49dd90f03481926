"""Seasonal anomaly detection on 15-minute activity metrics.

The pipeline is one lazy plan: bucket metrics, a long (bucket, metric,
value) table, per (metric, time-of-day slot) percentiles over the previous
days, a widened band, and the values of today's closed buckets tested
against it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpulse.functions.columns import safe_ratio, slot_label, str_clean, time_bucket, utc_day
from sparkpulse.operators.metrics import ts_lit

FEED_METRICS = ("users_feed", "likes", "views", "ctr")
MESSAGE_METRICS = ("users_msg", "msgs")
METRICS = FEED_METRICS + MESSAGE_METRICS

# Band widening factor per metric: likes and views vary more, so their band is
# widened less before an alert is raised.
DEFAULT_K = {"users_feed": 3.0, "likes": 1.5, "views": 1.5, "ctr": 3.0, "users_msg": 3.0, "msgs": 3.0}


def floor_minutes(ts: dt.datetime, minutes: int = 15) -> dt.datetime:
    return ts.replace(minute=ts.minute - ts.minute % minutes, second=0, microsecond=0)


def bucket_metrics(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Six metrics per bucket that has a row in either table, with flags
    ``has_feed`` and ``has_msg`` telling which side had rows.

    Feed rows are normalised and deduplicated, message rows deduplicated.
    Each side is aggregated on its own (partial aggregation keeps the
    shuffle to one row per bucket and task) and the two small results are
    joined on the bucket.
    """
    f = feed.select("user_id", "post_id", str_clean("action").alias("action"), "time", "gender", "age",
                    "country", "city", "os", "source", "exp_group").dropDuplicates()
    fa = f.groupBy(time_bucket("time", minutes).alias("bucket_start")).agg(
        F.count_distinct("user_id").alias("users_feed"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    ).withColumn("has_feed", F.lit(True))
    ma = messages.dropDuplicates().groupBy(time_bucket("time", minutes).alias("bucket_start")).agg(
        F.count_distinct("user_id").alias("users_msg"),
        F.count(F.lit(1)).alias("msgs"),
    ).withColumn("has_msg", F.lit(True))
    joined = fa.join(ma, "bucket_start", "full")
    return finish_metrics(joined)


def finish_metrics(joined: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return joined.select(
        "bucket_start",
        slot_label("bucket_start").alias("slot"),
        F.coalesce("users_feed", zero).alias("users_feed"),
        F.coalesce("likes", zero).alias("likes"),
        F.coalesce("views", zero).alias("views"),
        safe_ratio(F.coalesce("likes", zero), F.coalesce("views", zero), 100.0).alias("ctr"),
        F.coalesce("users_msg", zero).alias("users_msg"),
        F.coalesce("msgs", zero).alias("msgs"),
        F.coalesce("has_feed", F.lit(False)).alias("has_feed"),
        F.coalesce("has_msg", F.lit(False)).alias("has_msg"),
    )


def zero_filled(spark: SparkSession, metrics: DataFrame, start: dt.datetime, end: dt.datetime, minutes: int = 15) -> DataFrame:
    """Every bucket in [start, end) present; empty sides give zero counts
    (and NULL ctr) that take part in the percentiles."""
    n = int((end - start).total_seconds() // (minutes * 60))
    grid = spark.range(max(n, 0)).select(
        (ts_lit(start) + F.make_interval(mins=(F.col("id") * minutes).cast("int"))).alias("bucket_start"))
    joined = grid.join(metrics.drop("slot", "ctr", "has_feed", "has_msg"), "bucket_start", "left")
    return finish_metrics(joined.withColumn("has_feed", F.lit(True)).withColumn("has_msg", F.lit(True)))


def to_long(metrics: DataFrame, keep_null: bool = False) -> DataFrame:
    """(bucket_start, slot, metric, value): feed metrics only where the bucket
    had feed rows, message metrics only where it had message rows; a NULL
    ctr is dropped unless ``keep_null`` is set."""
    entries = [
        F.when(F.col("has_feed"), F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
        for m in FEED_METRICS
    ] + [
        F.when(F.col("has_msg"), F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
        for m in MESSAGE_METRICS
    ]
    return (metrics.select("bucket_start", "slot", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull() & (F.lit(keep_null) | F.col("e.value").isNotNull()))
            .select("bucket_start", "slot", "e.metric", "e.value"))


def seasonal_baseline(long: DataFrame, start: dt.datetime, end: dt.datetime, probs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per (metric, slot): interpolated percentiles of the values of buckets
    starting in [start, end). A slot holds one value per day, so the exact
    ``percentile`` aggregate keeps only a handful of values per group."""
    hist = long.where((F.col("bucket_start") >= ts_lit(start)) & (F.col("bucket_start") < ts_lit(end)))
    q = F.percentile("value", F.array(*[F.lit(p) for p in probs]))
    return hist.groupBy("metric", "slot").agg(q.alias("q"), F.count("value").alias("n_days")).select(
        "metric", "slot",
        F.col("q")[0].alias("lower"), F.col("q")[1].alias("median"), F.col("q")[2].alias("upper"),
        "n_days",
    )


def backtest(long: DataFrame, first_day: Column, factors: Sequence[float], history_days: int = 8) -> DataFrame:
    """How often each metric would have left its band, for several band widths.

    Each value is tested against the 10th and 90th percentiles of its slot on
    the ``history_days`` dates before it, from the day on that has so many
    dates behind ``first_day``. Returns every metric and ``k`` with the tested
    ``buckets``, the ``alerts`` and the ``days_alerted``. A window holds one
    value per date, however many events a bucket has.
    """
    slot = Window.partitionBy("metric", "slot").orderBy("day").rangeBetween(-history_days, -1)
    # numbers of days since 1970 give the window its range
    banded = long.withColumn("day", F.unix_date(utc_day("bucket_start"))).select(
        "metric", "day", "value", F.percentile("value", F.lit(0.1)).over(slot).alias("lower"),
        F.percentile("value", F.lit(0.9)).over(slot).alias("upper"))
    tested = banded.where(F.col("lower").isNotNull() & (F.col("day") >= F.unix_date(first_day) + history_days))
    widths = F.explode(F.array(*[F.lit(float(k)) for k in factors])).alias("k")
    margin = F.col("k") * (F.col("upper") - F.col("lower")) + 1e-9
    alert = (F.col("value") < F.col("lower") - margin) | (F.col("value") > F.col("upper") + margin)
    counts = tested.select("*", widths).groupBy("metric", "k").agg(
        F.count("*").alias("buckets"), F.count_if(alert).alias("alerts"),
        F.count_distinct(F.when(alert, F.col("day"))).alias("days_alerted"))
    grid = long.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric")).select("metric", widths)
    return grid.join(counts, ["metric", "k"], "left").fillna(0)


def k_column(k: Mapping[str, float]) -> F.Column:
    expr = None
    for metric, factor in k.items():
        expr = (F.when if expr is None else expr.when)(F.col("metric") == metric, F.lit(float(factor)))
    return expr.otherwise(F.lit(None).cast("double"))


def with_band(baseline: DataFrame, k: Mapping[str, float] = DEFAULT_K) -> DataFrame:
    w = F.col("upper") - F.col("lower")
    return baseline.withColumn("k", k_column(k)).withColumn(
        "band_low", F.col("lower") - F.col("k") * w).withColumn("band_high", F.col("upper") + F.col("k") * w)


def outside(value: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """True strictly outside [low, high], false inside, NULL without a value."""
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise((value < low) | (value > high))


def anomaly_bands(baseline: DataFrame, today: DataFrame, k: Mapping[str, float] = DEFAULT_K) -> DataFrame:
    """Each (metric, slot) band beside today's value at that slot (NULL for
    future slots or a side without rows)."""
    banded = with_band(baseline, k)
    vals = today.select("metric", "slot", "value")
    return banded.join(vals, ["metric", "slot"], "left").select(
        "metric", "slot", "lower", "median", "upper", "k", "band_low", "band_high", "value",
        outside(F.col("value"), F.col("band_low"), F.col("band_high")).alias("is_anomaly"),
    )


def detect_latest(today_long: DataFrame, banded: DataFrame) -> DataFrame:
    """Alerts of the latest bucket of ``today_long``: metrics strictly outside
    their band, with the rounded percentage deviation from the median."""
    latest = today_long.agg(F.max("bucket_start").alias("latest"))
    at_latest = today_long.join(F.broadcast(latest), F.col("bucket_start") == F.col("latest")).drop("latest")
    tested = at_latest.join(banded.select("metric", "slot", "median", "band_low", "band_high"), ["metric", "slot"])
    return tested.where((F.col("value") < F.col("band_low")) | (F.col("value") > F.col("band_high"))).select(
        "bucket_start", "metric", "value", "median", "band_low", "band_high",
        F.bround(F.abs(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("value"), F.col("median")))))
        .cast("long").alias("deviation_pct"),
    )


def alert_text(alerts: DataFrame) -> F.Column:
    return F.format_string(
        "Metric %s in bucket %s: value %s, deviation %s%% from the median %s (band %s to %s)",
        F.col("metric"), F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
        F.format_number("value", 2), F.coalesce(F.col("deviation_pct").cast("string"), F.lit("n/a")),
        F.format_number("median", 2), F.format_number("band_low", 2), F.format_number("band_high", 2),
    )
