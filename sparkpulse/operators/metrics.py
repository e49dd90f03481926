"""Engagement metrics over feed and messenger event logs: daily KPIs, audience
splits, rolling distinct users, first appearances and top entities."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpulse.functions.columns import safe_ratio, str_clean, utc_day


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")).date()


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def ts_lit(value: dt.datetime | dt.date) -> F.Column:
    """A UTC timestamp literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def normalise_actions(feed: DataFrame) -> DataFrame:
    """Feed rows with ``action`` trimmed and lower-cased, exact repeats kept once."""
    return feed.withColumn("action", str_clean("action")).dropDuplicates()


def between_days(df: DataFrame, ts: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose timestamp lies on a UTC day in [first_day, last_day]; written
    as a half-open range on the raw column so it reaches the Parquet scan."""
    return df.where((F.col(ts) >= ts_lit(first_day)) & (F.col(ts) < ts_lit(last_day + dt.timedelta(days=1))))


def calendar(spark: SparkSession, first_day: dt.date, last_day: dt.date, name: str = "day") -> DataFrame:
    """One row per date in [first_day, last_day]."""
    n = (last_day - first_day).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(name))


def data_calendar(df: DataFrame, day_col: str, name: str = "day") -> DataFrame:
    """One row per date from the first to the last value of ``day_col``."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias(name))


def daily_kpis(feed: DataFrame, first_day: dt.date, last_day: dt.date, ctr_scale: float = 100.0) -> DataFrame:
    """Per UTC day in [first_day, last_day], also days without rows: distinct
    users, views, likes and ``ctr = scale * likes / views``.

    ``feed`` must already be normalised (see ``normalise_actions``)."""
    rows = between_days(feed, "time", first_day, last_day).withColumn("day", utc_day("time"))
    per_day = rows.groupBy("day").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    days = calendar(feed.sparkSession, first_day, last_day)
    return days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        safe_ratio(F.coalesce("likes", F.lit(0)), F.coalesce("views", F.lit(0)), ctr_scale).alias("ctr"),
    )


def messenger_members(messages: DataFrame) -> DataFrame:
    """Distinct ids that ever sent a message; deduplicated before any join."""
    return messages.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def user_days(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct (user, UTC day, extra...) of the feed."""
    return feed.select("user_id", utc_day("time").alias("day"), *extra).distinct()


def with_audience(active: DataFrame, members: DataFrame) -> DataFrame:
    """Adds ``audience``: ``feed_and_messenger`` for users in ``members``,
    else ``feed_only``. A left join to the deduplicated member ids."""
    flagged = members.select("user_id", F.lit(True).alias("__member"))
    return active.join(flagged, "user_id", "left").withColumn(
        "audience",
        F.when(F.col("__member"), F.lit("feed_and_messenger")).otherwise(F.lit("feed_only")),
    ).drop("__member")


def audience_split(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day with feed rows: feed-only users, users who have ever sent a
    message, and their sum."""
    active = with_audience(user_days(feed), messenger_members(messages))
    return active.groupBy("day").agg(
        F.count_if(F.col("audience") == "feed_only").alias("users_feed_only"),
        F.count_if(F.col("audience") == "feed_and_messenger").alias("users_feed_and_messenger"),
    ).withColumn("users_total", F.col("users_feed_only") + F.col("users_feed_and_messenger"))


def rolling_distinct(
    active: DataFrame,
    days: DataFrame,
    window: int = 30,
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact distinct users over ``[day - window + 1, day]`` for each row of
    ``days`` (columns ``day`` and ``by``), plus distinct users on the day.

    ``active`` holds distinct (user_id, day, by...). Each such row covers the
    days up to ``day + window - 1``, cut short just before the user's next
    active day, so the expanded rows never overlap and a plain count is the
    distinct count; the expansion is at most ``window`` rows per active day.
    """
    by = list(by)
    nxt = Window.partitionBy("user_id", *by).orderBy("day")
    covered = active.withColumn("__next", F.lead("day").over(nxt)).withColumn(
        "__until",
        F.when(
            F.col("__next").isNull(), F.date_add("day", window - 1)
        ).otherwise(F.least(F.date_add("day", window - 1), F.date_sub("__next", 1))),
    )
    expanded = covered.select("user_id", *by, "day", F.explode(F.sequence("day", "__until")).alias("__d"))
    mau = expanded.groupBy(F.col("__d").alias("day"), *by).agg(F.count(F.lit(1)).alias("mau"))
    dau = active.groupBy("day", *by).agg(F.count(F.lit(1)).alias("dau"))
    keys = ["day", *by]
    cond = [days[k].eqNullSafe(mau[k]) for k in keys]
    out = days.join(mau, cond, "left").select(*[days[k] for k in keys], mau["mau"])
    cond = [out[k].eqNullSafe(dau[k]) for k in keys]
    out = out.join(dau, cond, "left").select(*[out[k] for k in keys], out["mau"], dau["dau"])
    return out.select(
        *keys,
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("mau", F.lit(0)).cast("long").alias("mau"),
    )


def first_seen(df: DataFrame, entity: str, ts: str) -> DataFrame:
    """(entity, first UTC day) over the whole history."""
    return df.groupBy(entity).agg(F.min(ts).alias("__first")).select(entity, utc_day("__first").alias("day"))


def new_entities_daily(df: DataFrame, entity: str = "post_id", ts: str = "time") -> DataFrame:
    """Entities first seen on each day, for every day from the first to the
    last date of the table (0 on days without a first appearance)."""
    firsts = first_seen(df, entity, ts)
    per_day = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new_posts"))
    days = data_calendar(df.select(utc_day(ts).alias("d")), "d")
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("new_posts", F.lit(0)).cast("long").alias("new_posts")
    )


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their ``keys`` group; all
    ties are kept. ``rank() = 1`` lets Catalyst add a window group limit."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1).drop("__r")


def top_entity_per_day(feed: DataFrame, entity: str = "post_id") -> DataFrame:
    """The entity or entities with most (deduplicated) rows on each UTC day."""
    counts = feed.groupBy(utc_day("time").alias("day"), entity).agg(F.count(F.lit(1)).alias("events"))
    return top_per_group(counts, ["day"], "events")


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01, out: str = "approx") -> DataFrame:
    """HyperLogLog++ distinct estimate of ``col`` per ``keys`` group. The
    sketches are merged across partitions, so no distinct set is shuffled."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(out))
