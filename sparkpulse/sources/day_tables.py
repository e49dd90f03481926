"""Tables with one part per day that are kept current from their sources.

A refresh takes a fingerprint of every day of the sources and builds only the
days whose fingerprint changed, so late rows update the days they belong to and
a rerun writes nothing. New parts are written beside the old ones; a small list
of current parts, one row per day, is switched last. Readers always find one
consistent state, and an interrupted refresh changes nothing they see."""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import utc_day
from sparkpulse.sources.sinks import rebalanced
from sparkpulse.sources.versions import current_version, publish


def day_fingerprints(sources: Mapping[str, DataFrame], time: str = "time") -> DataFrame:
    """(day, fingerprint): row counts and sums of row hashes of each source,
    which do not depend on the order of rows. Rows without a time have no day."""
    counted = [
        rows.where(F.col(time).isNotNull()).groupBy(utc_day(time).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("hashes"))
            .select("day", F.concat_ws(":", F.lit(name), "n", "hashes").alias("source"))
        for name, rows in sources.items()
    ]
    return functools.reduce(DataFrame.unionByName, counted).groupBy("day").agg(
        F.concat_ws(",", F.array_sort(F.collect_list("source"))).alias("fingerprint"))


def rows_of_days(rows: DataFrame, days: list[dt.date], time: str = "time") -> DataFrame:
    """The rows of the given days; the span of days reaches the file scan as a filter."""
    first, after = F.lit(min(days)).cast("timestamp"), F.lit(max(days) + dt.timedelta(days=1)).cast("timestamp")
    return rows.where((F.col(time) >= first) & (F.col(time) < after) & utc_day(time).isin(days))


def refresh_days(sources: Mapping[str, DataFrame], build: Callable[..., DataFrame], table: str, time: str = "time") -> list[dt.date]:
    """Brings ``table`` up to date and returns the days that were built.

    ``build`` takes the sources by name, cut to those days, and returns rows with
    a ``day``. Days that have left the sources leave the table too."""
    spark = next(iter(sources.values())).sparkSession
    found = day_fingerprints(sources, time)
    listed = current_version(spark, f"{table}/days")
    stored = (spark.read.parquet(listed) if listed else spark.createDataFrame([], "day date, fingerprint string, part string")).cache()
    parts = found.join(stored, ["day", "fingerprint"], "left").select("day", "fingerprint", "part").collect()

    days = sorted(p.day for p in parts if p.part is None)
    if listed and not days and len(parts) == stored.count():
        return days
    part = f"part-{uuid.uuid4().hex}"
    if days:
        built = build(**{name: rows_of_days(rows, days, time) for name, rows in sources.items()})
        rebalanced(built.withColumn("part", F.lit(part)), ["day"]).write.mode("append").partitionBy("part", "day").parquet(f"{table}/rows")
    current = [(p.day, p.fingerprint, p.part or part) for p in parts]
    publish(spark.createDataFrame(current, "day date, fingerprint string, part string").coalesce(1), f"{table}/days")
    return days


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a refreshed table. The condition names partitions only, so no other files are read."""
    current = spark.read.parquet(current_version(spark, f"{table}/days")).select("part", F.col("day").cast("string")).collect()
    chosen = F.concat_ws("/", "part", F.col("day").cast("string")).isin([f"{part}/{day}" for part, day in current])
    return spark.read.parquet(f"{table}/rows").where(chosen).drop("part")
