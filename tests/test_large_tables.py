"""What keeps tasks and streams small when tables grow, shown on made-up rows with lower limits."""

import pytest
from pyspark.sql import functions as F

from sparkpulse.operators import experiments
from sparkpulse.plans import activity, ctr_tests
from sparkpulse.session import work_dir
from sparkpulse.sources import sinks
from sparkpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from sparkpulse.streaming import jobs


@pytest.fixture(scope="module")
def events(spark):
    # Made-up rows, each twice: 40 users with an event in every tenth minute of six hours.
    ids = spark.range(40 * 36).union(spark.range(40 * 36))
    known = {"user_id": F.col("id") % 40, "post_id": F.col("id") % 7, "receiver_id": F.col("id") % 7, "action": F.lit("view"),
             "time": F.timestamp_seconds(F.lit(1714521600) + F.floor(F.col("id") / 40) * 600)}

    def table(schema):
        return ids.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

    return table(FEED_ACTIONS), table(MESSAGE_ACTIONS)


def test_a_day_is_appended_once_in_several_files(spark, events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 200)
    table = work_dir(spark, "test_appends", fresh=True) + "/rows"
    rows = events[0].withColumn("day", F.to_date("time"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the small slices of this test
    spark.conf.set(merging, "false")
    try:
        for _ in range(2):
            assert len(sinks.append_new_rows(rows, table, "day")) == 1
            stored = spark.read.parquet(table)
            assert stored.count() == 40 * 36 and len(stored.inputFiles()) > 1
    finally:
        spark.conf.set(merging, "true")


def test_appends_use_more_tasks_and_files_as_the_table_grows(spark, events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 1440)
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 50)
    table = work_dir(spark, "test_growing_table", fresh=True) + "/rows"
    rows = events[0].withColumn("day", F.to_date("time"))
    for half, files in (("hour(time) < 3", 1), ("hour(time) >= 3", 3)):
        sinks.append_new_rows(rows.where(half), table, "day")
        assert len(spark.read.parquet(table).inputFiles()) == files
    assert spark.read.parquet(table).count() == 40 * 36


def test_buckets_use_more_tasks_for_more_rows(events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    sides = jobs._side(events[0], "feed").union(jobs._side(events[1], "msg"))
    found = jobs.closed_metrics(sides.select(jobs.time_bucket("time", 60).alias("bucket_start"), *sides.drop("time").columns), 5760)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(bucket_start" in plan and ", 58)" in plan
    assert {(r.users_feed, r.views, r.users_msg, r.msgs) for r in found.collect()} == {(40, 240, 40, 240)}


def test_sessions_use_more_tasks_for_more_rows(events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    found = activity.sessions(events[0], repeats=False)
    assert found.rdd.getNumPartitions() == 29
    assert [(r.events, r.n) for r in found.groupBy("events").agg(F.count("*").alias("n")).collect()] == [(36, 40)]


def test_user_measures_use_more_tasks_for_more_rows(events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    found = activity.user_measures(*events)
    assert "hashpartitioning(user_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 29)" in plan
    assert {tuple(r)[1:] for r in found.select("user_id", *activity.MEASURES).collect()} == {(36, 0, 7, 1, 36)}


def test_streams_keep_only_events_of_open_buckets(spark, events):
    base = work_dir(spark, "test_open_buckets", fresh=True)
    for name, table in zip(("feed", "messages"), events):
        for half in (table.where("hour(time) < 3"), table.where("hour(time) >= 3")):
            half.coalesce(1).write.mode("append").parquet(f"{base}/{name}")
    jobs.run_bucket_metrics(spark, f"{base}/feed", f"{base}/messages", f"{base}/out", f"{base}/state", files_per_batch=1)
    found = spark.read.parquet(f"{base}/out")
    # the newest events are of 05:50, so the clock stands at 04:50
    assert found.count() == 19 and found.agg(F.max("slot")).first()[0] == "04:30"
    assert {r.users_feed for r in found.collect()} == {40} and found.agg(F.sum("msgs")).first()[0] == 40 * 29
    kept = spark.read.parquet(f"{base}/state-open/events-1")
    assert kept.count() == 2 * 40 * 7


def test_alerts_follow_closed_buckets(spark, events):
    base = work_dir(spark, "test_followed_buckets", fresh=True)
    for name, table in zip(("feed", "messages"), events):
        # two equal days and one with fewer users, which is outside the band
        days = [table.withColumn("time", F.col("time") + F.make_dt_interval(days=F.lit(d))) for d in range(3)]
        days[0].union(days[1]).union(days[2].where("user_id < 9")).write.parquet(f"{base}/{name}")
    for _ in range(2):
        jobs.run_stream_alerts(spark, f"{base}/feed", f"{base}/messages", f"{base}/buckets", f"{base}/state", f"{base}/outbox")
        found = spark.read.parquet(f"{base}/outbox")
        assert found.count() == found.select("bucket_start", "metric").distinct().count() == 19 * 4
    assert spark.read.parquet(f"{base}/state/buckets-open/events-0").count() > 0


def test_monthly_pairs_use_more_tasks_for_more_rows(spark, events, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    may = events[0].withColumn("user_id", F.when(F.col("user_id") > 0, F.col("user_id")))  # one user has no id
    june = may.where("post_id < 3").withColumns({"time": F.col("time") + F.expr("INTERVAL 31 DAYS"), "exp_group": F.lit(2)})
    found = ctr_tests.monthly_pairs(may.union(june))
    assert "hashpartitioning(user_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 42)" in plan
    in_june = {r.user_id: r.n for r in june.distinct().groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {(r.user_id, r.x, r.y, r.exp_group) for r in found.collect()} == {(u, 36, n, 2) for u, n in in_june.items()}


def test_signed_ranks_compute_their_pairs_once(spark):
    pairs = spark.range(100).select((F.col("id") % 2).alias("arm"), (F.col("id") % 7).alias("x"), (F.col("id") % 5).alias("y"))
    found = experiments.wilcoxon_signed_rank(pairs, "x", "y", by=["arm"])
    assert "Range (" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.arm for r in found.collect()} == {0, 1}
