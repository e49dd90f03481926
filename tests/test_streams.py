import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, to_pandas
from sparkpulse.plans import alerts as A
from sparkpulse.plans import ingest as I
from sparkpulse.plans import streams as ST
from sparkpulse.session import work_dir
from sparkpulse.streaming import jobs as S


def test_stream_ingest_equals_batch(spark, root):
    assert_same_rows(to_pandas(ST.stream_feed_ingest(spark, root)), duck(root, I.FEED_EVENTS_INGEST_SQL))


def test_stream_dau_equals_batch(spark, root):
    exp = duck(root, """SELECT CAST(timezone('UTC', time) AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
                        CAST(count(*) AS BIGINT) AS events FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1""")
    assert_same_rows(to_pandas(ST.stream_daily_active_users(spark, root)), exp)


def _split_files(src, folder, parts):
    # the table cut into several files in its stored order, so the stream sees several batches
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_multi_batch_restart_has_no_duplicates(spark, root):
    base = work_dir(spark, "test_streams", fresh=True).replace("file:", "")
    src = _split_files(os.path.join(root, "feed_actions.parquet"), os.path.join(base, "src"), 5)
    table, quarantine, ck = (os.path.join(base, x) for x in ("table", "quarantine", "ck"))
    S.stream_feed_ingest(spark, src, table, quarantine, ck, files_per_batch=2)
    n1 = spark.read.parquet(table).count()
    S.stream_feed_ingest(spark, src, table, quarantine, ck, files_per_batch=2)
    assert spark.read.parquet(table).count() == n1
    exp = duck(root, I.FEED_EVENTS_INGEST_SQL)
    assert n1 == len(exp)
    state, ck2 = os.path.join(base, "dau"), os.path.join(base, "ck2")
    S.stream_daily_active(spark, src, state, ck2, files_per_batch=1)
    got = to_pandas(spark.read.parquet(state + "/days").select("day", "dau", "events"))
    exp = duck(root, """SELECT CAST(timezone('UTC', time) AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
                        CAST(count(*) AS BIGINT) AS events FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1""")
    assert_same_rows(got, exp)


def test_stream_buckets_equal_batch_on_closed(spark, root):
    got = to_pandas(ST.stream_bucket_metrics(spark, root))
    batch = to_pandas(A.bucket_metrics_15min(spark, root))
    newest = duck(root, """SELECT min(t) AS t FROM (SELECT max(time) AS t FROM feed_actions
                           UNION ALL SELECT max(time) FROM message_actions)""").t[0]
    newest = newest.tz_convert("UTC").tz_localize(None) if newest.tzinfo else newest
    # a bucket is closed once its end is at or behind the watermark: an hour before the
    # newest row of the slower of the two streams
    closed = batch[batch.bucket_start + pd.Timedelta(minutes=15) <= newest - pd.Timedelta(hours=1)]
    assert_same_rows(got, closed)


def test_stream_alerts_restart(spark, root):
    a = to_pandas(ST.stream_alerts(spark, root))
    b = to_pandas(ST.stream_alerts(spark, root))
    assert len(a) == len(b)
    assert not a.duplicated(["bucket_start", "metric"]).any()


def test_stream_alerts_brute_force(spark, root):
    """Each closed bucket's band comes from the same slot on exactly the eight
    previous dates; checked for every bucket against a direct pandas computation."""
    import numpy as np

    from sparkpulse.operators import monitoring as MON

    got = to_pandas(ST.stream_alerts(spark, root))
    out, sources = work_dir(spark, "test_alert_buckets", fresh=True), [S.table_glob(root, t) for t in ("feed_actions", "message_actions")]
    S.run_bucket_metrics(spark, *sources, f"{out}/buckets", f"{out}/checkpoint")
    long = to_pandas(MON.to_long(spark.read.parquet(f"{out}/buckets")))
    long["day"] = pd.to_datetime(long.bucket_start).dt.normalize()
    rows = []
    for (metric, _), slot in long.groupby(["metric", "slot"]):
        for r in slot.itertuples():
            hist = slot[(slot.day >= r.day - pd.Timedelta(days=8)) & (slot.day < r.day)].value.dropna()
            if hist.empty or pd.isna(r.value):
                continue
            lo, med, hi = np.percentile(hist, [10, 50, 90])
            k = MON.DEFAULT_K[metric]
            low, high = lo - k * (hi - lo), hi + k * (hi - lo)
            if r.value < low or r.value > high:
                rows.append((r.bucket_start, metric, r.value, med, low, high))
    expected = pd.DataFrame(rows, columns=["bucket_start", "metric", "value", "median", "band_low", "band_high"])
    assert len(expected) > 100
    assert_same_rows(got[list(expected.columns)], expected)


def test_lapsed_users_equal_batch(spark, root):
    got = to_pandas(ST.stream_lapsed_users(spark, root))
    assert_same_rows(got, duck(root, ST.STREAM_LAPSED_USERS_SQL))
    assert_same_rows(to_pandas(ST.stream_lapsed_users(spark, root)), got)


def test_lapsed_users_over_several_batches(spark, root):
    base = work_dir(spark, "test_lapsed", fresh=True).replace("file:", "")
    feed, msgs = (_split_files(os.path.join(root, f"{t}.parquet"), os.path.join(base, t), 4) for t in ("feed_actions", "message_actions"))
    for _ in range(2):
        S.run_lapsed_users(spark, feed, msgs, f"{base}/out", f"{base}/ck", files_per_batch=1)
    got = to_pandas(spark.read.parquet(f"{base}/out"))
    assert_same_rows(got, duck(root, ST.STREAM_LAPSED_USERS_SQL))


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, time string").withColumn("time", F.to_timestamp("time")).coalesce(1)


def test_user_days_are_one_row_per_date(spark):
    rows = [(1, "2024-05-01 09:00:00"), (1, "2024-05-01 00:00:00"), (1, "2024-05-01 23:59:59"), (1, "2024-05-01 09:00:00"),
            (1, "2024-05-02 00:00:00"), (2, "1969-12-31 12:00:00"), (2, "1970-01-01 12:00:00")]
    got = S.user_days(_events(spark, rows)).select("user_id", F.col("first").cast("string"), F.col("last").cast("string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, "2024-05-01 00:00:00", "2024-05-01 23:59:59"), (1, "2024-05-02 00:00:00", "2024-05-02 00:00:00"),
        (2, "1969-12-31 12:00:00", "1969-12-31 12:00:00"), (2, "1970-01-01 12:00:00", "1970-01-01 12:00:00")]


def test_lapsed_users_who_come_back_lapse_again(spark):
    """A user waits for the next report after the first one, also without new
    rows. A pause of exactly seven days is no lapse, and rows without a user or a
    time, repeated rows and runs without new rows change nothing."""
    base = work_dir(spark, "test_lapsed_again", fresh=True)

    def lapsed(feed, messages):
        for name, rows in (("feed", feed), ("messages", messages)):
            _events(spark, rows).write.mode("append").parquet(f"{base}/{name}")
        for _ in range(2):
            S.run_lapsed_users(spark, f"{base}/feed", f"{base}/messages", f"{base}/out", f"{base}/checkpoint")
        found = spark.read.parquet(f"{base}/out").select("user_id", F.date_format("last_seen", "MM-dd HH"), "active_days")
        return sorted(map(tuple, found.collect()))

    first = lapsed([(1, "2024-05-01 10:00:00"), (1, "2024-05-12 10:00:00"), (1, "2024-05-12 10:00:00"), (2, "2024-05-07 10:00:00"),
                    (None, "2024-05-01 10:00:00"), (3, None)], [(2, "2024-05-14 10:00:00")])
    assert first == [(1, "05-01 10", 1)]
    assert lapsed([], [(4, "2024-05-30 10:00:00")]) == [(1, "05-01 10", 1), (1, "05-12 10", 1), (2, "05-14 10", 2)]


def test_stream_buckets_null_users_and_repeats(spark):
    """Rows without a user count toward likes, views and messages but not
    toward distinct users; an exact repeat of a row counts once. The events
    are made up for the test; the noon rows only move the watermark past the
    ten o'clock bucket."""
    from sparkpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS

    base = work_dir(spark, "null_user_buckets", fresh=True)
    feed_rows = [(1, "like", "10:01"), (1, "view", "10:02"), (2, "view", "10:03"), (2, "view", "10:03"),
                 (None, "like", "10:04"), (3, "view", "12:00")]
    msg_rows = [(1, "10:05"), (1, "10:07"), (None, "10:08"), (3, "12:00")]
    feed = spark.createDataFrame([(u, 7, a, "2024-05-01 " + t) for u, a, t in feed_rows],
                                 "user_id long, post_id long, action string, t string")
    feed = feed.select(*[F.to_timestamp("t").alias("time") if f.name == "time" else
                         (F.col(f.name) if f.name in feed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in FEED_ACTIONS.fields])
    msgs = spark.createDataFrame([(u, "2024-05-01 " + t) for u, t in msg_rows], "user_id long, t string")
    msgs = msgs.select(*[F.to_timestamp("t").alias("time") if f.name == "time" else
                         (F.col(f.name) if f.name in msgs.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in MESSAGE_ACTIONS.fields])
    feed.coalesce(1).write.parquet(f"{base}/feed")
    msgs.coalesce(1).write.parquet(f"{base}/msgs")
    S.run_bucket_metrics(spark, f"{base}/feed", f"{base}/msgs", f"{base}/out", f"{base}/ck")
    rows = spark.read.parquet(f"{base}/out").collect()
    assert [r.slot for r in rows] == ["10:00"]
    r = rows[0]
    assert (r.users_feed, r.likes, r.views, r.ctr, r.users_msg, r.msgs) == (2, 2, 2, 100.0, 1, 3)
    assert r.has_feed and r.has_msg
