import datetime as dt

import pytest

from table_checks import assert_same_rows, data_root, duck, to_pandas
from sparkpulse.operators import monitoring as MON
from sparkpulse.plans import alerts as A
from sparkpulse.plans.ingest import FEED_EVENTS_INGEST_SQL, feed_events_ingest

CASES = [
    (A.bucket_metrics_15min, A.BUCKET_METRICS_15MIN_SQL),
    (A.seasonal_baseline, A.SEASONAL_BASELINE_SQL),
    (A.anomaly_bands, A.ANOMALY_BANDS_SQL),
    (A.anomaly_alert_run, A.ANOMALY_ALERT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(to_pandas(job(spark, root)), duck(root, sql))


def test_band_example(spark):
    # history 10, 20, ..., 80 at one slot; k = 1.5
    start = dt.datetime(2024, 6, 1)
    rows = [(start + dt.timedelta(days=i), "00:00", "likes", float(10 * (i + 1))) for i in range(8)]
    long = spark.createDataFrame(rows, "bucket_start timestamp, slot string, metric string, value double")
    base = MON.seasonal_baseline(long, start, start + dt.timedelta(days=8)).collect()[0]
    assert (base.lower, base.median, base.upper) == pytest.approx((17.0, 45.0, 73.0))
    banded = MON.with_band(MON.seasonal_baseline(long, start, start + dt.timedelta(days=8)))
    b = banded.collect()[0]
    assert (b.band_low, b.band_high) == pytest.approx((-67.0, 157.0))
    today = spark.createDataFrame(
        [(start + dt.timedelta(days=9), "00:00", "likes", 158.0)],
        "bucket_start timestamp, slot string, metric string, value double")
    alert = MON.detect_latest(today, banded).collect()
    assert len(alert) == 1 and alert[0].deviation_pct == 251
    normal = today.withColumn("value", today.value - 1)
    assert MON.detect_latest(normal, banded).count() == 0


def test_zero_fill_covers_outage(spark, root):
    out = A.outage_zero_fill_alerts(spark, root).toPandas()
    counts = out[out.metric != "ctr"].groupby("metric").size()
    assert (counts == 72).all() and len(counts) == 5
    assert out.bucket_start.nunique() == 72


def test_alert_rerun_no_duplicates(spark, root):
    from sparkpulse.session import work_dir
    as_of = "2024-06-30 23:59:00"
    n0 = A.anomaly_alert_run(spark, root, as_of).count()
    box = work_dir(spark, "outbox")

    def sent():
        return spark.read.parquet(box).where("kind = 'anomaly_alert' AND run_key = '2024-06-30T23:59:00'").count()

    if n0:
        n1 = sent()
        A.anomaly_alert_run(spark, root, as_of)
        assert sent() == n1 == n0


def test_outage_rows_cover_every_closed_bucket(spark):
    """On sparse tables some buckets have no click-through ratio; their rows stay."""
    got = to_pandas(A.outage_zero_fill_alerts(spark, data_root("sf0.001")))
    assert set(got.groupby("metric").size()) == {72} and got.metric.nunique() == 6


def test_ingest_tables_hold_their_own_input_only(spark):
    big = feed_events_ingest(spark, data_root("sf0.01"))
    small = feed_events_ingest(spark, data_root("sf0.001"))
    for table, scale in ((big, "sf0.01"), (small, "sf0.001")):
        assert table.count() == len(duck(data_root(scale), FEED_EVENTS_INGEST_SQL))
