"""The SQL-stated jobs on the small tables with nulls, repeated rows and
repeated keys (the ``odd`` folder beside the scale folders)."""

import os

import pytest

from table_checks import assert_same_rows, duck, to_pandas
from sparkpulse.plans import alerts, ingest


@pytest.fixture(scope="module")
def odd_root():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path


def test_odd_rows_stream_buckets_equal_batch(spark, odd_root):
    """Streaming bucket metrics, counted per user and then per bucket, equal
    the batch metrics on every closed bucket of tables with repeated rows."""
    import pandas as pd

    from sparkpulse.plans import alerts, streams

    got = to_pandas(streams.stream_bucket_metrics(spark, odd_root))
    batch = to_pandas(alerts.bucket_metrics_15min(spark, odd_root))
    newest = duck(odd_root, """SELECT min(t) AS t FROM (SELECT max(time) AS t FROM feed_actions
                               UNION ALL SELECT max(time) FROM message_actions)""").t[0]
    newest = newest.tz_convert("UTC").tz_localize(None) if newest.tzinfo else newest
    closed = batch[batch.bucket_start + pd.Timedelta(minutes=15) <= newest - pd.Timedelta(hours=1)]
    assert_same_rows(got, closed)
