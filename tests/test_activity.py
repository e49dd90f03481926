"""Sessions, activity correlations, the alert backtest, price lines per state and the CTR bootstrap."""

import os

import numpy as np
import pytest

from table_checks import assert_same_rows, duck, to_pandas
from sparkpulse.plans import activity, alerts, cars, ctr_tests

CASES = [
    (activity.feed_session_report, activity.FEED_SESSION_REPORT_SQL),
    (activity.user_activity_correlations, activity.USER_ACTIVITY_CORRELATIONS_SQL),
    (alerts.alert_threshold_backtest, alerts.ALERT_THRESHOLD_BACKTEST_SQL),
    (cars.state_price_mileage_report, cars.STATE_PRICE_MILEAGE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    assert_same_rows(to_pandas(job(spark, root)), duck(root, sql))


def test_sessions_cross_hours_and_midnight(spark):
    # Made-up events: exactly 30 minutes continue a session, more end it.
    rows = [(1, "2024-05-01 23:40:00"), (1, "2024-05-02 00:10:00"), (1, "2024-05-02 00:40:01"), (2, "2024-05-01 10:05:00"),
            (2, "2024-05-01 10:50:00"), (2, "2024-05-01 10:50:00"), (2, "2024-05-01 11:15:00"), (3, None), (None, "2024-05-01 10:00:00")]
    events = spark.createDataFrame(rows, "user_id long, time string").selectExpr("user_id", "to_timestamp(time) as time")
    got = sorted((r.user_id or 0, str(r.started)[11:], str(r.ended)[11:], r.events) for r in activity.sessions(events).selectExpr(
        "user_id", "string(started) as started", "string(ended) as ended", "events").collect())
    assert got == [(0, "10:00:00", "10:00:00", 1), (1, "00:40:01", "00:40:01", 1), (1, "23:40:00", "00:10:00", 2),
                   (2, "10:05:00", "10:05:00", 1), (2, "10:50:00", "11:15:00", 3)]


def test_ctr_bootstrap_against_plain_draws(spark, root):
    got = ctr_tests.exp_group_ctr_bootstrap(spark, root).first()
    users = duck(root, ctr_tests.USER_CTR_BY_GROUP_SQL)
    rng, sums = np.random.default_rng(5), {}
    for group in (0, 1):
        own = users[users.exp_group == group][["likes", "views"]].to_numpy(float)
        sums[group] = np.concatenate([rng.poisson(1, (2000, len(own))) @ own for _ in range(20)])
        assert got[f"n_{('control', 'test')[group]}"] == len(own)
        assert got[f"ctr_{('control', 'test')[group]}"] == pytest.approx(own[:, 0].sum() / own[:, 1].sum())
    diffs = sums[1][:, 0] / sums[1][:, 1] - sums[0][:, 0] / sums[0][:, 1]
    assert np.abs(np.array([got.ci_low, got.ci_high]) - np.percentile(diffs, [2.5, 97.5])).max() < 0.15 * diffs.std()
    assert got.significant == (got.ci_low > 0 or got.ci_high < 0)
    tests = to_pandas(ctr_tests.ctr_split_test(spark, root)).set_index(["measure", "test"]).p_value
    assert (got.welch_p, got.rank_p) == pytest.approx((tests["ctr", "welch"], tests["ctr", "mann_whitney"]))
