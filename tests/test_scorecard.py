"""The experiment scorecard against NumPy, and its parts on made-up rows."""

import numpy as np
import pytest
from table_checks import duck, to_pandas

from sparkpulse.functions import distributions as D
from sparkpulse.operators.experiments import adjusted_difference, with_holm
from sparkpulse.plans.ctr_tests import experiment_scorecard

USERS_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions), m AS (SELECT DISTINCT * FROM message_actions),
u AS (SELECT user_id, min(exp_group) AS g FROM f GROUP BY 1 HAVING min(exp_group) = max(exp_group) AND max(time) >= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
d AS (SELECT user_id, month(timezone('UTC', time)) AS mo, count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
             count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes, count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days
      FROM f GROUP BY ALL),
s AS (SELECT user_id, month(timezone('UTC', time)) AS mo, count(*) AS messages_sent FROM m GROUP BY ALL)
SELECT u.user_id, g, mo, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(active_days, 0) AS active_days,
       coalesce(messages_sent, 0) AS messages_sent
FROM u CROSS JOIN (VALUES (5), (6)) t(mo) LEFT JOIN d USING (user_id, mo) LEFT JOIN s USING (user_id, mo)
"""


def _welch(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    return D.t_two_sided((a.mean() - b.mean()) / np.sqrt(va + vb), (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))


def test_scorecard_equals_numpy(spark, root):
    got = to_pandas(experiment_scorecard(spark, root)).set_index(["measure", "exp_group"])
    users = duck(root, USERS_SQL).pivot(index=["user_id", "g"], columns="mo").reset_index()
    assert len(got) == 4 * (users.g.nunique() - 1)
    for (measure, group), row in got.iterrows():
        own = users[users.g.isin([0, group])]
        x, y, test = own[measure, 5].to_numpy(float), own[measure, 6].to_numpy(float), (own.g == group).to_numpy()
        z = y - np.cov(x, y)[0, 1] / x.var(ddof=1) * x
        assert row.users == test.sum()
        assert row["diff"] == pytest.approx(y[test].mean() - y[~test].mean())
        assert row.diff_adjusted == pytest.approx(z[test].mean() - z[~test].mean())
        assert row.p_value == pytest.approx(_welch(z[test], z[~test]), rel=1e-6)
    p = got.p_value.sort_values()
    holm = np.minimum(np.maximum.accumulate(p * np.arange(len(p), 0, -1)), 1)
    assert np.allclose(got.p_holm[p.index], holm) and (got.significant == (got.p_holm <= 0.05)).all()


def test_degenerate_arms(spark):
    """Group 1 is explained entirely by the covariate, group 2 has one user, and in measure b the covariate is constant."""
    rows = [("a", g, float(x), 2.0 * x) for g in (0, 1) for x in range(5)] + [("a", 2, 1.0, 5.0)]
    rows += [("b", g, 3.0, float(y + g)) for g in (0, 1) for y in range(4)]
    table = spark.createDataFrame(rows, "m string, g int, x double, y double")
    got = {(r.m, r.g): r for r in with_holm(adjusted_difference(table, "y", "x", "g", 0, ["m"])).collect()}
    assert got["a", 1].p_value is None and got["a", 1].diff_adjusted == pytest.approx(0)
    assert got["a", 2].p_value is None and got["a", 2].p_holm is None and got["a", 2].users == 1
    assert got["b", 1]["diff"] == got["b", 1].diff_adjusted == 1 and got["b", 1].p_holm == got["b", 1].p_value
