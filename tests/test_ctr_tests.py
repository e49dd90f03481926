import numpy as np
import pytest

from table_checks import assert_same_rows, duck, to_pandas
from sparkpulse.functions import distributions as D
from sparkpulse.plans import ctr_tests as T


def test_user_ctr_matches_sql(spark, root):
    assert_same_rows(to_pandas(T.user_ctr_by_group(spark, root)), duck(root, T.USER_CTR_BY_GROUP_SQL))


def test_smoothed_matches_sql(spark, root):
    assert_same_rows(to_pandas(T.smoothed_ctr(spark, root)), duck(root, T.SMOOTHED_CTR_SQL))


def test_pooled_matches_sql(spark, root):
    assert_same_rows(to_pandas(T.pooled_ctr_by_group(spark, root)), duck(root, T.POOLED_CTR_BY_GROUP_SQL))


def _ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_split_test_against_numpy(spark, root):
    got = to_pandas(T.ctr_split_test(spark, root)).set_index(["measure", "test"])
    users = duck(root, T.SMOOTHED_CTR_SQL.replace("(likes + 5 * g) / (views + 5) AS smoothed_ctr",
                                                  "(likes + 5 * g) / (views + 5) AS smoothed_ctr, "
                                                  "likes / nullif(views, 0) AS ctr"))
    for measure in ("ctr", "smoothed_ctr"):
        v = users[users[measure].notna()]
        a = v[v.exp_group == 0][measure].to_numpy(float)
        b = v[v.exp_group == 1][measure].to_numpy(float)
        sa, sb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / np.sqrt(sa + sb)
        dof = (sa + sb) ** 2 / (sa ** 2 / (len(a) - 1) + sb ** 2 / (len(b) - 1))
        w = got.loc[(measure, "welch")]
        assert w.statistic == pytest.approx(t) and w["df"] == pytest.approx(dof)
        assert w.p_value == pytest.approx(D.t_two_sided(t, dof), rel=1e-6)
        r = _ranks(np.concatenate([a, b]))
        u = r[: len(a)].sum() - len(a) * (len(a) + 1) / 2
        assert got.loc[(measure, "mann_whitney")].statistic == pytest.approx(u)


def test_anova_and_kruskal_against_numpy(spark, root):
    users = duck(root, """SELECT user_id, exp_group, count(*) FILTER (WHERE action = 'like')
        / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr FROM (SELECT DISTINCT user_id, post_id,
        lower(trim(action)) AS action, time, gender, age, country, city, os, source, exp_group FROM feed_actions)
        GROUP BY ALL""").dropna()
    groups = [g.ctr.to_numpy(float) for _, g in users.groupby("exp_group")]
    allv = np.concatenate(groups)
    n, k = len(allv), len(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    an = to_pandas(T.exp_group_ctr_anova(spark, root)).iloc[0]
    assert an.f_stat == pytest.approx(f) and an.k == k and an.n == n
    r = _ranks(allv)
    pos, h = 0, 0.0
    for g in groups:
        h += r[pos:pos + len(g)].sum() ** 2 / len(g)
        pos += len(g)
    h = 12 / (n * (n + 1)) * h - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    kw = to_pandas(T.exp_group_ctr_kruskal(spark, root)).iloc[0]
    assert kw.h_stat == pytest.approx(h) and kw.p_value == pytest.approx(D.chi2_sf(h, k - 1))


def test_paired_against_numpy(spark, root):
    pairs = duck(root, """SELECT user_id, count(*) FILTER (WHERE month(timezone('UTC', time)) = 5) AS x,
        count(*) FILTER (WHERE month(timezone('UTC', time)) = 6) AS y, min(exp_group) AS g
        FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY user_id""")
    pairs = pairs[(pairs.x > 0) & (pairs.y > 0)]
    tt = to_pandas(T.user_activity_paired_ttest(spark, root)).set_index("exp_group")
    sr = to_pandas(T.user_activity_signed_rank(spark, root)).set_index("exp_group")
    for g, grp in pairs.groupby("g"):
        d = (grp.x - grp.y).to_numpy(float)
        t = d.mean() / (d.std(ddof=1) / np.sqrt(len(d)))
        assert tt.loc[g].t_stat == pytest.approx(t) and tt.loc[g].n == len(d)
        nz = d[d != 0]
        r = _ranks(np.abs(nz))
        assert sr.loc[g].statistic == pytest.approx(min(r[nz > 0].sum(), r[nz < 0].sum()))


def test_histogram_counts(spark, root):
    h = to_pandas(T.ctr_histogram(spark, root))
    users = duck(root, T.USER_CTR_BY_GROUP_SQL).dropna()
    for g, grp in h.groupby("exp_group"):
        assert len(grp) == 50 and grp["count"].sum() == (users.exp_group == g).sum()


def test_aa_check_small(spark, root):
    out = to_pandas(T.aa_split_check(spark, root, replicates=400)).iloc[0]
    assert out.replicates == 400 and 0 <= out.share_rejected <= 0.15


def test_signed_rank_keeps_groups_without_a_difference(spark):
    from sparkpulse.operators.experiments import wilcoxon_signed_rank

    pairs = spark.createDataFrame([(0, 3, 3), (0, 5, 5), (1, 3, 4), (1, 9, 2), (1, 4, 1)], "g int, x long, y long")
    got = {r.g: (r.n, r.statistic, r.p_value) for r in wilcoxon_signed_rank(pairs, "x", "y", ["g"]).collect()}
    assert got[0] == (0, None, None)
    assert got[1][:2] == (3, 1.0) and 0 < got[1][2] < 1
