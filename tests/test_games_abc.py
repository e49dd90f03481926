import numpy as np
import pytest

from table_checks import assert_same_rows, data_root, duck, to_pandas
from sparkpulse.operators.pareto import abc_classify
from sparkpulse.plans import abc as B
from sparkpulse.plans import games as G


def test_chisquare_matches_sql(spark, root):
    got = to_pandas(G.gate_retention_chisquare(spark, root))
    exp = duck(root, G.GATE_RETENTION_CHISQUARE_SQL)
    assert_same_rows(got[list(exp.columns)], exp)


@pytest.mark.parametrize("revenues,classes", [([50, 30, 15, 5], "AABC"), ([90, 10], "BC")])
def test_abc_examples(spark, revenues, classes):
    df = spark.createDataFrame([(f"i{i}", float(r)) for i, r in enumerate(revenues)], "item string, rev double")
    got = abc_classify(df, "item", "rev").orderBy("item").collect()
    assert "".join(r.abc_class for r in got) == classes


def test_rank_test_law(spark, root):
    got = to_pandas(G.gate_rounds_rank_test(spark, root)).iloc[0]
    players = duck(root, "SELECT version, sum_gamerounds FROM game_players")
    a = players[players.version == "gate_30"].sum_gamerounds.to_numpy(float)
    b = players[players.version == "gate_40"].sum_gamerounds.to_numpy(float)
    allv = np.concatenate([a, b])
    order = allv.argsort(kind="mergesort")
    ranks = np.empty(len(allv))
    ranks[order] = np.arange(1, len(allv) + 1)
    for v in np.unique(allv):
        m = allv == v
        ranks[m] = ranks[m].mean()
    u = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    assert got.u == pytest.approx(u) and got.n_a == len(a)
    assert got.median_a == pytest.approx(np.median(a)) and got.median_b == pytest.approx(np.median(b))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_retention_bootstrap(spark, scale):
    got = to_pandas(G.gate_retention_bootstrap(spark, data_root(scale))).set_index("measure")
    players = duck(data_root(scale), "SELECT * FROM game_players")
    rng, first = np.random.default_rng(8), (players.version == "gate_30").to_numpy()
    for m in G.MEASURES:
        flags, diffs = players[m].to_numpy(bool), []
        for _ in range(20_000):
            rows = rng.integers(0, len(flags), len(flags))
            a, b = first[rows], flags[rows]
            diffs.append(b[a].mean() - b[~a].mean())
        se = np.sqrt(flags[first].var() / first.sum() + flags[~first].var() / (~first).sum())
        low, high = np.percentile(diffs, [2.5, 97.5])
        assert got.loc[m].mean_gate_30 == pytest.approx(flags[first].mean())
        assert abs(got.loc[m].diff_low - low) < 0.1 * se and abs(got.loc[m].diff_high - high) < 0.1 * se
        assert abs(got.loc[m].prob_gate_30_better - np.mean(np.array(diffs) > 0)) < 0.03


def test_cohorts_without_buyers_give_one_row(spark):
    assert to_pandas(B.exclusive_cohort_spend(spark, data_root("sf0.001"), "no such item", "nor this")).n_a.tolist() == [0]
