"""Running sums, ranks and quantiles on made-up rows, compared with pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkpulse.operators.ranking import RANGE, exact_quantiles, row_index, running_sums, sorted_ranges, with_ranks


@pytest.fixture(scope="module")
def rows():
    """One group with most rows and mostly one value; a small, a single-row and a null group."""
    rng = np.random.default_rng(5)
    groups = np.array(["big"] * 900 + ["small"] * 60 + ["one"] + [None] * 39, dtype=object)
    value = np.where(rng.random(1000) < 0.8, 7, rng.integers(-5, 40, 1000))
    return pd.DataFrame({"id": rng.permutation(1000), "g": groups, "value": value, "weight": rng.integers(0, 9, 1000)})


def _expected(rows, descending):
    ordered = rows.sort_values(["value", "id"], ascending=[not descending, True])
    groups = ordered.groupby("g", dropna=False).weight
    return ordered.assign(upto=groups.cumsum(), whole=groups.transform("sum"))


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_per_group(spark, rows, descending):
    got = running_sums(spark.createDataFrame(rows), {"upto": "weight"}, "value", ["g"], descending, ["id"], {"whole": "weight"}, ranges=8)
    got = got.toPandas().sort_values("id")
    want = _expected(rows, descending).sort_values("id")
    assert got.columns.tolist() == want.columns.tolist()
    assert got.upto.tolist() == want.upto.tolist() and got.whole.tolist() == want.whole.tolist()


def test_large_group_of_equal_values_is_spread(spark, rows):
    big = spark.createDataFrame(rows).where("g = 'big' AND value = 7")
    laid = sorted_ranges(big, ["g", "value", "id"], ranges=8)
    sizes = [r["count"] for r in laid.groupBy(RANGE).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < big.count() / 3
    placed = row_index(big, "value", ["g"], tie_break=["id"], ranges=8).orderBy("idx")
    assert [r.idx for r in placed.select("idx").collect()] == list(range(big.count()))
    ids = [r.id for r in placed.select("id").collect()]
    assert ids == sorted(ids)


def test_average_ranks_of_several_columns(spark, rows):
    got = with_ranks(spark.createDataFrame(rows), {"rv": "value", "rw": "weight"}, ["g"], ranges=8).toPandas().set_index("id").sort_index()
    want = rows.set_index("id").sort_index()
    for rank, column in (("rv", "value"), ("rw", "weight")):
        assert np.allclose(got[rank], want.groupby("g", dropna=False)[column].rank())


def test_quantiles_per_group(spark, rows):
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows), "value", probs, ["g"], ranges=8).toPandas()
    assert len(got) == 4
    for _, row in got.iterrows():
        own = rows[rows.g.isna() if row.g is None else rows.g == row.g].value
        assert row.n == len(own)
        assert np.allclose([row[f"q{i}"] for i in range(len(probs))], own.quantile(probs))


def test_empty_table(spark, rows):
    empty = spark.createDataFrame(rows).where(F.lit(False))
    assert running_sums(empty, {"upto": "weight"}, "value").count() == 0
    assert exact_quantiles(empty, "value", [0.5]).count() == 0


def test_quantiles_need_no_join_with_their_positions(spark, rows):
    plan = exact_quantiles(spark.createDataFrame(rows), "value", [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "SortMergeJoin" not in plan
