"""Kernel densities and silhouettes on made-up values, compared with direct sums over all pairs."""

import numpy as np
import pandas as pd
import pytest
from sparkpulse.operators.ml import silhouette_by_cells


@pytest.mark.parametrize("tolerance", [0.05, 0.5])
def test_silhouette_stays_within_its_bound(spark, tolerance):
    rng = np.random.default_rng(7)
    points = np.concatenate([rng.normal(m, s, (n, 2)) for m, s, n in (((0, 0), 3, 400), ((9, 2), 1, 150), ((40, 900), 200, 250), ((5, 5), 0, 6))]
                            + [[[1e4, 1e4]]])
    label = np.repeat(range(5), [400, 150, 250, 6, 1])
    rows = pd.DataFrame({"x": points[:, 0], "y": points[:, 1], "cluster": label})
    got = silhouette_by_cells(spark.createDataFrame(rows).coalesce(1), ["x", "y"], "cluster", tolerance=tolerance).toPandas()
    distance = np.sqrt(((points[:, None] - points) ** 2).sum(-1))
    means = np.stack([distance[:, label == c].sum(1) / np.maximum((label == c).sum() - (label == c), 1) for c in range(5)], 1)
    each = np.arange(len(points))
    a = means[each, label]
    means[each, label] = np.inf
    b = means.min(1)
    exact = np.where(label == 4, 0, (b - a) / np.maximum(a, b))
    assert got.cluster.tolist() == label.tolist()
    assert (np.abs(got.silhouette - exact) <= got.error + 1e-9).all()
    assert np.abs(got.silhouette - exact).mean() < (1e-3 if tolerance < 0.1 else 0.03)
    assert got.error.mean() < (0.3 if tolerance < 0.1 else 2)


def test_one_cluster_has_no_silhouette(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 4.0, 0)], "x double, y double, cluster int")
    assert silhouette_by_cells(rows, ["x", "y"], "cluster").toPandas().silhouette.isna().all()
