import numpy as np
import pytest

from table_checks import assert_same_rows, duck, to_pandas
from sparkpulse.plans import cars as C

CASES = [
    (C.state_brand_revenue, C.STATE_BRAND_REVENUE_SQL),
    (C.top_brands, C.TOP_BRANDS_SQL),
    (C.price_box_stats, C.PRICE_BOX_STATS_SQL),
    (C.listing_describe, C.LISTING_DESCRIBE_SQL),
    (C.price_mileage_correlation, C.PRICE_MILEAGE_CORRELATION_SQL),
    (C.car_feature_standardize, C.CAR_FEATURE_STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(to_pandas(job(spark, root)), duck(root, sql))


def _rows(root):
    return duck(root, "SELECT * FROM car_listings WHERE price > 0 AND mileage IS NOT NULL")


def test_regression_is_training_fit(spark, root):
    got = to_pandas(C.price_regression_holdout(spark, root))
    rows = _rows(root).merge(got[["listing_id", "is_test", "predicted"]], on="listing_id")
    assert got.is_test.sum() == int(np.ceil(0.25 * len(rows)))
    train = rows[~rows.is_test]
    x = np.column_stack([np.ones(len(train)), train.mileage, train.year])
    beta = np.linalg.lstsq(x, train.price, rcond=None)[0]
    pred = np.column_stack([np.ones(len(rows)), rows.mileage, rows.year]) @ beta
    assert np.allclose(rows.predicted, pred, rtol=1e-6, atol=1e-3)


def test_polynomial(spark, root):
    got = to_pandas(C.price_polynomial_fit(spark, root))
    rows = duck(root, "SELECT price, year FROM car_listings WHERE price > 0")
    for d in (1, 2, 3):
        c = np.polyfit(rows.year.astype(float), rows.price, d)
        g = got[got.degree == d]
        assert np.allclose(g.fitted, np.polyval(c, g.year_point.astype(float)), rtol=1e-6, atol=1e-2)
        fit = np.polyval(c, rows.year.astype(float))
        r2 = 1 - ((rows.price - fit) ** 2).sum() / ((rows.price - rows.price.mean()) ** 2).sum()
        assert g.r2.iloc[0] == pytest.approx(r2, rel=1e-6)


def test_kmeans_is_consistent(spark, root):
    got = to_pandas(C.car_kmeans(spark, root)).merge(_rows(root), on="listing_id")
    cents = got.groupby("cluster")[["centroid_price", "centroid_mileage"]].first()
    assert len(cents) == 3
    means = got.groupby("cluster")[["price", "mileage"]].mean()
    assert np.allclose(means.values, cents.values, rtol=1e-6)
    d = ((got[["price", "mileage"]].values[:, None, :] - cents.values[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(got)), got.cluster.values] <= d.min(1) * (1 + 1e-9) + 1e-6).all()


def test_lda_against_numpy(spark, root):
    got = to_pandas(C.title_status_lda(spark, root)).merge(_rows(root), on="listing_id")
    x = got[["price", "mileage"]].to_numpy(float)
    classes = sorted(got.title_status.unique())
    cov = sum(np.cov(x[got.title_status == c].T, ddof=1) * ((got.title_status == c).sum() - 1) for c in classes)
    cov /= len(got) - len(classes)
    inv = np.linalg.inv(cov)
    scores = []
    for c in classes:
        m = x[got.title_status == c].mean(0)
        scores.append(x @ inv @ m - 0.5 * m @ inv @ m + np.log((got.title_status == c).mean()))
    scores = np.array(scores).T
    p = np.exp(scores - scores.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    if "salvage insurance" in classes:
        assert np.allclose(got.p_salvage, p[:, classes.index("salvage insurance")], atol=1e-9)


def test_logistic_cells(spark, root):
    got = to_pandas(C.title_status_logistic(spark, root))
    assert len(got) == 4 and got["count"].sum() == len(_rows(root))


def test_silhouette_range(spark, root):
    got = to_pandas(C.car_silhouette(spark, root, ks=(3,), n_init=2))
    assert got.silhouette.between(-1, 1).all()


def _numpy_kmeans_best(x, k, starts, rng):
    """Brute force: Lloyd from k-means++ seeds, best of many starts."""
    best = np.inf
    for _ in range(starts):
        c = x[[rng.integers(len(x))]]
        while len(c) < k:
            w = ((x[:, None, :] - c[None]) ** 2).sum(-1).min(1)
            c = np.vstack([c, x[rng.choice(len(x), p=w / w.sum())]])
        for _ in range(300):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x[:, None, :] - c[None]) ** 2).sum(-1).min(1).sum())
    return best


def test_elbow_against_numpy(spark, root):
    got = to_pandas(C.car_kmeans_elbow(spark, root, ks=range(1, 6), n_init=10)).set_index("k").wcss
    x = _rows(root)[["price", "mileage"]].to_numpy(float)
    assert got[1] == pytest.approx(((x - x.mean(0)) ** 2).sum(), rel=1e-9)
    rng = np.random.default_rng(0)
    for k in range(2, 6):
        assert got[k] <= _numpy_kmeans_best(x, k, 30, rng) * 1.02


def test_kmeans_fits_odd_rows(spark):
    from sparkpulse.operators.ml import kmeans_fits

    # repeated points, a NULL feature and fewer distinct points than k
    df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 10.0, 0.0), (4, 10.0, 0.0), (5, None, 3.0), (6, 10.0, 0.0)],
        "id int, a double, b double")
    best = kmeans_fits(df, ["a", "b"], ["id"], [2, 3], n_init=3, seed=7)
    assert best[2][1] == pytest.approx(0.0)
    assert sorted(map(tuple, best[2][0].tolist())) == [(0.0, 0.0), (10.0, 0.0)]
    assert best[3][1] == pytest.approx(0.0)


def test_silhouette_close_to_exact(spark, root):
    got = to_pandas(C.car_silhouette(spark, root, ks=(3,), n_init=3))
    km = to_pandas(C.car_kmeans(spark, root, k=3, n_init=3)).merge(_rows(root), on="listing_id")
    x = km[["price", "mileage"]].to_numpy(float)
    lab = km.cluster.to_numpy()
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    sil = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
        sil[i] = (b - a) / max(a, b)
    overall = got[got.cluster.isna()].silhouette.iloc[0]
    assert overall == pytest.approx(sil.mean(), abs=1e-3)
