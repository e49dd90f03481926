"""Used-car marketplace analyses: top lists and cross tabs, price
distributions, correlation, regression, clustering and title-status
classification of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpulse.operators import experiments as E
from sparkpulse.operators import ml as ML
from sparkpulse.operators.distributions import box_stats, describe_long, iqr_fences, line_fits, pair_density, pearson_spearman
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import write_table
from sparkpulse.sources.tables import read_table

CLEAN, SALVAGE = "clean vehicle", "salvage insurance"


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_listings")


def _priced_with_mileage(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).where((F.col("price") > 0) & F.col("mileage").isNotNull())


STATE_BRAND_REVENUE_SQL = """
WITH top AS (SELECT state, CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS state_rank
             FROM car_listings WHERE trim(country) = 'usa' GROUP BY state ORDER BY count(*) DESC, state LIMIT 10),
l AS (SELECT c.* FROM car_listings c JOIN top USING (state)),
brands AS (SELECT DISTINCT brand FROM l)
SELECT top.state, top.state_rank, brands.brand,
       CAST(coalesce((SELECT sum(price) FROM l WHERE l.state = top.state AND l.brand = brands.brand), 0) AS DOUBLE)
         AS revenue
FROM top, brands
"""


def state_brand_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Price totals per (state, brand) for the ``k`` states with most US
    listings; the country filter applies to the ranking only. Pairs without
    listings show 0: every brand present in those states is paired with each
    of the ``k`` states (at most ``k`` rows reach the driver), and the sums
    are left-joined onto that grid."""
    listings = _listings(spark, root)
    top = (listings.where(F.trim("country") == "usa").groupBy("state").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("state")).limit(k).collect())
    schema = "state string, state_rank int, brand string, revenue double"
    if not top:
        return spark.createDataFrame([], schema)
    states = [r.state for r in top]
    in_top = listings.where(F.col("state").isin(states))
    sums = in_top.groupBy("state", "brand").agg(F.sum("price").alias("revenue"))
    ranks = F.array(*[F.struct(F.lit(st).alias("state"), F.lit(i + 1).alias("state_rank"))
                      for i, st in enumerate(states)])
    grid = in_top.select("brand").distinct().select("brand", F.inline(ranks))
    return grid.join(sums, ["state", "brand"], "left").select(
        "state", F.col("state_rank").cast("int").alias("state_rank"), "brand",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


TOP_BRANDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand,
       CAST(count(*) AS BIGINT) AS listings, avg(price) AS mean_price, max(price) AS max_price
FROM car_listings WHERE price > 0 GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10
"""


def top_brands(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with most priced listings (a top-k, so Catalyst keeps
    only ``k`` rows per task) with counts and price summary."""
    per_brand = _listings(spark, root).where(F.col("price") > 0).groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"), F.max("price").alias("max_price"))
    top = per_brand.orderBy(F.desc("listings"), F.asc("brand")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("listings"), F.asc("brand"))).cast("int").alias("rank"),
                      "brand", "listings", "mean_price", "max_price")


PRICE_BOX_STATS_SQL = """
WITH v AS (SELECT brand, price FROM car_listings WHERE price > 0),
q AS (SELECT brand, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM v GROUP BY brand),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.brand, CAST(n AS BIGINT) AS n, q1, median, q3,
       min(price) FILTER (WHERE price >= lo) AS whisker_low, max(price) FILTER (WHERE price <= hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE price < lo OR price > hi) AS BIGINT) AS outliers
FROM f JOIN v USING (brand) GROUP BY ALL
"""


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of price per brand."""
    return box_stats(_listings(spark, root).where(F.col("price") > 0), "price", ["brand"])


LISTING_DESCRIBE_SQL = """
WITH l AS (SELECT trim(country) AS country, 'price' AS "column", price AS value FROM car_listings WHERE price > 0
           UNION ALL SELECT trim(country), 'mileage', mileage FROM car_listings WHERE mileage IS NOT NULL
           UNION ALL SELECT trim(country), 'year', CAST(year AS DOUBLE) FROM car_listings)
SELECT country, "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY ALL
"""


def listing_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of price, mileage and year per
    trimmed country, from one long table."""
    l = _listings(spark, root)
    c = F.trim("country").alias("country")
    long = (l.where(F.col("price") > 0).select(c, F.lit("price").alias("column"), F.col("price").alias("value"))
            .unionByName(l.where(F.col("mileage").isNotNull()).select(c, F.lit("mileage").alias("column"),
                                                                      F.col("mileage").alias("value")))
            .unionByName(l.select(c, F.lit("year").alias("column"), F.col("year").cast("double").alias("value"))))
    return describe_long(long, ["country", "column"])


def brand_price_one_sample_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, one-sided t-test that its mean price exceeds the mean price
    of all priced listings (a scalar subquery)."""
    priced = _listings(spark, root).where(F.col("price") > 0)
    rows = priced.withColumn("__mu_all", priced.select(F.avg("price")).scalar())
    return E.one_sample_ttest(rows, "price", "__mu_all", "greater", by=["brand"]).select(
        "brand", "n", "mean", "t_stat", "df", "p_value")


def _segments(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", F.explode(F.array(F.lit("all"), F.trim("country"))))


def price_mileage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of price and mileage, overall and per
    trimmed country."""
    rows = _segments(_priced_with_mileage(spark, root))
    return pearson_spearman(rows, "price", "mileage", "listing_id", ["segment"]).select("segment", "method", "n", "r")


PRICE_MILEAGE_CORRELATION_SQL = """
WITH r AS (SELECT 'all' AS segment, price, mileage FROM car_listings WHERE price > 0 AND mileage IS NOT NULL
           UNION ALL SELECT trim(country), price, mileage FROM car_listings WHERE price > 0 AND mileage IS NOT NULL),
k AS (SELECT segment, price, mileage,
             rank() OVER (PARTITION BY segment ORDER BY price) + (count(*) OVER (PARTITION BY segment, price) - 1) / 2.0 AS rp,
             rank() OVER (PARTITION BY segment ORDER BY mileage) + (count(*) OVER (PARTITION BY segment, mileage) - 1) / 2.0 AS rm
      FROM r)
SELECT segment, 'pearson' AS method, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(price) > 0 AND var_pop(mileage) > 0 THEN corr(price, mileage) END AS r
FROM k GROUP BY segment
UNION ALL
SELECT segment, 'spearman', count(*), CASE WHEN count(*) >= 2 AND var_pop(rp) > 0 AND var_pop(rm) > 0 THEN corr(rp, rm) END
FROM k GROUP BY segment
"""


def price_pair_density(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Joint counts of (price, mileage), (price, year) and (mileage, year) on a
    20 x 20 grid over each column's range."""
    rows = _priced_with_mileage(spark, root).select("price", "mileage", F.col("year").cast("double").alias("year"))
    return pair_density(rows, ["price", "mileage", "year"], bins).select("pair", "bin_x", "bin_y", "count")


CAR_FEATURE_STANDARDIZE_SQL = """
WITH r AS (SELECT * FROM car_listings WHERE price > 0 AND mileage IS NOT NULL),
s AS (SELECT avg(price) AS mp, stddev_pop(price) AS sp, avg(mileage) AS mm, stddev_pop(mileage) AS sm FROM r)
SELECT listing_id, CASE WHEN sp > 0 THEN (price - mp) / sp END AS price_z,
       CASE WHEN sm > 0 THEN (mileage - mm) / sm END AS mileage_z FROM r, s
"""


def car_feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of price and mileage with the population standard deviation."""
    rows = _priced_with_mileage(spark, root)
    return ML.standardize(rows, ["price", "mileage"]).select("listing_id", "price_z", "mileage_z")


def price_regression_holdout(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Least-squares price on mileage and year fitted on a seeded training
    split; predictions and residuals (predicted - actual) for every listing.
    The hold-out R^2 is written beside the job's other outputs."""
    rows = ML.train_test_split(_priced_with_mileage(spark, root), "listing_id", test_size, seed).cache()
    b0, b = ML.ols_fit(rows.where(~F.col("is_test")), ["mileage", "year"], "price")
    scored = rows.select("listing_id", "is_test", "price",
                         ML.linear_predict(b0, b, ["mileage", "year"]).alias("predicted")).withColumn(
        "residual", F.col("predicted") - F.col("price"))
    report = scored.where(F.col("is_test")).agg(ML.r_squared(scored, "price", "predicted").alias("holdout_r2")).select(
        F.lit(float(b0)).alias("intercept"), F.lit(float(b[0])).alias("coef_mileage"),
        F.lit(float(b[1])).alias("coef_year"), "holdout_r2")
    write_table(report, work_dir(spark, "reports/price_regression_holdout"))
    return scored


def price_polynomial_fit(spark: SparkSession, root: str, degrees=(1, 2, 3)) -> DataFrame:
    """Polynomial fits of price on year for each degree: coefficients in raw
    year powers, in-sample R^2 and the fitted curve at every integer year."""
    rows = _listings(spark, root).where(F.col("price") > 0).select("price", "year").cache()
    bounds = rows.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).collect()[0]
    years = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).select(F.col("id").cast("int").alias("year_point"))
    parts = []
    for d in degrees:
        coefs, m, s = ML.polynomial_fit(rows, "year", "price", d)
        fitted = rows.withColumn("__fit", ML.centred_poly(coefs, m, s, F.col("year")))
        r2 = fitted.agg(ML.r_squared(fitted, "price", "__fit").alias("r2")).collect()[0]["r2"]
        raw = ML.raw_coefficients(coefs, m, s)
        parts.append(years.select(
            F.lit(d).cast("int").alias("degree"), "year_point",
            F.array(*[F.lit(c) for c in raw]).cast("array<double>").alias("coefficients"),
            F.lit(r2).cast("double").alias("r2"),
            ML.centred_poly(coefs, m, s, F.col("year_point")).alias("fitted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def car_kmeans(spark: SparkSession, root: str, k: int = 3, n_init: int = 10, seed: int = 1) -> DataFrame:
    """K-means of listings on unscaled (price, mileage), best of ``n_init``
    starts; the best centres are polished with Lloyd steps so that each is
    the mean of the rows nearest to it."""
    rows = _priced_with_mileage(spark, root).select("listing_id", "price", "mileage").cache()
    best = ML.kmeans_fits(rows, ["price", "mileage"], ["listing_id"], [k], n_init, 100, seed)
    centers = ML.lloyd_polish(rows, ["price", "mileage"], [list(map(float, c)) for c in best[k][0]])
    idx, _ = ML.nearest_center(centers, ["price", "mileage"])
    cx = F.array(*[F.lit(c[0]) for c in centers])
    cy = F.array(*[F.lit(c[1]) for c in centers])
    return rows.select("listing_id", idx.cast("int").alias("cluster")).select(
        "listing_id", "cluster", cx[F.col("cluster")].alias("centroid_price"), cy[F.col("cluster")].alias("centroid_mileage"))


def car_kmeans_elbow(spark: SparkSession, root: str, ks=range(1, 16), n_init: int = 10, seed: int = 1) -> DataFrame:
    """Within-cluster sum of squares for each k (k = 1 is the total sum of
    squares, which MLlib does not fit), the table behind the elbow chart."""
    rows = _priced_with_mileage(spark, root).select("listing_id", "price", "mileage")
    out = [(1, ML.total_sum_of_squares(rows, ["price", "mileage"]))] if 1 in ks else []
    best = ML.kmeans_fits(rows, ["price", "mileage"], ["listing_id"], [k for k in ks if k > 1], n_init, 100, seed)
    out += [(k, float(cost)) for k, (_, cost) in sorted(best.items())]
    return spark.createDataFrame(out, "k int, wcss double")


def car_silhouette(spark: SparkSession, root: str, ks=(3, 4, 5), n_init: int = 10, seed: int = 1) -> DataFrame:
    """Mean silhouette, overall (cluster NULL) and per cluster, of the k-means
    clusterings for k = 3, 4 and 5, on Euclidean distance."""
    rows = _priced_with_mileage(spark, root).select(F.col("listing_id").alias("__row"), "price", "mileage").cache()
    parts = []
    best = ML.kmeans_fits(rows, ["price", "mileage"], ["__row"], ks, n_init, 100, seed)
    for k in ks:
        idx, _ = ML.nearest_center([list(map(float, c)) for c in best[int(k)][0]], ["price", "mileage"])
        assigned = rows.select("price", "mileage", idx.cast("int").alias("cluster"))
        scores = ML.silhouette_by_cells(assigned, ["price", "mileage"], "cluster")
        parts.append(scores.rollup("cluster").agg(F.count("*").alias("n"), F.avg("silhouette").alias("silhouette")).withColumn("k", F.lit(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("k", "cluster", "n", "silhouette")


def _lda(spark: SparkSession, root: str):
    rows = _priced_with_mileage(spark, root).select("listing_id", "price", "mileage", "title_status").cache()
    model = ML.lda_fit(rows, ["price", "mileage"], "title_status")
    return rows, model


def title_status_lda(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant of title status from price and mileage, fitted on
    all rows; predicted class and the salvage probability per listing."""
    rows, model = _lda(spark, root)
    scores = ML.lda_scores(model)
    return rows.select(
        "listing_id", F.col("title_status").alias("actual"),
        ML.lda_predict(scores, CLEAN).alias("predicted"),
        (ML.lda_probability(model, SALVAGE, scores) if SALVAGE in model["classes"] else F.lit(0.0)).alias("p_salvage"))


def title_status_decision_grid(spark: SparkSession, root: str, nx: int = 200, ny: int = 100) -> DataFrame:
    """Salvage probability of the discriminant model on an nx x ny grid of
    price and mileage over the model's rows; boundary where it is >= 0.5."""
    rows, model = _lda(spark, root)
    b = rows.agg(F.min("price").alias("p0"), F.max("price").alias("p1"),
                 F.min("mileage").alias("m0"), F.max("mileage").alias("m1")).collect()[0]
    grid = spark.range(nx * ny).select(
        (F.col("id") / F.lit(ny)).cast("int").alias("i"), (F.col("id") % F.lit(ny)).cast("int").alias("j"))
    grid = grid.select("i", "j",
                       (F.lit(b["p0"]) + F.col("i") * F.lit((b["p1"] - b["p0"]) / (nx - 1))).alias("price"),
                       (F.lit(b["m0"]) + F.col("j") * F.lit((b["m1"] - b["m0"]) / (ny - 1))).alias("mileage"))
    scores = ML.lda_scores(model)
    p = ML.lda_probability(model, SALVAGE, scores) if SALVAGE in model["classes"] else F.lit(0.0)
    return grid.withColumn("p_salvage", p).withColumn("boundary", F.col("p_salvage") >= 0.5)


def title_status_logistic(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Penalised logistic regression of salvage title on unscaled price and
    mileage; confusion counts with zero cells and the accuracy."""
    rows = _priced_with_mileage(spark, root).withColumn(
        "label", (F.col("title_status") == SALVAGE).cast("double"))
    model, data = ML.logistic_fit(rows, ["price", "mileage"], "label", c)
    pred = model.transform(data).select(
        F.col("label").cast("int").alias("actual"),
        (ML.probability_of_one(None) >= 0.5).cast("int").alias("predicted"))
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    full = cells.join(counts, ["actual", "predicted"], "left").na.fill(0, ["count"])
    acc = full.select(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))) / F.sum("count")).scalar()
    return full.select("actual", "predicted", F.col("count").cast("long").alias("count"), acc.alias("accuracy"))



STATE_PRICE_MILEAGE_REPORT_SQL = """
WITH priced AS (SELECT * FROM car_listings WHERE price > 0 AND mileage IS NOT NULL),
r AS (SELECT 'all' AS region, price, mileage FROM priced UNION ALL SELECT state, price, mileage FROM priced),
q AS (SELECT region, quantile_cont(price, [0.25, 0.75]) AS p, quantile_cont(mileage, [0.25, 0.75]) AS m FROM r GROUP BY region),
s AS (SELECT region, false AS cleaned, price, mileage FROM r
      UNION ALL
      SELECT r.region, true, price, mileage FROM r JOIN q ON r.region IS NOT DISTINCT FROM q.region
      WHERE price BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1])
        AND mileage BETWEEN m[1] - 1.5 * (m[2] - m[1]) AND m[2] + 1.5 * (m[2] - m[1])),
k AS (SELECT *, rank() OVER (PARTITION BY region, cleaned ORDER BY price)
                + (count(*) OVER (PARTITION BY region, cleaned, price) - 1) / 2 AS rp,
             rank() OVER (PARTITION BY region, cleaned ORDER BY mileage)
                + (count(*) OVER (PARTITION BY region, cleaned, mileage) - 1) / 2 AS rm FROM s),
f AS (SELECT region, cleaned, count(*) AS n, min(mileage) < max(mileage) AS line, min(price) < max(price) AS varied,
             CASE WHEN line AND varied THEN corr(mileage, price) END AS pearson,
             CASE WHEN line AND varied THEN corr(rm, rp) END AS spearman,
             CASE WHEN line THEN regr_slope(price, mileage) END AS slope,
             CASE WHEN line THEN regr_intercept(price, mileage) END AS intercept FROM k GROUP BY region, cleaned)
SELECT region, cleaned, n, pearson, spearman, slope, intercept, pearson * pearson AS r2 FROM f
"""


def state_price_mileage_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and regression line of price on mileage, overall and per
    state, with all listings and without the outliers of each region."""
    # marked keys tell the whole country, states and listings without a state apart
    keys = F.array(F.lit("*"), F.coalesce(F.concat(F.lit("="), "state"), F.lit("-")))
    rows = _priced_with_mileage(spark, root).select("price", "mileage", F.explode(keys).alias("key"))
    kept = rows
    for c in ("price", "mileage"):
        fences = iqr_fences(rows, c, ["key"]).select("key", F.col("fence_low").alias("low"), F.col("fence_high").alias("high"))
        kept = kept.join(fences, "key").where(F.col(c).between(F.col("low"), F.col("high"))).drop("low", "high")
    both = rows.withColumn("cleaned", F.lit(False)).unionByName(kept.withColumn("cleaned", F.lit(True)))
    region = F.when(F.col("key") == "*", "all").when(F.col("key") != "-", F.substr("key", F.lit(2)))
    return line_fits(both, "mileage", "price", ["key", "cleaned"]).select(
        region.alias("region"), "cleaned", "n", "pearson", "spearman", "slope", "intercept", "r2")
