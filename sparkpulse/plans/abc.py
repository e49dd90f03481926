"""ABC product analysis of shop invoice lines: revenue and quantity classes
per stock code, two-letter codes, per-country classes, labelled invoice
lines, and a spend comparison of exclusive product cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.operators import experiments as E
from sparkpulse.operators.distributions import iqr_outliers
from sparkpulse.operators.pareto import abc_classify, money_amount
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import write_csv
from sparkpulse.sources.tables import read_table


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Stored invoice lines with exact repeats kept once and the trimmed item key."""
    return lines.dropDuplicates().withColumn("item", F.trim("stock_code"))


def item_codes(lines: DataFrame) -> DataFrame:
    """Per item: revenue, quantity, their classes and the two-letter code."""
    items = distinct_lines(lines).groupBy("item").agg(
        F.sum(money_amount()).alias("revenue_dec"), F.sum("quantity").alias("quantity"))
    by_rev = abc_classify(items, "item", "revenue_dec", out="revenue_class").drop("cum", "total")
    by_qty = abc_classify(by_rev, "item", "quantity", out="quantity_class").drop("cum", "total")
    return by_qty.select(
        F.col("item").alias("stock_code"), F.col("revenue_dec").cast("double").alias("revenue"), "quantity",
        "revenue_class", "quantity_class",
        F.concat("revenue_class", "quantity_class").alias("abc_code"))


_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
it AS (SELECT trim(stock_code) AS stock_code, sum(CAST(price AS DECIMAL(18,6)) * quantity) AS rev,
              CAST(sum(quantity) AS BIGINT) AS quantity FROM l GROUP BY 1),
r AS (SELECT *, sum(rev) OVER (ORDER BY rev DESC, stock_code ROWS UNBOUNDED PRECEDING) AS rcum,
             sum(rev) OVER () AS rtot,
             sum(quantity) OVER (ORDER BY quantity DESC, stock_code ROWS UNBOUNDED PRECEDING) AS qcum,
             sum(quantity) OVER () AS qtot FROM it),
c AS (SELECT stock_code, CAST(rev AS DOUBLE) AS revenue, quantity,
        CASE WHEN rtot <= 0 THEN NULL WHEN 100 * rcum <= 80 * rtot THEN 'A' WHEN 100 * rcum <= 95 * rtot THEN 'B'
             ELSE 'C' END AS revenue_class,
        CASE WHEN qtot <= 0 THEN NULL WHEN 100 * qcum <= 80 * qtot THEN 'A' WHEN 100 * qcum <= 95 * qtot THEN 'B'
             ELSE 'C' END AS quantity_class FROM r)
"""

ABC_PRODUCT_REPORT_SQL = _ITEMS_SQL + """
SELECT *, revenue_class || quantity_class AS abc_code FROM c
"""


def abc_product_report(spark: SparkSession, root: str) -> DataFrame:
    """Classes and codes per stock code. The labelled invoice lines and the
    item counts per code are exported as CSV with a header."""
    codes = item_codes(read_table(spark, root, "invoice_lines")).cache()
    export = work_dir(spark, "exports/abc_product_report")
    write_csv(label_lines(read_table(spark, root, "invoice_lines"), codes), f"{export}/labelled_lines")
    write_csv(code_counts(codes).orderBy("abc_code"), f"{export}/code_counts")
    return codes


ABC_CLASSIFY_BY_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
it AS (SELECT country, trim(stock_code) AS stock_code, sum(CAST(price AS DECIMAL(18,6)) * quantity) AS rev
       FROM l GROUP BY 1, 2),
r AS (SELECT *, sum(rev) OVER (PARTITION BY country ORDER BY rev DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cum,
             sum(rev) OVER (PARTITION BY country) AS tot FROM it)
SELECT country, stock_code, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN tot <= 0 THEN NULL ELSE CAST(100 * cum AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share,
  CASE WHEN tot <= 0 THEN NULL WHEN 100 * cum <= 80 * tot THEN 'A' WHEN 100 * cum <= 95 * tot THEN 'B'
       ELSE 'C' END AS abc_class
FROM r
"""


def abc_classify_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue classes of items computed separately within each country."""
    lines = distinct_lines(read_table(spark, root, "invoice_lines"))
    items = lines.groupBy("country", "item").agg(F.sum(money_amount()).alias("revenue_dec"))
    c = abc_classify(items, "item", "revenue_dec", by=["country"])
    return c.select(
        "country", F.col("item").alias("stock_code"), F.col("revenue_dec").cast("double").alias("revenue"),
        F.when(F.col("total") > 0, F.col("cum").cast("double") * 100 / F.col("total").cast("double")).alias("cum_share"),
        "abc_class")


def code_counts(codes: DataFrame) -> DataFrame:
    classified = codes.where(F.col("abc_code").isNotNull())
    counts = classified.groupBy("abc_code").agg(F.count(F.lit(1)).alias("items"))
    total = classified.select(F.count(F.lit(1))).scalar()
    return counts.select("abc_code", "items", (F.col("items") / total).alias("share"))


ABC_MATRIX_COUNTS_SQL = _ITEMS_SQL + """
SELECT revenue_class || quantity_class AS abc_code, CAST(count(*) AS BIGINT) AS items,
       count(*) / sum(count(*)) OVER () AS share
FROM c WHERE revenue_class IS NOT NULL AND quantity_class IS NOT NULL GROUP BY 1
"""


def abc_matrix_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of items per two-letter code."""
    return code_counts(item_codes(read_table(spark, root, "invoice_lines")))


def label_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct line with its item's code, joined on the trimmed code
    alone; codes has one row per item, so no line is multiplied."""
    keyed = distinct_lines(lines)
    return keyed.join(codes.select(F.col("stock_code").alias("item"), "abc_code"), "item", "left").select(
        "invoice_id", "stock_code", "description", "quantity", "price", "invoice_date", "abc_code")


ABC_LABEL_LINES_SQL = _ITEMS_SQL + """
SELECT l.invoice_id, l.stock_code, l.description, l.quantity, l.price, l.invoice_date,
       c.revenue_class || c.quantity_class AS abc_code
FROM l LEFT JOIN c ON trim(l.stock_code) = c.stock_code
"""


def abc_label_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct invoice line labelled with its item's ABC code."""
    lines = read_table(spark, root, "invoice_lines")
    return label_lines(lines, item_codes(lines))


HOT_A, HOT_B = "90417K", "31208"


def exclusive_cohort_spend(spark: SparkSession, root: str, product_a: str = HOT_A, product_b: str = HOT_B) -> DataFrame:
    """Total spend of customers who bought ``product_a`` but not ``product_b``
    against those who bought the reverse, compared with a Welch test;
    customers with both or neither drop out."""
    lines = distinct_lines(read_table(spark, root, "invoice_lines")).where(F.col("customer_id").isNotNull())
    per_customer = lines.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("spend"),
        F.max((F.col("item") == product_a).cast("int")).alias("has_a"),
        F.max((F.col("item") == product_b).cast("int")).alias("has_b"))
    cohorts = per_customer.where(F.col("has_a") != F.col("has_b")).withColumn(
        "cohort", F.when(F.col("has_a") == 1, F.lit("a")).otherwise(F.lit("b")))
    return E.welch_ttest(cohorts, "spend", "cohort", "a", "b").select(
        "n_a", "n_b", "mean_a", "mean_b", "t_stat", "df", "p_value")


INVOICE_MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', invoice_date)) AS DATE) AS month, country, sum(price * quantity) AS revenue,
       count(DISTINCT invoice_id) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_id) FILTER (WHERE invoice_id LIKE 'C%') / count(DISTINCT invoice_id) AS cancelled_share
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1, 2
"""


def invoice_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, invoices, customers and the share of cancellations per month and country."""
    lines = read_table(spark, root, "invoice_lines").dropDuplicates()
    cancelled = F.count_distinct(F.when(F.col("invoice_id").startswith("C"), F.col("invoice_id")))
    return lines.groupBy(F.trunc("invoice_date", "month").alias("month"), "country").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"), F.count_distinct("invoice_id").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"), F.try_divide(cancelled, F.count_distinct("invoice_id")).alias("cancelled_share"))


ROWS_SEEN_ONCE_SQL = """
WITH q AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM invoice_lines)
SELECT * FROM (SELECT * FROM invoice_lines UNION ALL
               SELECT l.* FROM invoice_lines l, q WHERE quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
GROUP BY ALL HAVING count(*) = 1
"""


def seen_once(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that occur exactly once in two tables taken together, NULL being equal to NULL."""
    return a.unionByName(b).groupBy(*a.columns).agg(F.count("*").alias("__n")).where("__n = 1").drop("__n")


def rows_seen_once(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that the removal of quantity outliers takes out."""
    lines = read_table(spark, root, "invoice_lines")
    inliers = iqr_outliers(lines.withColumn("__all", F.lit(1)), "quantity", ["__all"], keep="inliers")
    return seen_once(lines, inliers.select(lines.columns))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, trim(stock_code) AS item FROM invoice_lines WHERE invoice_id NOT LIKE 'C%'),
n AS (SELECT item, count(*) AS invoices FROM i GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS invoices_both, any_value(na.invoices) AS invoices_a,
       any_value(nb.invoices) AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM i) / (any_value(na.invoices) * any_value(nb.invoices)) AS lift
FROM i a JOIN i b ON a.invoice_id = b.invoice_id AND a.item < b.item JOIN n na ON na.item = a.item JOIN n nb ON nb.item = b.item
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def items_bought_together(spark: SparkSession, root: str, least: int = 2) -> DataFrame:
    """Pairs of items found together on at least ``least`` invoices, with lift."""
    items = read_table(spark, root, "invoice_lines").where(~F.col("invoice_id").startswith("C")).select(
        "invoice_id", F.trim("stock_code").alias("item")).distinct()
    counts = items.groupBy("item").agg(F.count("*").alias("invoices"))
    # an item on fewer invoices is in no such pair
    frequent = items.join(counts.where(F.col("invoices") >= least), "item", "left_semi")
    pairs = frequent.withColumnRenamed("item", "item_a").join(frequent.withColumnRenamed("item", "item_b"), "invoice_id").where("item_a < item_b")
    both = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("invoices_both")).where(F.col("invoices_both") >= least)
    total = items.agg(F.count_distinct("invoice_id")).scalar()
    return (both.join(counts.toDF("item_a", "invoices_a"), "item_a").join(counts.toDF("item_b", "invoices_b"), "item_b")
            .select("item_a", "item_b", "invoices_both", "invoices_a", "invoices_b",
                    (F.col("invoices_both") * total / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift")))
