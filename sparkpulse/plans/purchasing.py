"""What the shop should keep in stock: revenue classes beside steadiness of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.operators.pareto import abc_classify, money_amount
from sparkpulse.plans.abc import distinct_lines
from sparkpulse.sources.tables import read_table

PURCHASE_PLAN_CLASSES_SQL = """
WITH l AS (SELECT *, trim(stock_code) AS item, date_trunc('week', timezone('UTC', invoice_date)) AS week
           FROM (SELECT DISTINCT * FROM invoice_lines)),
items AS (SELECT item, sum(CAST(price AS DECIMAL(18,6)) * quantity) AS rev FROM l GROUP BY item),
ranked AS (SELECT item, sum(rev) OVER (ORDER BY rev DESC, item ROWS UNBOUNDED PRECEDING) AS cum, sum(rev) OVER () AS total FROM items),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM l),
demand AS (SELECT i.item, w.week, coalesce(sum(l.quantity), 0) AS demand
           FROM items i CROSS JOIN weeks w LEFT JOIN l ON l.item = i.item AND l.week = w.week GROUP BY 1, 2),
steady AS (SELECT item, avg(demand) AS weekly_mean, CASE WHEN sum(demand) > 0 THEN stddev_pop(demand) / avg(demand) END AS cv
           FROM demand GROUP BY item),
classed AS (SELECT item AS stock_code,
                   CASE WHEN total <= 0 THEN NULL WHEN 100 * cum <= 80 * total THEN 'A' WHEN 100 * cum <= 95 * total THEN 'B'
                        ELSE 'C' END AS revenue_class, weekly_mean, cv,
                   CASE WHEN cv IS NULL THEN NULL WHEN round(cv, 9) <= 0.5 THEN 'X' WHEN round(cv, 9) <= 1 THEN 'Y'
                        ELSE 'Z' END AS demand_class
            FROM ranked JOIN steady USING (item))
SELECT *, revenue_class || demand_class AS plan_class FROM classed
"""


def weekly_demand(lines: DataFrame) -> DataFrame:
    """Per item: revenue, mean weekly demand and its coefficient of variation.

    Weeks without lines count as 0 through the number of weeks, so no row is made
    for them. With W weeks, sum S and sum of squares Q the coefficient is
    sqrt(W * Q - S * S) / S; the part under the root is a whole number and exact."""
    week = F.to_date(F.date_trunc("week", "invoice_date"))
    span = lines.agg((F.datediff(F.max(week), F.min(week)) / 7 + 1).cast("decimal(6,0)")).scalar()
    items = lines.groupBy("item", week.alias("week")).agg(
        F.sum(money_amount()).alias("revenue"), F.sum("quantity").cast("decimal(15,0)").alias("demand"),
    ).groupBy("item").agg(
        F.sum("revenue").alias("revenue"), F.sum("demand").cast("decimal(16,0)").alias("s"),
        F.sum(F.col("demand") * F.col("demand")).cast("decimal(31,0)").alias("q")).withColumn("w", span)
    spread = F.sqrt((F.col("w") * F.col("q") - F.col("s") * F.col("s")).cast("double"))
    return items.select("item", "revenue", (F.col("s").cast("double") / F.col("w").cast("double")).alias("weekly_mean"),
                        F.when(F.col("s") > 0, spread / F.col("s").cast("double")).alias("cv"))


def purchase_plan_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each item's revenue class (A, B, C) with its demand class: X for steady
    weekly demand, Y for changing and Z for erratic, such as AX."""
    items = weekly_demand(distinct_lines(read_table(spark, root, "invoice_lines")))
    cv = F.round("cv", 9)
    demand_class = F.when(cv <= 0.5, "X").when(cv <= 1, "Y").when(cv.isNotNull(), "Z")
    classed = abc_classify(items, "item", "revenue", out="revenue_class").withColumn("demand_class", demand_class)
    return classed.select(F.col("item").alias("stock_code"), "revenue_class", "weekly_mean", "cv", "demand_class",
                          F.concat("revenue_class", "demand_class").alias("plan_class"))
