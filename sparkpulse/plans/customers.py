"""Shop customers: who bought lately, often and for much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import utc_day
from sparkpulse.operators.pareto import money_amount
from sparkpulse.operators.ranking import with_ranks
from sparkpulse.sources.tables import read_table

CUSTOMER_RFM_SCORES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
c AS (SELECT customer_id,
             (SELECT max(CAST(timezone('UTC', invoice_date) AS DATE)) FROM l)
             - max(CAST(timezone('UTC', invoice_date) AS DATE)) FILTER (WHERE invoice_id NOT LIKE 'C%') AS recency_days,
             count(DISTINCT invoice_id) FILTER (WHERE invoice_id NOT LIKE 'C%') AS frequency,
             sum(CAST(price AS DECIMAL(18,6)) * quantity) AS exact
      FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING frequency > 0)
SELECT customer_id, CAST(recency_days AS INT) AS recency_days, frequency, CAST(exact AS DOUBLE) AS money,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INT) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INT) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY round(exact, 2)) - 1) / count(*) OVER ()) AS INT) AS m_score
FROM c
"""


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Days since the last purchase, number of purchases and money spent per
    customer, each with a score from 1 to 5 by the share of customers it beats."""
    lines = read_table(spark, root, "invoice_lines").dropDuplicates()
    bought = ~F.col("invoice_id").startswith("C")
    day = utc_day("invoice_date")
    customers = lines.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max(F.when(bought, day)).alias("last"), F.count_distinct(F.when(bought, F.col("invoice_id"))).alias("frequency"),
        F.sum(money_amount()).alias("exact"),
    ).where("frequency > 0").select(
        "customer_id", F.datediff(lines.agg(F.max(day)).scalar(), "last").alias("recency_days"), "frequency",
        F.col("exact").cast("double").alias("money"), F.round("exact", 2).alias("cents")).cache()
    ranked = with_ranks(customers.withColumn("fresh", -F.col("recency_days")), {"r": "fresh", "f": "frequency", "m": "cents"}, first=True)
    customers_all = customers.agg(F.count("*")).scalar()
    scores = [(1 + F.floor(5 * (F.col(c) - 1) / customers_all)).cast("int").alias(f"{c}_score") for c in "rfm"]
    return ranked.select("customer_id", "recency_days", "frequency", "money", *scores)
