"""ABC (Pareto) classification of items by a measure.

Items are sorted by the measure descending (ties by item key), the running
share includes the item itself, and an item is A while ``100 * cum <= 80 *
total``, B while ``<= 95 * total`` and C after; the item that crosses 80% is
therefore not A. Money is summed as decimal so that the class of an item at
a threshold does not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.operators.ranking import running_sums

MONEY = "decimal(18,6)"


def money_amount(price: str = "price", quantity: str = "quantity") -> Column:
    """``price * quantity`` as an exact decimal."""
    return F.col(price).cast(MONEY) * F.col(quantity).cast("decimal(19,0)")


def abc_class(cum: Column, total: Column, cuts: Sequence[float] = (80, 95), labels: str = "ABC") -> Column:
    """Class from the running sum and the total; NULL when the total is <= 0."""
    expr = F.when(total <= 0, F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(F.lit(100) * cum <= F.lit(cut) * total, F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))


def abc_classify(items: DataFrame, item: str, measure: str, by: Sequence[str] = (),
                 cuts: Sequence[float] = (80, 95), out: str = "abc_class") -> DataFrame:
    """Adds ``cum``, ``total`` and the class of each item of ``items`` (one
    row per item and ``by`` group) by ``measure``. The running sum is computed
    range by range, never in a single partition."""
    summed = running_sums(items, {"cum": measure}, measure, by, descending=True, tie_break=[item], totals={"total": measure})
    return summed.withColumn(out, abc_class(F.col("cum"), F.col("total"), cuts))
