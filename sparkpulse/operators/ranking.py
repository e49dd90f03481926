"""Running sums, average ranks and exact quantiles over rows of any number.

An unpartitioned ``Window.orderBy`` moves every row into one task, and so
does one large group or one frequent value. Here rows are first laid out in
sorted ranges over group, value and tie-break together, so that a large
group or a frequent value is spread over several ranges. Each range is
summed on its own, and what stands in earlier ranges is added afterwards.
Only groups that continue from one range into the next need that, which are
at most as many as there are ranges, so this small table is broadcast.

The layout is written to the checkpoint folder when a function is called.
Both passes then read the same rows in the same ranges, also after an
executor is lost or when a double sums to another last digit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkpulse.session import checkpoint_root

RANGE = "__range"
# Characters of a text key that decide its range; Spark samples the keys on the driver.
KEY_CHARS = 32


def sorted_ranges(df: DataFrame, order: Sequence[str | Column], ranges: int | None = None) -> DataFrame:
    """``df`` with the number ``__range`` of a sorted range for each row: rows
    of a lower range never come after rows of a higher one in ``order``.

    Range borders come from Spark's own sample of the keys. Without ``ranges``
    adaptive execution chooses their number by size.
    """
    checkpoint_root(df.sparkSession)
    laid = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return laid.withColumn(RANGE, F.spark_partition_id()).checkpoint()


def _range_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    kinds = dict(df.dtypes)
    return [F.substring(c, 1, KEY_CHARS) if kinds[c] == "string" else F.col(c) for c in columns]


def running_sums(
    df: DataFrame,
    sums: Mapping[str, str],
    order_col: str,
    by: Sequence[str] = (),
    descending: bool = False,
    tie_break: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Adds running sums of several columns in one pass.

    ``sums`` maps each new column to the column it adds up over the rows of
    the same ``by`` group up to and including the row itself, ordered by
    ``order_col`` (NULL first, or last if ``descending``) and then by
    ``tie_break``. ``totals`` maps new columns to columns summed over the whole
    group. Groups whose key is NULL are groups like any other. Rows equal in
    all these columns come in any order.
    """
    by, totals = list(by), dict(totals or {})
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    laid = sorted_ranges(df, [*_range_keys(df, by), order, *_range_keys(df, tie_break)], ranges)

    weights = sorted({*sums.values(), *totals.values()})
    own = [f"__own_{i}" for i in range(len(weights))]
    parts = laid.groupBy(*by, RANGE).agg(*[F.sum(w).alias(o) for w, o in zip(weights, own)])
    group = Window.partitionBy(*by)
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    at = {w: i for i, w in enumerate(weights)}
    spread = parts.select(
        *[F.col(c).alias(f"__by_{i}") for i, c in enumerate(by)], F.col(RANGE).alias("__at"),
        F.count("*").over(group).alias("__parts"),
        *[F.sum(own[at[w]]).over(earlier).alias(f"__before_{i}") for i, w in enumerate(sums.values())],
        *[F.sum(own[at[w]]).over(group).alias(f"__all_{i}") for i, w in enumerate(totals.values())],
    ).where("__parts > 1")

    inside = Window.partitionBy(*by, RANGE)
    upto = inside.orderBy(order, *tie_break).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = laid.select(
        "*", *[F.sum(w).over(upto).alias(f"__upto_{i}") for i, w in enumerate(sums.values())],
        *[F.sum(w).over(inside).alias(f"__here_{i}") for i, w in enumerate(totals.values())],
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__by_{i}")) for i, c in enumerate(by)], F.col(RANGE) == F.col("__at"))
    found = local.join(F.broadcast(spread), same, "left")
    return found.select(
        *[c for c in df.columns if c not in sums and c not in totals],
        *[F.when(F.col(f"__before_{i}").isNull(), F.col(f"__upto_{i}")).otherwise(F.col(f"__before_{i}") + F.col(f"__upto_{i}")).alias(c)
          for i, c in enumerate(sums)],
        *[F.coalesce(f"__all_{i}", f"__here_{i}").alias(c) for i, c in enumerate(totals)],
    )


def running_sum(df: DataFrame, weight: str, order_col: str, by: Sequence[str] = (), descending: bool = False,
                tie_break: Sequence[str] = (), out: str = "cum", ranges: int | None = None) -> DataFrame:
    """``running_sums`` of the single column ``weight`` into ``out``."""
    return running_sums(df, {out: weight}, order_col, by, descending, tie_break, ranges=ranges)


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """One row per distinct non-NULL ``value`` within ``by``: ``ties`` (its
    count) and ``rank``, the average 1-based rank that tied values share."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("ties"))
    cum = running_sum(counts, "ties", value, by=by, ranges=ranges)
    return cum.select(
        *by, value, "ties",
        (F.col("cum") - (F.col("ties") - F.lit(1)) / F.lit(2.0)).alias("rank"),
    )


def with_ranks(df: DataFrame, ranks: Mapping[str, str], by: Sequence[str] = (), first: bool = False, ranges: int | None = None) -> DataFrame:
    """Adds the ranks, from 1, of several numeric columns within ``by``.

    ``ranks`` maps each new column to the column it ranks. Equal values share
    their average rank, or the ``first`` of their ranks. All columns share
    one layout: their distinct values are counted and ranked as one table. Rows
    must have no NULL in these columns; NaN is a value above all others.
    """
    columns = list(ranks.values())
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(i).alias("__column"), F.col(c).cast("double").alias("__value")) for i, c in enumerate(columns)
    ])).alias("__x")).select(*by, "__x.*")
    found = value_ranks(long, "__value", [*by, "__column"], ranges)
    rank = F.col("rank") - (F.col("ties") - 1) / 2 if first else F.col("rank")
    out = df
    for i, (name, c) in enumerate(ranks.items()):
        own = found.where(F.col("__column") == i).select(
            *[F.col(b).alias(f"__by_{j}") for j, b in enumerate(by)], "__value", rank.alias(name))
        same = reduce(Column.__and__, [F.col(b).eqNullSafe(F.col(f"__by_{j}")) for j, b in enumerate(by)],
                      F.col(c).cast("double") == F.col("__value"))
        out = out.join(own, same).drop("__value", *[f"__by_{j}" for j in range(len(by))])
    return out


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles (position ``p * (n - 1)`` from 0) of
    ``value`` per ``by`` group, one column per probability, plus ``n``.

    Equal to Spark's ``percentile`` and DuckDB's ``quantile_cont``, but works
    by rank over distinct values, so a group of any size never has to fit in
    one aggregation buffer. Each distinct value knows the positions it covers,
    and one aggregate picks those that the probabilities ask for.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__t"))
    cum = running_sums(counts, {"__upto": "__t"}, value, by=by, totals={"n": "__t"}, ranges=ranges)
    v = F.col(value).cast("double")

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("__upto")) & (position >= F.col("__upto") - F.col("__t")), v))

    picked = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("n") - 1)
        picked += [at(F.floor(position)).alias(f"__low_{i}"), at(F.ceil(position)).alias(f"__high_{i}")]
    found = cum.groupBy(*by, "n").agg(*picked)

    def between(i: int, p: float) -> Column:
        position = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"__low_{i}"), F.col(f"__high_{i}")
        return low + (position - F.floor(position)) * (high - low)

    return found.select(*by, "n", *[between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))])


def row_index(df: DataFrame, order_col: str, by: Sequence[str] = (), out: str = "idx",
              tie_break: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Adds a 0-based position of each row within ``by`` in the order of
    ``order_col`` then ``tie_break``; rows equal in all of them come in any order."""
    counted = running_sums(df.withColumn("__one", F.lit(1)), {out: "__one"}, order_col, by, tie_break=tie_break, ranges=ranges)
    return counted.withColumn(out, F.col(out) - 1).drop("__one")
