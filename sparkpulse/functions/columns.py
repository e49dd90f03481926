"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def str_clean(c: str | Column) -> Column:
    """Lower-cased text with leading and trailing white space of any kind removed."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def collapse_space(c: str | Column) -> Column:
    """Trimmed text with every inner run of white space replaced by one space."""
    return F.regexp_replace(F.regexp_replace(col(c), r"(?U)\s+", " "), r"^ | $", "")


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den``, NULL when the denominator is 0 or NULL."""
    ratio = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return ratio * F.lit(float(scale)) if scale != 1.0 else ratio


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone (UTC)."""
    return F.to_date(col(c))


def time_bucket(c: str | Column, minutes: int = 15) -> Column:
    """Start of the aligned ``minutes`` interval that holds the timestamp."""
    return F.window(col(c), f"{minutes} minutes").start


def slot_label(c: str | Column) -> Column:
    """Time of day as ``HH:mm``."""
    return F.date_format(col(c), "HH:mm")


def bin_by_edges(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed labelled bins: ``x <= edges[0]`` gets ``labels[0]``, and so on;
    values above the last edge get the last label. NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    x = col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns with missing values counted as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def weekday_monday1(c: str | Column) -> Column:
    """Weekday number with Monday = 1 and Sunday = 7."""
    return F.weekday(col(c)) + F.lit(1)


def day_name(c: str | Column) -> Column:
    """English weekday name, e.g. ``Monday``."""
    return F.date_format(col(c), "EEEE")


def quote_name(name: str) -> str:
    """Backtick-quotes a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"
