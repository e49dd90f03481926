"""Column profile of any table: type, non-null count and row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.columns import quote_name
from sparkpulse.sources.tables import SCHEMAS, read_table

PROFILED_TABLES = tuple(SCHEMAS)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: its SQL type name, non-null values and the
    table's rows, all counted in a single aggregate pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(quote_name(c))).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("spark_type"),
                        F.col(f"__nn{i}").alias("non_null")) for i, c in enumerate(cols)]
    return counts.select(F.lit(table_name).alias("table_name"), "__rows", F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "e.spark_type", "e.non_null", F.col("__rows").alias("rows"))


def table_profile(spark: SparkSession, root: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """The profile of every named table, unioned."""
    out = None
    for t in tables:
        p = profile_columns(read_table(spark, root, t), t)
        out = p if out is None else out.unionByName(p)
    return out
