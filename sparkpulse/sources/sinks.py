"""Writers: partitioned tables with idempotent reruns, the report outbox and
CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkpulse.session import path_exists

ROWS_PER_FILE = 500_000  # of a partition that a batch appends to
ROWS_PER_TASK = 250_000


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrites only the partitions present in ``df`` (dynamic overwrite), so
    rerunning a job replaces its own partitions and leaves the rest.

    Rows are first rebalanced on the partition columns: adaptive execution
    merges small hash partitions and splits large ones, so each output
    partition gets a few right-sized files instead of one file per task,
    and a very large partition is still written by many tasks."""
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).format(fmt).save(path))


def rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` hashed on ``columns`` with the rebalance hint, for partitioned writes."""
    return df.hint("rebalance", *columns)


def write_outbox(messages: DataFrame, path: str, run_key: str = "run_key") -> None:
    """Publishes report or alert rows. One partition per (kind, run key): a
    rerun for the same run key replaces what it sent before instead of
    sending it again."""
    write_partitioned(messages, path, ["kind", run_key])


def outbox_rows(df: DataFrame, kind: str, run_key: str, text: F.Column) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.lit(run_key).alias("run_key"), text.alias("message"))


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """CSV export with a header row; values with separators, quotes or
    padding are quoted so that they read back unchanged."""
    out = df.select(*columns) if columns else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def dealt_out(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` hashed on ``by`` into so many parts that a task holds about
    ``ROWS_PER_TASK`` of ``rows`` rows, however large the table is."""
    parts = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *by) if parts > usual else df.repartition(*by)


def row_key(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that stand for a whole row; null is a value of its own."""
    empty = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*columns, *empty).alias("__key_a"), F.xxhash64(*empty, *reversed(columns)).alias("__key_b")]


def append_new_rows(batch: DataFrame, table: str, partition_col: str) -> list:
    """Appends the rows of ``batch`` that ``table`` does not hold yet, each once,
    so a replayed batch appends nothing. Returns the touched partition values.

    Rows are shuffled once, by partition and a slice of their key. Each task then
    sorts out repeats and writes its slices. Of stored rows, only those of touched
    partitions are read, and only their 128-bit keys are shuffled. Slices and tasks
    become more as the table grows, not larger."""
    spark, columns = batch.sparkSession, batch.columns
    sizes = dict(batch.groupBy(partition_col).count().collect())
    touched = [*sizes]
    if not touched:
        return touched
    rows = batch.select("*", *row_key(columns), F.lit(False).alias("__stored"))
    if path_exists(spark, table):
        stored = spark.read.parquet(table).where(F.col(partition_col).isin(touched))
        for value, n in stored.groupBy(partition_col).count().collect():
            sizes[value] = sizes.get(value, 0) + n
        rows = rows.unionByName(stored.select(partition_col, *row_key(columns), F.lit(True).alias("__stored")), allowMissingColumns=True)
    slices = -(-max(sizes.values()) // ROWS_PER_FILE)
    parts = [partition_col, "__slice"]
    dealt = dealt_out(rows.withColumn("__slice", F.pmod("__key_a", F.lit(slices))), sum(sizes.values()), *parts)
    same = Window.partitionBy(*parts, "__key_a", "__key_b").orderBy(F.desc("__stored"))
    new = dealt.withColumn("__copy", F.row_number().over(same)).where("__copy = 1 AND NOT __stored")
    new.select(columns).write.mode("append").partitionBy(partition_col).parquet(table)
    return touched
