"""Tables that are replaced as a whole: each run writes a new version in a folder
of its own, then a small file is switched to it. Readers always find one complete
version, and an interrupted run changes nothing they see. Earlier versions stay
until whoever owns the folder removes them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkpulse.session import path_exists
from sparkpulse.sources.sinks import rebalanced

POINTER = "CURRENT"


def _files(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(conf)


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as the current version of ``table`` and returns its folder."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = rebalanced(df, partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(f"{table}/{version}")

    jvm = spark.sparkContext._jvm
    written, files = _files(spark, f"{table}/_{version}")
    out = files.create(written)
    out.write(bytearray(version.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(written), files.makeQualified(_files(spark, f"{table}/{POINTER}")[0]), options)
    return f"{table}/{version}"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the version published last, if there is any."""
    if not path_exists(spark, f"{table}/{POINTER}"):
        return None
    return f"{table}/{spark.read.text(f'{table}/{POINTER}').first()[0]}"
