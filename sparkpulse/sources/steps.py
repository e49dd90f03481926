"""Intermediate tables of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkpulse.session import work_dir


class StepTable:
    """A table that each step of a job replaces. A step is written to a folder of
    its own in the shared state folder and read back, which cuts its lineage and
    outlives lost executors; the step before it is then removed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.step = spark, work_dir(spark, name, fresh=True), 0

    def replace(self, rows: DataFrame) -> DataFrame:
        written = f"{self.folder}/step-{self.step}"
        rows.write.parquet(written)
        if self.step:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/step-{self.step - 1}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self.step += 1
        return self.spark.read.schema(rows.schema).parquet(written)
