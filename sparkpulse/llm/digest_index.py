"""Removal of exact copies against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged
from sparkpulse.session import checkpoint_root, path_exists

# What the index keeps beside a digest: the document and, as ids can repeat, its row in the table it came with.
ROW = "doc_id BIGINT, run BIGINT, row BIGINT"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


class DigestIndex:
    """The digests seen so far, with the row that brought each of them first.

    The index is a table in the folder ``path``, bucketed and sorted by
    digest. A batch is deduplicated by a sort-merge anti join, for which only
    the batch is shuffled, and what is new is appended as one sorted file per
    bucket. The files outlive the session: another one that names the same
    folder and number of buckets goes on where this one stopped.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str = ROW, buckets: int | None = None):
        """``columns`` lists, in SQL form, what is kept beside ``digest``.

        There are as many ``buckets`` as the session has shuffle partitions,
        unless a number is given. It must be the same each time a folder is opened.
        """
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digests_{uuid.uuid4().hex}"
        self.schema = f"digest BINARY, {columns}"
        if path_exists(spark, path):
            self._register()

    def _register(self) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.table} ({self.schema}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def rows(self) -> DataFrame:
        """All digests with the row that brought each."""
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.table)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose digest the index lacks."""
        dealt = batch.repartition(self.buckets, "digest")
        if not self.spark.catalog.tableExists(self.table):
            return dealt
        return dealt.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")

    def add(self, batch: DataFrame) -> None:
        """Appends the new digests of ``batch``, which has one row per digest."""
        columns = self.rows().columns
        (
            self.unseen(batch).select(columns).write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table)
        )

    def close(self) -> None:
        """Forgets the table in this session; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def _judged(docs: DataFrame, payload: list[Column], index: DigestIndex | None, batches: int) -> DataFrame:
    spark = docs.sparkSession
    index = index or DigestIndex(spark, f"{checkpoint_root(spark).rstrip('/')}/digests-{uuid.uuid4().hex}")
    rows = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"), *payload)
        .withColumns({"run": F.lit(uuid.uuid4().int >> 65), "row": F.monotonically_increasing_id()}),
        "digests",
    )
    first, last = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    behind = (F.lit(float(last or 0)) - F.col("doc_id").cast("double")) / (float(last or 0) - float(first or 0) + 1)
    batch = F.coalesce(F.least(F.floor(behind * batches), F.lit(batches - 1)), F.lit(batches - 1))
    for number in range(batches):
        newest = F.max(F.struct("doc_id", "run", "row")).alias("newest")
        index.add(rows.where(batch == number).groupBy("digest").agg(newest).select("digest", "newest.*"))

    # Written first, so that both sides of the last join are shuffled and Spark can split a text with very many copies.
    groups = staged(
        rows.groupBy("digest").agg(F.count("*").alias("group_size"))
        .join(index.rows().toDF("digest", "keep_id", "keep_run", "keep_row"), "digest"),
        "digest-groups",
    )
    kept = (F.col("run") == F.col("keep_run")) & (F.col("row") == F.col("keep_row"))
    return rows.join(groups, "digest").withColumn("kept", kept)


def exact_copies(docs: DataFrame, index: DigestIndex | None = None, batches: int = 4) -> DataFrame:
    """Which row of ``docs`` stands for each distinct text.

    Texts are equal when they are identical after lower-casing A-Z. Returns one
    row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (``doc_id`` of
    the row that stays), ``group_size`` and ``kept``. Of equal texts the row
    with the largest ``doc_id`` stays; a null id is smaller than any other, and
    of repeated rows one stays. Null and empty texts are equal. No other column
    of ``docs`` is read.

    ``docs`` goes through ``index`` in ``batches`` parts, those with the
    largest ids first, the way a growing corpus would arrive. An index (with
    the columns ``ROW``) that already holds texts keeps their rows: copies of
    them are dropped, and ``keep_id`` then names a document of an earlier table.
    Without an index a fresh one is made.
    """
    return _judged(docs, [], index, batches).select("doc_id", "digest", "keep_id", "group_size", "kept")


def without_exact_copies(docs: DataFrame, index: DigestIndex | None = None, batches: int = 4) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``exact_copies`` keeps."""
    return _judged(docs, [F.struct("*").alias("doc")], index, batches).where("kept").select("doc.*")
