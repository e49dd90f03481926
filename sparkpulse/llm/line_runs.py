"""Removal of lines that many documents share, counted over levelled sorted runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.llm.rows import KEY, key_columns, packed
from sparkpulse.llm.staging import staged
from sparkpulse.llm.words import text_bytes
from sparkpulse.session import checkpoint_root
from sparkpulse.sources.versions import current_version, publish

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """128-bit keys of a text's lines, trimmed and lower-cased in A-Z; null for a blank line."""

    def key(line: Column) -> Column:
        plain = F.btrim(F.translate(line, UPPER, LOWER), F.lit(WHITE_SPACE))
        return F.when(plain != "", F.unhex(F.md5(plain)))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), key)


class LineRuns:
    """Document counts of line keys, kept as sorted runs that are merged level by level.

    A batch becomes one run of level 0. As soon as a level holds ``fanout``
    runs, they are merged into one run of the next level, so a key is
    rewritten once per level and not once per batch. Keys that a single run
    already shows in ``min_docs`` documents are settled: later batches drop
    them by an anti join and add only what is still open.

    The runs lie in ``folder``, beside a list of them that is switched once a
    batch is complete. A later session that names the same folder goes on
    where this one stopped, and an interrupted batch leaves no trace in the
    counts. Without a folder a fresh one is taken. Runs that were merged stay
    on disk until whoever owns the folder removes them.
    """

    def __init__(self, min_docs: int, fanout: int = 4, folder: str | None = None):
        self.spark = SparkSession.active()
        self.min_docs, self.fanout = min_docs, fanout
        self.folder = folder or f"{checkpoint_root(self.spark).rstrip('/')}/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.batches: list[str] = []
        listed = current_version(self.spark, f"{self.folder}/list") if folder else None
        if listed:
            stored, self.levels, self.batches = self.spark.read.parquet(listed).select("min_docs", "levels", "batches").first()
            if stored != min_docs:
                raise ValueError(f"{folder} counts lines up to {stored} documents, not {min_docs}")

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _runs(self) -> list[DataFrame]:
        return [self._run(name) for level in self.levels for name in level]

    def add(self, keys: DataFrame, batch: str | None = None) -> None:
        """Counts a batch; ``keys`` has one row per document and distinct line ``key``.

        A ``batch`` with a name is counted once: adding it again changes nothing."""
        if batch is not None and batch in self.batches:
            return
        counts = keys.groupBy("key").agg(F.count("*").alias("n"))
        for run in self._runs():
            counts = counts.join(run.where(F.col("n") >= self.min_docs), "key", "left_anti")
        levels = self._with_run(self.levels, counts, 0)
        batches = self.batches if batch is None else [*self.batches, batch]
        state = [(self.min_docs, levels, batches)]
        publish(self.spark.createDataFrame(state, "min_docs INT, levels ARRAY<ARRAY<STRING>>, batches ARRAY<STRING>"), f"{self.folder}/list")
        self.levels, self.batches = levels, batches

    def _with_run(self, levels: list[list[str]], counts: DataFrame, level: int) -> list[list[str]]:
        """``levels`` with one more run, merged upwards where a level is full."""
        name = f"level-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("key").write.parquet(f"{self.folder}/{name}")
        levels = [list(names) for names in levels] + [[]] * (level == len(levels))
        levels[level].append(name)
        if len(levels[level]) < self.fanout:
            return levels
        merged = self._summed([self._run(name) for name in levels[level]])
        levels[level] = []
        return self._with_run(levels, merged, level + 1)

    @staticmethod
    def _summed(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("n").alias("n"))

    def common(self) -> DataFrame:
        """The keys found in at least ``min_docs`` documents."""
        runs = self._runs()
        counts = runs[0] if len(runs) == 1 else self._summed(runs)
        return counts.where(F.col("n") >= self.min_docs).select("key")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, runs: LineRuns | None = None,
                      name: str | None = None) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` of its rows.

    Lines end at ``\\n`` and are compared without white space at their ends and
    without case in A-Z; blank lines always stay. Returns the columns of
    ``docs``, with ``text`` holding the lines that stay, and ``line_count``
    and ``dropped_lines``, which replace columns of the same names. A null or
    empty text is one blank line and becomes an empty text. Repeated rows
    count as documents of their own and lose the same lines.

    The table is counted in ``batches`` batches, the way a growing corpus
    would arrive. ``runs`` that already hold counts of earlier tables are added
    to: a line then goes if it is found in ``runs.min_docs`` documents of all
    tables so far, and only ``docs`` is read. With a ``name``, a table that is
    processed again after a failure is not counted twice.
    """
    keys = staged(
        docs.select(*key_columns(), line_keys(F.col("text")).alias("keys"))
        .withColumn("batch", F.pmod(F.xxhash64(*KEY), F.lit(batches))),
        "line-keys",
    )
    runs = runs or LineRuns(min_docs)
    for batch in range(batches):
        found = keys.where(F.col("batch") == batch).select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        runs.add(found, None if name is None else f"{name}/{batch} of {batches}")
    dropped = (
        keys.dropDuplicates(KEY).select(*KEY, F.posexplode("keys").alias("line", "key"))
        .join(runs.common(), "key").groupBy(KEY).agg(F.collect_list("line").alias("_lines"))
    )

    names = [c for c in docs.columns if c not in ("line_count", "dropped_lines")]
    wide = packed(docs, names).join(dropped, KEY, "left").select("doc", "_lines")
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts, counts, lost = [], [], []
            for text, gone in zip(text_bytes(columns[at]), batch.column(1).to_pylist()):
                lines, gone = text.split(b"\n"), set(gone or ())
                counts.append(len(lines))
                lost.append(len(gone))
                texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            columns += [pa.array(counts, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "line_count", "dropped_lines"])

    schema = wide.select("doc.*").schema.add("line_count", "long").add("dropped_lines", "long")
    return wide.mapInArrow(run, schema)
