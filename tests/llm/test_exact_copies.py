"""Exact copies on made-up documents, compared with plain Python."""

import hashlib
import subprocess
import sys
import textwrap
from collections import defaultdict

from made_documents import SCHEMA, made_rows

from sparkpulse.llm.digest_index import DigestIndex, exact_copies, without_exact_copies
from sparkpulse.llm.queries import exact_duplicate_documents

A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _digest(text):
    return hashlib.sha256((text or "").translate(A_TO_Z).encode()).hexdigest()


def _rows():
    copies = [(1000 + i, ["Made UP Ärger", "made up Ärger", "made up ärger"][i % 3], None, None, 0, None, None) for i in range(90)]
    return [*made_rows(), *copies, (None, "no id", None, None, 0, None, None), (None, "No id", None, None, 0, None, None)]


def test_copies_of_a_table(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_duplicate_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    groups = defaultdict(list)
    for row in rows:
        groups[_digest(row[1])].append(row[0])
    got = got.collect()
    assert len(got) == len(rows)
    stays = defaultdict(int)
    for row in got:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert not row.kept or row.doc_id == row.keep_id
        stays[row.text_sha256] += row.kept
    assert set(stays) == set(groups) and set(stays.values()) == {1}


def test_kept_rows_have_all_columns(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    got = without_exact_copies(docs)
    assert got.schema == docs.schema
    assert got.count() == len({_digest(row[1]) for row in _rows()})


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_batch_alone_is_shuffled_for_the_anti_join(spark, tmp_path):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=8)
    exact_copies(docs, index)
    batch = index.rows().withColumn("more", index.rows().digest)
    unseen = index.unseen(batch.repartition(3))
    assert unseen.count() == 0
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    index_side = plan[plan.rindex("digests_") - 600:]
    assert "Bucketed: true" in index_side and index_side.count("hashpartitioning") <= 1


def test_index_outlives_its_session(spark, tmp_path):
    """Another process adds a batch first; its texts are then known here."""
    code = f"""
        from pyspark.sql import SparkSession
        from sparkpulse.llm.digest_index import DigestIndex, exact_copies
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", 2).config("spark.sql.warehouse.dir", "{tmp_path}/other").getOrCreate())
        docs = spark.createDataFrame([(5, "Known text"), (4, "known text"), (3, "another")], "doc_id long, text string")
        print(exact_copies(docs, DigestIndex(spark, "{tmp_path}/index", buckets=4)).where("kept").count())
    """
    out = subprocess.run([sys.executable, "-c", textwrap.dedent(code)], capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["2"], out.stderr[-2000:]
    docs = spark.createDataFrame([(9, "KNOWN TEXT"), (8, "new"), (7, "New")], "doc_id long, text string")
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_copies(docs, index).collect()}
    assert got == {9: (5, False), 8: (8, True), 7: (8, False)}
    assert index.rows().count() == 3
    index.close()
