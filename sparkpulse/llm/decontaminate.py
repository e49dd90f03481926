"""Benchmark passages in training documents, found by winnowed fingerprints.

Winnowing keeps the smallest gram hash of every few consecutive grams, so a
document and a benchmark item that share a whole window of words also share a
kept fingerprint inside it. Equal fingerprints are joined and each hit is then
extended word by word to both sides; hits that never reach a full window are
dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.rows import KEY, packed
from sparkpulse.llm.staging import staged
from sparkpulse.llm.words import ALNUM_WORD, blocks, hashed_words, text_bytes, winnowed

GRAM = 6
# Bits of the filter that spares document fingerprints no item can have. Its
# size is fixed; a benchmark that fills it only lets more rows reach the join.
FILTER_BITS = 1 << 22

HIT = "array<struct<span:int,fingerprint:long,at:int,before:array<long>,after:array<long>>>"


def _hits(texts: list[bytes], spans: list[int], passes) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts, and the kept fingerprints of each text with the words around them.

    ``before`` lists word hashes outwards from the hit, as ``after`` does.
    """
    words = hashed_words(texts, ALNUM_WORD, lower=True)
    hashes = words.hash.view(np.int64)
    first = np.cumsum(words.counts) - words.counts
    found: list[list[dict]] = [[] for _ in texts]
    for span in spans:
        gram = min(span, GRAM)
        at, prints = winnowed(words, gram, span - gram + 1)
        keep = passes(prints)
        for i, fingerprint in zip(at[keep].tolist(), prints[keep].view(np.int64).tolist()):
            text = int(words.text[i])
            low, high = int(first[text]), int(first[text] + words.counts[text])
            found[text].append({
                "span": span, "fingerprint": fingerprint, "at": i - low,
                "before": hashes[max(low, i - span + gram) : i][::-1].tolist(),
                "after": hashes[i + gram : min(high, i + span)].tolist(),
            })
    return words.counts, found


def _fingerprinted(texts: DataFrame, spans: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """Adds ``words`` (their number) and ``hits`` to rows of an id and a ``text``."""
    name, kind = texts.dtypes[0]
    shared = None if bits is None else texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared is None else np.unpackbits(shared.value).astype(bool)
        passes = lambda x: np.ones(len(x), bool) if known is None else known[x % np.uint64(FILTER_BITS)]
        hits_type = pa.list_(pa.struct([
            ("span", pa.int32()), ("fingerprint", pa.int64()), ("at", pa.int32()),
            ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64())),
        ]))
        for batch in batches:
            content = text_bytes(batch.column(1))
            for a, b in blocks(content):
                counts, hits = _hits(content[a:b], spans, passes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts, pa.int64()), pa.array(hits, hits_type)],
                    [name, "words", "hits"],
                )

    return texts.mapInArrow(run, f"{name} {kind}, words long, hits {HIT}")


def _item_filter(prints: DataFrame) -> np.ndarray:
    """The set bits of all item fingerprints; ``FILTER_BITS`` / 8 bytes reach the driver at most."""
    slot = F.col("fingerprint").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = prints.groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    ).collect()
    bits = np.zeros(FILTER_BITS, bool)
    for row in rows:
        bits[row.part << 15 : (row.part + 1) << 15] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return bits


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading elements two arrays have in common."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    miss = F.array_position(same, False)
    return F.when(miss == 0, F.size(same)).otherwise(miss - 1)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII,
    lower-cased in A-Z. A document word is hit if it lies in ``window``
    consecutive words of an item; an item with fewer words must occur whole.
    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns one row per row of ``docs``
    with ``doc_id``, ``word_count``, ``hit_words`` and ``item_ids`` (sorted
    strings). Null and empty texts have no words and match nothing, an item
    without an id still marks words, and repeated documents get equal results.
    """
    texts = items.select(F.col("item_id").cast("string"), "text").distinct()
    short = _fingerprinted(texts, []).where(f"words between 1 and {window - 1}")
    spans = [window, *sorted(r.words for r in short.select("words").distinct().collect())]
    item_hits = staged(
        _fingerprinted(texts, spans).select("item_id", F.col("words").alias("item_words"), F.inline("hits"))
        .where(f"span = {window} or span = item_words"),
        "item-fingerprints",
    )
    bits = _item_filter(item_hits)

    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")).alias("doc"), "text")
    found = staged(_fingerprinted(rows, spans, bits), "document-fingerprints")
    passages = item_hits.groupBy("span", "fingerprint", F.col("before").alias("left"), F.col("after").alias("right")).agg(
        F.collect_set("item_id").alias("items")
    )
    reach = (
        found.select("doc", F.inline("hits")).distinct().join(passages, ["span", "fingerprint"])
        .withColumn("lead", _equal_run(F.col("before"), F.col("left")))
        .withColumn("tail", _equal_run(F.col("after"), F.col("right")))
        .withColumn("gram", F.least("span", F.lit(GRAM)))
        .where("lead + gram + tail >= span")
    )
    overlap = (
        reach.select("doc", "items", F.explode(F.expr("sequence(at - lead, at + gram + tail - 1)")).alias("word"))
        .groupBy("doc").agg(F.size(F.collect_set("word")).cast("long").alias("hit_words"),
                            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    )
    return found.select("doc", "words").join(overlap, "doc", "left").select(
        "doc.id", F.col("words").alias("word_count"), F.coalesce("hit_words", F.lit(0)).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("doc.text").alias("text_hash"),
    ).withColumnRenamed("id", "doc_id")


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    hit = benchmark_overlap(docs, items, window).where("hit_words > 0").select(
        F.coalesce("doc_id", F.lit(-1)).alias("_row"), F.col("text_hash").alias("_text")
    )
    return packed(docs).join(hit, KEY, "left_anti").select("doc.*")
