"""Removal of long word spans that an earlier document already holds.

Documents are walks through a sparse de Bruijn graph: its edges are the word
k-mers that winnowing keeps, at least one in every window of words. An edge is
plain if all its occurrences have the same text up to the edge before and to
the edge after it. Runs of plain edges form nonbranching paths, and whoever
holds one edge of a path holds all of it, so a path is compacted to a single
source, the first document on it. Windows inside a path repeat exactly if that
source is an earlier document. Only windows where paths branch are compared
one by one, with the document and word they start at as source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.rows import KEY, LAST_ID, key_columns, packed
from sparkpulse.llm.staging import staged
from sparkpulse.llm.words import (RUN_BASES, SPACED_WORD, blocks, hashed_words, run_hashes, sliding, span_hashes,
                                  text_bytes, text_hashes, winnowed)

# A k-mer takes this share of a window; the rest is the room in which one is kept.
KMER_SHARE = 0.4


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _edges(texts: DataFrame, kmer: int, room: int) -> DataFrame:
    """Number of words, hash of the whole word sequence, and kept k-mers of each text.

    ``steps`` has, for each k-mer, the hash of the text from there to the end
    of the next one, and 0 for the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = text_bytes(batch.column(2))
            for a, b in blocks(content):
                words = hashed_words(content[a:b], SPACED_WORD)
                at, kept = winnowed(words, kmer, room)
                steps = np.zeros(len(at), np.uint64)
                inner = np.flatnonzero(words.text[at[1:]] == words.text[at[:-1]])
                steps[inner] = span_hashes(words, at[inner], at[inner + 1] + kmer, RUN_BASES[1])
                sizes = np.bincount(words.text[at], minlength=b - a)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(words.counts, pa.int64()),
                    *(pa.array(text_hashes(words, base).view(np.int64)) for base in RUN_BASES),
                    _lists(kept.view(np.int64), sizes, pa.int64()), _lists(steps.view(np.int64), sizes, pa.int64()),
                ], ["_row", "_text", "words", "whole", "whole2", "kmers", "steps"])

    return texts.mapInArrow(run, "_row long, _text long, words long, whole long, whole2 long, kmers array<long>, steps array<long>")


def _path_windows(texts: DataFrame, kmer: int, room: int) -> DataFrame:
    """Windows that repeat, or may repeat, as ranges ``start`` to ``stop`` of their first words.

    ``_shared`` lists the shared k-mers of a text, with the source of their
    path if they are plain. Ranges without a ``hash`` lie inside paths of an
    earlier document; the others are single windows at branches, still to be
    compared.
    """
    window = kmer + room - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = text_bytes(batch.column(2))
            for a, b in blocks(content):
                rows = batch.column(0).slice(a, b - a)
                words = hashed_words(content[a:b], SPACED_WORD)
                names, sources = batch.column(3).slice(a, b - a).flatten().flatten()
                known, first = np.unique(names.to_numpy(zero_copy_only=False).view(np.uint64), return_index=True)
                sources, plain = sources.fill_null(0).to_numpy(zero_copy_only=False)[first], sources.is_valid().to_numpy(zero_copy_only=False)[first]

                at, kept = winnowed(words, kmer, room)
                slot = np.minimum(np.searchsorted(known, kept), len(known) - 1)
                branches = np.concatenate(([0], np.cumsum((known[slot] != kept) | ~plain[slot])))
                hashes, whole = run_hashes(words, window)
                starts = np.flatnonzero(whole)
                low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + room)
                inside = branches[high] == branches[low]
                owner = rows.to_numpy()[words.text[starts]]
                repeated = starts[inside][sources[slot[low[inside]]] < owner[inside]]
                cuts = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(words.text[repeated]) != 0)) + 1
                heads = repeated[np.concatenate(([0], cuts))] if len(repeated) else repeated
                tails = repeated[np.concatenate((cuts - 1, [-1]))] if len(repeated) else repeated

                edge = sliding(run_hashes(words, kmer)[0], room, np.minimum)
                single = starts[~inside]
                single = single[np.isin(edge[single], known)]
                begin, end = np.concatenate((heads, single)), np.concatenate((tails, single))
                text = pa.array(words.text[begin])
                open_ = np.arange(len(begin)) < len(heads)

                def value(base: int) -> pa.Array:
                    return pa.array(span_hashes(words, begin, begin + window, base).view(np.int64), mask=open_)

                yield pa.RecordBatch.from_arrays([
                    rows.take(text), batch.column(1).slice(a, b - a).take(text), value(RUN_BASES[0]), value(RUN_BASES[1]),
                    pa.array(words.position[begin], pa.int32()), pa.array(words.position[end] + 1, pa.int32()),
                ], ["_row", "_text", "hash", "hash2", "start", "stop"])

    return texts.mapInArrow(run, "_row long, _text long, hash long, hash2 long, start int, stop int")


def drop_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words of spans that a document with a smaller id holds too.

    Words end at ASCII white space. Every ``window`` consecutive words whose
    sequence also occurs in a document with a smaller ``doc_id`` go, judged on
    the given texts. Returns the columns of ``docs``, with ``text`` holding
    the words that stay joined by one space, and ``word_count`` and
    ``removed_words``, which replace columns of the same names. A null or
    empty text has no words and becomes empty; repeats inside one document
    stay, as do rows that repeat a ``doc_id``; a null id counts as the largest.
    """
    kmer = max(1, int(window * KMER_SHARE))
    room = window - kmer + 1
    texts = docs.select(*key_columns(LAST_ID), "text")
    edges = staged(_edges(texts, kmer, room), "edges")

    # A copy of a whole earlier document goes at once; its first copy stands for it from here on.
    whole = ["whole", "whole2"]
    first = staged(edges.where(F.col("words") >= window).groupBy(whole).agg(F.min("_row").alias("first")), "first-copies")
    ranked = edges.select(*KEY, *whole, "kmers", "steps").where(F.size("kmers") > 0).join(first, whole)
    copies = ranked.where("_row > first").select(*KEY).distinct()
    paths = staged(ranked.where("_row = first").select(*KEY, "kmers", "steps").dropDuplicates(KEY), "paths")

    places = F.transform("kmers", lambda x, i: F.struct(
        x.alias("kmer"), F.get("steps", i).alias("after"), F.coalesce(F.get("steps", i - 1), F.lit(0)).alias("before")))
    same = lambda c: (F.min(c) == F.max(c)) & (F.min(c) != 0)
    shared = staged(
        paths.select("_row", F.inline(places)).groupBy("kmer")
        .agg(F.min("_row").alias("low"), F.max("_row").alias("high"), (same("before") & same("after")).alias("plain"))
        .where("low < high").select("kmer", F.when(F.col("plain"), F.col("low")).alias("source")),
        "shared-kmers",
    )
    compact = paths.select(*KEY, F.explode(F.array_distinct("kmers")).alias("kmer")).join(shared, "kmer").groupBy(KEY).agg(
        F.collect_list(F.struct("kmer", "source")).alias("_shared"))

    windows = staged(_path_windows(texts.join(compact, KEY).select(*KEY, "text", "_shared"), kmer, room), "windows")
    sources = staged(
        windows.where("hash is not null").groupBy("hash", "hash2").agg(F.min("_row").alias("source"), F.max("_row").alias("last"))
        .where("source < last").drop("last"), "sources",
    )
    spans = [*KEY, "start", "stop"]
    repeated = windows.where("hash is null").select(spans).union(
        windows.join(sources, ["hash", "hash2"]).where("source < _row").select(spans))
    gone = repeated.union(copies.select("*", F.lit(-1), F.lit(-1))).groupBy(KEY).agg(F.collect_list(F.struct("start", "stop")).alias("_gone"))
    return _without(docs, gone, window)


def _without(docs: DataFrame, gone: DataFrame, window: int) -> DataFrame:
    """Drops the windows that start in the ranges ``_gone``; -1 stands for all words."""
    names = [c for c in docs.columns if c not in ("word_count", "removed_words")]
    at = names.index("text")
    wide = packed(docs, names, LAST_ID).join(gone, KEY, "left").select("doc", "_gone")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts, counts, removed = [], [], []
            for text, ranges in zip(text_bytes(columns[at]), batch.column(1)):
                words = text.split()
                counts.append(len(words))
                if ranges.is_valid:
                    starts, stops = (x.to_numpy(zero_copy_only=False) for x in ranges.values.flatten())
                    cover = np.zeros(len(words) + 1, np.int64)
                    if starts[0] < 0:
                        cover[0] = 1
                    else:
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, stops - 1 + window, -1)
                    words = [w for w, c in zip(words, np.cumsum(cover).tolist()) if not c]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            columns += [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "word_count", "removed_words"])

    schema = wide.select("doc.*").schema.add("word_count", "long").add("removed_words", "long")
    return wide.mapInArrow(run, schema)
