"""Mixing document sources to target weights by weighted sampling without replacement.

Documents get exponential keys scaled by a quality weight (Efraimidis and
Spirakis), so taking the smallest keys samples in proportion to quality.
Whole epochs of a source are taken first; the rest of its word budget is
filled in key order. Running sums are made in two levels, over key ranges and
then inside one range, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkpulse.llm.rows import KEY, packed
from sparkpulse.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges per source: this many, or more where they would hold too many rows for a task to sort.
RANGES = 1024
RANGE_ROWS = 100_000
SEED = 20


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: lower for texts with many symbols among their characters."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]\\^~_=", ""))
    return F.lit(1.0) - F.least(F.lit(0.5), F.coalesce(5 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """Words to take from each source.

    Sources ordered by code point, null last, get the ``weights`` in turn.
    They divide ``share`` times all words by weight, but none gets more than
    ``epochs`` times its own words; what is cut off is divided among the
    others in the same way. ``sizes`` has ``source`` and ``size``. The window
    functions here see one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(named) - 1) % len(weights)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("room", F.lit(float(epochs)) * F.col("source_size"))
        .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything))
        # What a unit of weight gets once all sources with less room per weight are full.
        .withColumn("unit", (F.col("budget") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    )
    level = F.max(F.when(F.col("unit") * F.col("weight") < F.col("room"), F.col("unit"))).over(everything)
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns per row ``doc_id``, ``text_hash``, ``size`` (its words),
    ``source_size``, ``target`` and ``taken``, a multiple of ``size``. A null
    text has no words, and documents without words are taken 0 times. The keys
    depend on id and text alone, so reruns choose the same documents; repeated
    rows have equal keys and follow each other in no set order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), (-F.log(uniform) / quality_weight(text)).alias("key"),
        ),
        "sizes",
    )
    ranges = max(RANGES, sized.count() // RANGE_ROWS)
    sized = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges).cast("int"))
    targets = staged(source_targets(sized, weights, share, epochs), "targets")
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(
        sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("range").alias("part"), "before", "source_size", "target"),
        "offsets",
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before") + F.coalesce(F.col("earlier"), F.lit(0)) + F.col("size") / 2
    return (
        sized.withColumn("earlier", F.sum("size").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
        .withColumn("rounds", whole + (middle <= F.col("target") - whole * F.col("source_size")).cast("int"))
        .select("doc_id", "text_hash", "size", "source_size", "target", (F.col("rounds") * F.col("size")).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every taken document once per ``epoch``, counted from 1."""
    chosen = mix_sources(docs, **settings).where("taken > 0").select(
        F.coalesce("doc_id", F.lit(-1)).alias("_row"), F.col("text_hash").alias("_text"), (F.col("taken") / F.col("size")).cast("int").alias("_rounds")
    ).groupBy(KEY).agg(F.max("_rounds").alias("_rounds"))
    names = [c for c in docs.columns if c != "epoch"]
    return packed(docs, names).join(chosen, KEY).select("doc.*", F.explode(F.sequence(F.lit(1), F.col("_rounds"))).alias("epoch"))
