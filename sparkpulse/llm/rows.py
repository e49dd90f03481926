"""Documents packed beside a key, so that results can be joined back to whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Id and text hash: repeated rows share a key, and with it their results.
KEY = ["_row", "_text"]
LAST_ID = (1 << 63) - 1  # stands for a null id where it must come last


def key_columns(null_id: int = -1) -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(null_id)).alias("_row"), F.xxhash64("text").alias("_text")]


def packed(docs: DataFrame, names: Sequence[str] | None = None, null_id: int = -1) -> DataFrame:
    """The columns ``names`` as one struct ``doc`` beside the key, so none can clash with another."""
    return docs.select(F.struct(*(names or docs.columns)).alias("doc"), *key_columns(null_id))
