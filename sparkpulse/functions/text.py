"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a token is a run of Unicode letters or digits; everything else, the
# underscore included, separates tokens
WORD_PATTERN = r"[\p{L}\p{N}]+"


def tokenize(text: Column) -> Column:
    """Lower-cased word tokens in order, repeats kept; empty list for text
    without letters or digits."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def keep_min_length(tokens: Column, n: int = 2) -> Column:
    return F.filter(tokens, lambda t: F.char_length(t) >= n)
