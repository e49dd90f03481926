"""Token-level operators: stop-word removal and lemmatisation against a
lexicon table, and smoothed TF-IDF, all as joins and aggregates over a long
(document, position, token) table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tokens(docs: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """(id, pos, token) for every token; documents without tokens keep one
    row with a NULL token so they still appear after regrouping."""
    return docs.select(id_col, F.posexplode_outer(tokens).alias("pos", "token"))


def regroup_tokens(long: DataFrame, id_col: str, token: str = "token") -> DataFrame:
    """Back to one ordered token list per document."""
    grouped = long.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.when(F.col(token).isNotNull(), F.struct("pos", F.col(token).alias("t"))))).alias("__l"))
    return grouped.select(id_col, F.transform("__l", lambda s: s["t"]).alias("tokens"))


def lexicon_lookup(long: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Left-joins each token to the lexicon row with ``form`` equal to it,
    adding ``lemma`` and ``stopword``."""
    lex = lexicon.select(F.col("form").alias("token"), "lemma", "stopword")
    return long.join(lex, "token", "left")


def remove_stopwords(docs: DataFrame, id_col: str, tokens: str, lexicon: DataFrame) -> DataFrame:
    """Token lists without lexicon stop words, order and repeats kept."""
    long = lexicon_lookup(explode_tokens(docs, id_col, tokens), lexicon)
    kept = long.withColumn("token", F.when(~F.coalesce("stopword", F.lit(False)), F.col("token")))
    return regroup_tokens(kept, id_col)


def lemmatize(docs: DataFrame, id_col: str, tokens: str, lexicon: DataFrame, drop_stopwords: bool = True) -> DataFrame:
    """Token lists with each token replaced by its lexicon lemma (tokens not
    listed stay as they are), optionally without stop words."""
    long = lexicon_lookup(explode_tokens(docs, id_col, tokens), lexicon)
    if drop_stopwords:
        long = long.withColumn("token", F.when(~F.coalesce("stopword", F.lit(False)), F.col("token")))
    long = long.withColumn("token", F.when(F.col("token").isNotNull(), F.coalesce("lemma", "token")))
    return regroup_tokens(long, id_col)


def tfidf(docs: DataFrame, id_col: str, tokens: str, n_docs: int | None = None,
          vocabulary: DataFrame | None = None) -> DataFrame:
    """(id, term, tf, weight) with ``weight = tf * (ln((1 + N) / (1 + df)) +
    1)`` normalised to unit length per document.

    ``vocabulary`` optionally supplies (term, df) and ``n_docs`` the N from
    another corpus (training rows), in which case terms outside it are
    ignored. The df table is joined by key; adaptive execution splits hot
    terms."""
    long = docs.select(id_col, F.explode(tokens).alias("term"))
    tf = long.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    if vocabulary is None:
        vocabulary = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        n_docs = docs.count() if n_docs is None else n_docs
    weighted = tf.join(vocabulary, "term").withColumn(
        "__w", F.col("tf") * (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    norms = weighted.groupBy(id_col).agg(F.sqrt(F.sum(F.col("__w") * F.col("__w"))).alias("__norm"))
    return weighted.join(norms, id_col).select(id_col, "term", "tf", (F.col("__w") / F.col("__norm")).alias("weight"))
