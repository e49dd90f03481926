"""SMS corpus jobs: tokens, stop words, lemmas, TF-IDF, a seeded stratified
split and a spam filter trained on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.functions.text import keep_min_length, tokenize
from sparkpulse.operators import text as TX
from sparkpulse.operators.ml import train_test_split
from sparkpulse.operators.term_model import fit_term_weights, term_probability
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import write_table
from sparkpulse.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sms_messages")


def sms_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased Unicode word tokens of each message, in order."""
    return _messages(spark, root).select("message_id", tokenize(F.col("message")).alias("tokens"))


def sms_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Message tokens without the lexicon's stop words."""
    return TX.remove_stopwords(sms_tokenize(spark, root), "message_id", "tokens", read_table(spark, root, "word_forms"))


def lemmatized(spark: SparkSession, root: str) -> DataFrame:
    toks = TX.lemmatize(sms_tokenize(spark, root), "message_id", "tokens", read_table(spark, root, "word_forms"))
    return toks.select("message_id", F.array_join("tokens", " ").alias("text"),
                       F.size("tokens").cast("int").alias("n_words"))


def sms_lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Messages rewritten as lexicon lemmas without stop words, joined by one
    space, with the number of words."""
    return lemmatized(spark, root)


def sms_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed TF-IDF of terms of 2+ characters, unit length per message."""
    docs = sms_tokenize(spark, root).select("message_id", keep_min_length(F.col("tokens")).alias("tokens"))
    return TX.tfidf(docs, "message_id", "tokens")


def stratified_train_test_split(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test_size * n)`` test messages per category, chosen by a
    hash of (seed, message_id): the same split on every run."""
    msgs = _messages(spark, root).select("message_id", "category")
    return train_test_split(msgs, "message_id", test_size, seed, stratify="category").select(
        "message_id", "category", "is_test")


def spam_filter_training(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = 42,
                         c: float = 1.0) -> DataFrame:
    """Spam filter: lemmatised terms, TF-IDF with vocabulary, N and document
    frequencies from the training messages only, and a logistic model with
    ``0.5 ||w||^2 + C * sum(log loss)`` fitted on them. Scores every message;
    hold-out accuracy, confusion counts and the misclassified test messages
    are written as reports."""
    msgs = _messages(spark, root)
    split = train_test_split(msgs.select("message_id"), "message_id", test_size, seed)
    docs = (lemmatized(spark, root)
            .select("message_id", keep_min_length(F.split(F.col("text"), " ")).alias("terms"))
            .join(split, "message_id")).cache()
    train = docs.where(~F.col("is_test"))
    df = train.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    entries = TX.tfidf(docs, "message_id", "terms", train.count(), df).select("message_id", "term", F.col("weight").alias("value")).cache()
    known = msgs.join(split, "message_id").withColumn("actual", (F.col("category") == "spam").cast("int"))
    learned = known.where(~F.col("is_test")).select("message_id", F.col("actual").alias("label"))
    weights, intercept = fit_term_weights(entries.join(learned, "message_id", "left_semi"), learned, "message_id", c)
    scored = term_probability(entries, known, "message_id", weights, intercept).withColumnRenamed("probability", "p_spam")
    scored = scored.withColumn("predicted", (F.col("p_spam") >= 0.5).cast("int")).cache()
    test = scored.where("is_test")
    reports = work_dir(spark, "reports/spam_filter_training")
    write_table(test.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count")), f"{reports}/confusion")
    write_table(test.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")),
                f"{reports}/accuracy")
    write_table(test.where(F.col("actual") != F.col("predicted")).select("message_id", "actual", "predicted",
                                                                          "p_spam", "message"),
                f"{reports}/misclassified")
    return scored.select("message_id", "is_test", "actual", "p_spam", "predicted")
