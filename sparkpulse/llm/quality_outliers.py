"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Documents that pass the fixed limits are compared with others of their
language and source. Mean and covariance of their statistics come from the
minimum-covariance-determinant estimate: starting from medians, the three
quarters of the rows nearest to the estimate give the next one, so junk cannot
bend it. The fewer rows a group has, the more its covariance leans on that of
its language. Documents far away in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
RUN = 8

# The statistics compared, with the spread that is normal even where a group shows less.
FEATURES = {"word_length": 0.08, "words_per_line": 0.6, "symbol_share": 0.15, "capital_share": 0.15, "repeat_share": 0.15,
            "stutter_share": 0.15}
CORE = 0.75  # share of a group's rows that the estimate rests on
STEPS = 4
LANGUAGE_ROWS = 50  # rows that the covariance of the language counts as in each of its groups
CHI_SQUARE_MEDIAN = 5.348  # of six degrees of freedom


def _characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` with counts of words, characters and repeats.

    ``repeated_words`` are the words in runs of eight words that occur at
    least twice in the text, ``stutters`` the words equal to the one before,
    and ``duplicate_lines`` the lines with a word that
    equal an earlier line. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    counted = docs.select(
        F.col("doc_id").cast("long"), "lang", "source",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("word_list"), lines.alias("line_list"),
        (F.length(text) - _characters(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        _characters(text, SYMBOLS).cast("long").alias("symbols"),
        _characters(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("capitals"),
    )
    starts = F.when(F.size("word_list") >= RUN, F.sequence(F.lit(1), F.size("word_list") - RUN + 1)).otherwise(F.array().cast("array<int>"))
    runs = counted.withColumn("runs", F.transform(starts, lambda i: F.xxhash64(F.slice("word_list", i, RUN))))
    # Equal runs are neighbours after sorting; texts without any skip the rest.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = runs.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda x, j: F.coalesce(F.get("ordered", j)["h"] == x["h"], F.lit(False))
    found = F.filter("ordered", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct((acc["n"] + i + RUN - F.greatest(i, acc["end"])).alias("n"), (i + RUN).alias("end")), lambda acc: acc["n"],
    )
    stutters = F.size(F.filter("word_list", lambda x, i: x == F.get("word_list", i - 1)))
    return ordered.select(
        "doc_id", "lang", "source", F.size("word_list").cast("long").alias("words"), "word_chars", "symbols", "capitals",
        stutters.cast("long").alias("stutters"), F.size("line_list").cast("long").alias("lines"),
        (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long").alias("duplicate_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("repeated_words"),
    )


def _features() -> list[Column]:
    """Statistics on scales where clean documents spread evenly."""
    words = F.greatest("words", F.lit(1))
    share = lambda count, of: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(count) / of)))
    values = [
        F.log(F.greatest("word_chars", F.lit(1)) / words), F.log(words / F.greatest("lines", F.lit(1))),
        share("symbols", words), share("capitals", F.greatest("word_chars", F.lit(1))), share("repeated_words", words), share("stutters", words),
    ]
    return [value.alias(name) for name, value in zip(FEATURES, values)]


def _entries() -> list[str]:
    """Names of the covariances, those of a symmetric matrix once."""
    return [f"c{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)]


def _with_spread(moments: DataFrame) -> DataFrame:
    """``group`` and ``center`` with ``covariance`` and its Cholesky factor ``spread``, row by row.

    Each entry is a column of its own, so that later ones refer to it.
    """
    moments = moments.withColumn("covariance", F.array(*_entries()))
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = sum((-F.col(f"c{i}_{k}") * F.col(f"c{j}_{k}") for k in range(j)), F.col(f"c{i}_{j}"))
            moments = moments.withColumn(
                f"c{i}_{j}", F.sqrt(F.greatest(rest + floor**2, F.lit(1e-9))) if i == j else rest / F.col(f"c{j}_{j}")
            )
    return moments.select("group", "center", "covariance", F.array(*_entries()).alias("spread"))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance from ``center`` under the factor ``spread``."""
    solved, at = [], 0
    for i, name in enumerate(FEATURES):
        rest = sum((-F.col("spread")[at + j] * F.col(z) for j, z in enumerate(solved)), F.col(name) - F.col("center")[i])
        rows = rows.withColumn(f"z{i}", rest / F.col("spread")[at + i])
        solved.append(f"z{i}")
        at += i + 1
    return rows.withColumn("distance", sum((F.col(z) * F.col(z) for z in solved), F.lit(0.0))).drop(*solved)


def _leaning(moments: DataFrame, languages: DataFrame) -> DataFrame:
    """Moments of groups after adding those of their language as ``LANGUAGE_ROWS`` rows, of which one counts for the center."""
    both = moments.join(languages.select(F.col("group").alias("language"), F.col("center").alias("middle"), "covariance"), "language")
    mixed = lambda own, common, weight: (F.col("n") * own + weight * common) / (F.col("n") + weight)
    return both.select(
        "group", F.zip_with("center", "middle", lambda own, common: mixed(own, common, 1)).alias("center"),
        *[mixed(F.col(c), F.col("covariance")[at], LANGUAGE_ROWS).alias(c) for at, c in enumerate(_entries())],
    )


def _estimates(rows: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    """Center and spread of each ``group``, leaning on the estimates of ``languages`` if given."""
    names, floors = list(FEATURES), list(FEATURES.values())
    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(n) for n in names])
    spread = lambda i: F.greatest((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349, F.lit(floors[i]))
    estimate = middle.select(
        "group", F.array(*[F.col(n)[1] for n in names]).alias("center"),
        F.array(*[spread(i) if i == j else F.lit(0.0) for i in range(len(names)) for j in range(i + 1)]).alias("spread"),
    )
    for _ in range(STEPS):
        near = _with_distance(rows.join(staged(estimate, "estimate").select("group", "center", "spread"), "group"))
        limits = staged(near.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("limit")), "limits")
        moments = near.join(limits, "group").where("distance <= limit").groupBy("group", "language").agg(
            F.count("*").alias("n"), F.array(*[F.avg(n) for n in names]).alias("center"),
            *[F.covar_pop(a, names[j]).alias(f"c{i}_{j}") for i, a in enumerate(names) for j in range(i + 1)],
        )
        estimate = _with_spread(moments if languages is None else _leaning(moments, languages))
    return staged(estimate, "estimate")


def outlier_distances(stats: DataFrame) -> DataFrame:
    """Adds ``distance``, squared and scaled so that clean rows follow a chi-square law.

    Rows are grouped by ``lang`` and ``source``, nulls being values of their
    own. Every group has its own estimate; what few rows cannot tell comes from
    all rows of the language, with a weight that falls smoothly as rows are added.
    """
    key = lambda *columns: F.xxhash64(F.struct(*columns), *[F.col(c).isNull() for c in columns])
    rows = staged(stats.select("*", *_features(), key("lang", "source").alias("group"), key("lang").alias("language")), "features")
    languages = _estimates(rows.withColumn("group", F.col("language")))
    estimate = _estimates(rows, languages).select("group", "center", "spread")
    measured = staged(_with_distance(rows.join(estimate, "group")).drop("center", "spread"), "distances")
    half = F.percentile_approx("distance", 0.5)
    common = measured.groupBy("language").agg(half.alias("common"))
    scale = measured.groupBy("group", "language").agg(half.alias("own"), F.count("*").alias("n")).join(common, "language").select(
        "group", ((F.col("n") * F.col("own") + LANGUAGE_ROWS * F.col("common")) / (F.col("n") + LANGUAGE_ROWS)).alias("half")
    )
    return measured.join(staged(scale, "scale"), "group").withColumn(
        "distance", F.col("distance") / F.greatest(F.lit(1.0), F.col("half") / CHI_SQUARE_MEDIAN)
    ).drop("group", "language", "half")


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, limit: float = 20.0) -> DataFrame:
    """Which documents to keep, with the statistics behind it.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. ``base_failed`` marks texts of fewer than ``least_words``
    words or with more than the share ``most_repeated`` of repeated words.
    Others are kept unless their ``distance`` exceeds ``limit``. Null and empty
    texts fail; repeated rows are judged alike, and a group of equal texts
    keeps them all.
    """
    failed = (F.col("words") < least_words) | (F.col("repeated_words") > most_repeated * F.col("words"))
    judged = outlier_distances(staged(text_statistics(docs), "statistics"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("distance") <= limit))
