"""Personal data in texts: strict patterns, and likely spans that boosted trees add.

Strict patterns find well-formed addresses and numbers. Looser patterns
propose overlapping candidates with high recall. Gradient-boosted trees learn
which of them are personal data. Their examples are the well-formed spans,
rewritten with other separators and without their marks, against candidates
rewritten alike that fail a check of their digits, belong to another kind or
are part of a longer word. A threshold per kind, calibrated on candidates the
trees have not seen, decides which of the others are redacted too.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start:int,end:int,value:string>>"

# Possessive repeats (++) match what plain ones would, without Java's recursion on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single separators that holds 16 to 19 of them.
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[^\s@<>,;:]{1,64}+[\x20]?@[\x20]?[^\s@<>,;:]{2,255}(?<![.!?)'\"])",
    "ip": r"[0-9]{1,4}+(?:[.,:][0-9]{1,4}+){3,7}+",
    "card": r"[0-9](?:[\x20./-]?[0-9]){12,22}+",
    "phone": r"[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,16}+",
}
# What a text must hold for either pattern of a kind to match.
HINT = {"email": "@", "ip": r"[0-9][.,:][0-9]", "card": r"[0-9][\x20./-]?[0-9]", "phone": r"\+[0-9]|[0-9][\x20()./-]{0,2}[0-9]"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Dates look like phone numbers to the loose pattern.
YEAR, MONTH, DAY = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
DATE = rf"^(?:{YEAR}[\x20./-]?{MONTH}[\x20./-]?{DAY}|{DAY}[./-]{MONTH}[./-]{YEAR}|{MONTH}[./-]{DAY}[./-]{YEAR})(?:[^0-9]|[0-9]{{2}}\b|[0-9]{{4}}\b|[0-9]{{6}}\b|$)"
CONTEXT = 16  # characters before and after a candidate that its features see


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", F.translate(value, " -", ""))
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(8, 15)
    return F.lit(True)


def _is_plausible(value: Column) -> Column:
    """Whether a loosely written value of ``kind`` holds what a well-formed one must hold."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.coalesce(
        F.when(F.col("kind") == "email", F.translate(value, " ", "").rlike(r"^[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"))
        .when(F.col("kind") == "ip", _is_valid("ip", value))
        .when(F.col("kind") == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        # A bare run of digits is any number.
        .otherwise(F.length(digits).between(8, 15) & value.rlike("[^0-9]") & ~value.rlike(DATE)),
        F.lit(False),
    )


def _rewritten(value: Column) -> Column:
    """``value`` in a form that the strict pattern of its kind does not know; addresses of networks have only one form."""
    turn = F.pmod(F.xxhash64("value", "start"), F.lit(3))
    mark = F.when(turn == 0, ".").when(turn == 1, "/").otherwise("-")
    grouped = F.regexp_replace(F.regexp_replace(value, "[^0-9]", ""), F.lit("([0-9]{4})(?=[0-9])"), F.concat(F.lit("$1"), mark))
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]+(?=(?:[^0-9]*[0-9]){8})", "")
    phone = F.when(turn == 0, local).when(turn == 1, F.regexp_replace(F.translate(value, "+()", ""), "[ -]+", ".")).otherwise(F.translate(value, "+", ""))
    return (
        F.when(F.col("kind") == "email", F.regexp_replace(value, " ?@ ?", " @ ")).when(F.col("kind") == "card", grouped)
        .when(F.col("kind") == "phone", phone).otherwise(value)
    )


def _located(kind: str, text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their places in characters.

    The texts between the matches give the distances that the matches lack.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["end"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), so_far).otherwise(
            F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))
        )

    pairs = F.zip_with(found, gaps, lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast(SPANS)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(HINT[kind]) & text.rlike(pattern), spans).otherwise(none)


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda x: _is_valid(kind, x["value"]))


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))


def _proposed(docs: DataFrame) -> DataFrame:
    """Strict spans of every row as ``base``, and loose ones with their context as ``loose``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = [_valid(kind, _located(kind, text, STRICT[kind])) for kind in KINDS]
    loose = F.transform(
        F.concat(*[_named(kind, _located(kind, text, LOOSE[kind])) for kind in KINDS]),
        lambda x: F.struct(
            x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
            F.substring(text, F.greatest(F.lit(1), x["start"] - CONTEXT + 1), F.least(F.lit(CONTEXT), x["start"])).alias("before"),
            F.substring(text, x["end"] + 1, F.lit(CONTEXT)).alias("after"),
        ),
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.concat(*[_named(kind, spans) for kind, spans in zip(KINDS, strict)]).alias("base"), loose.alias("loose"),
    )


def _candidates(rows: DataFrame) -> DataFrame:
    """Loose spans with their surroundings, whether any strict span overlaps them, and what is known of them.

    ``label`` is 1 where a strict span of the same kind lies, 0 where the
    candidate cannot be personal data of its kind, and null elsewhere.
    """
    spans = rows.where(F.size("loose") > 0).select("row", "base", F.explode("loose").alias("x")).select("row", "base", "x.*")
    meets = lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))
    flag = lambda condition: condition.cast("double")
    around = {
        "f_word_before": flag(F.col("before").rlike(r"[A-Za-z]\W{0,2}$")), "f_joined_before": flag(F.col("before").rlike(r"[^\s(]$")),
        "f_named_before": flag(F.col("before").rlike(r"[:=]\s?\"?$")), "f_joined_after": flag(F.col("after").rlike(r"^[^\s.,;)]")),
        "taken": F.exists("base", meets),
    }
    inside = F.col("before").rlike(r"[\p{L}\p{N}_]$") | F.col("after").rlike(r"^[\p{L}\p{N}_]")
    label = F.when(F.exists("base", lambda b: meets(b) & (b["kind"] == F.col("kind"))), 1.0).when(
        F.col("taken") | inside | ~_is_plausible(F.col("value")), 0.0
    )
    return spans.withColumns(around).withColumn("label", label).drop("base", "before", "after")


def _with_vector(candidates: DataFrame, value: Column) -> DataFrame:
    """Adds the features of the candidates, written as ``value``, as ``vector``."""
    found = candidates.withColumn("written", value)
    written = F.col("written")
    count = lambda pattern: F.regexp_count(written, F.lit(pattern)).cast("double")
    features = {
        "f_kind": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"), "f_length": F.length(written).cast("double"),
        "f_digits": count("[0-9]"), "f_letters": count("[A-Za-z]"), "f_groups": count("[0-9]+"),
        "f_plausible": _is_plausible(written).cast("double"),
    }
    found = found.withColumns(features)
    inputs = [c for c in found.columns if c.startswith("f_")]
    return VectorAssembler(inputCols=inputs, outputCol="vector").transform(found).drop("written", *inputs)


def _thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """For each kind, the lowest of the levels from a half up above which enough candidates are personal data."""
    level = F.floor(F.col("chance") * 20)
    rows = scored.groupBy("kind", level.alias("level")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect()
    found = {}
    for kind in KINDS:
        good = n = 0
        for row in sorted((r for r in rows if r.kind == kind and r.level >= 10), key=lambda r: -r.level):
            good, n = good + row.good, n + row.n
            if good >= precision * n:
                found[kind] = row.level / 20
    return found


def find_personal_data(docs: DataFrame, sample: int = 20_000, precision: float = 0.95) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``base`` and ``spans``: arrays of (kind, start, end,
    value) by kind in the order of ``KINDS``, then start, in characters with an
    exclusive end. ``base`` has the well-formed spans; ``spans`` adds the
    candidates that the trees accept where no well-formed span lies. The trees
    learn from about ``sample`` candidates whose label is known, chosen by a
    hash, and thresholds come from all others; a kind needs the share
    ``precision`` of personal data above its threshold. Null and empty texts
    have no spans, repeated rows get equal ones, and without examples of both
    sorts nothing is added.
    """
    rows = staged(_proposed(docs).withColumn("row", F.monotonically_increasing_id()), "proposed-spans")
    candidates = staged(_candidates(rows), "candidates")
    known = candidates.where("label is not null")
    share = min(0.5, sample / max(1, known.count()))
    place = F.pmod(F.xxhash64("value", "start", "row"), F.lit(1 << 20)) / float(1 << 20)
    examples = _with_vector(known.withColumn("place", place), _rewritten(F.col("value")))
    learned = examples.where(F.col("place") < share)
    spans = F.col("base")
    if learned.select("label").distinct().count() == 2:
        trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=4, seed=1).fit(learned.select("vector", "label"))
        scored = lambda vectors: trees.transform(vectors).withColumn("chance", vector_to_array("probability")[1])
        limits = _thresholds(scored(examples.where(F.col("place") >= share)), precision)
        accepted = F.lit(False)
        for kind, limit in limits.items():
            accepted = accepted | ((F.col("kind") == kind) & (F.col("chance") >= limit))
        open_ones = candidates.where("label is null")
        added = scored(_with_vector(open_ones, F.col("value"))).where(accepted).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias("added"))
        rows = rows.join(added, "row", "left")
        order = F.array(*map(F.lit, KINDS))
        ranked = F.array_sort(F.transform(
            F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))),
            lambda x: F.struct(F.array_position(order, x["kind"]).alias("turn"), x["start"].alias("start"), x.alias("span")),
        ))
        spans = F.transform(ranked, lambda x: x["span"])
    return rows.select("doc_id", "base", spans.alias("spans"))
