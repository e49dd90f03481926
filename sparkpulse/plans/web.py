"""Jobs over stored API responses and crawled pages: wall posts and their
comments, engagement ranking, comment reconciliation, breach lookups, and
blog listing, link and article extraction. Nothing is fetched; the stored
bodies are parsed with explicit schemas on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpulse.functions.columns import row_sum
from sparkpulse.operators.html import extract_articles, extract_cards, extract_links
from sparkpulse.session import work_dir
from sparkpulse.sources.sinks import write_csv
from sparkpulse.sources.tables import read_table

_COUNT = T.StructType([T.StructField("count", T.LongType())])

WALL_PAGE = T.StructType([T.StructField("response", T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("comments", _COUNT),
        T.StructField("likes", _COUNT),
        T.StructField("reposts", _COUNT),
    ]))),
]))])

COMMENT_PAGE = T.StructType([T.StructField("response", T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("likes", _COUNT),
    ]))),
]))])

BREACH_LOOKUP = T.StructType([
    T.StructField("summary", T.MapType(T.StringType(), T.StructType([
        T.StructField("breaches", T.ArrayType(T.LongType()))]))),
    T.StructField("breaches", T.MapType(T.StringType(), T.StructType([
        T.StructField("publishDate", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("description", T.StringType())]))),
])

TOP_K = 50


def _responses(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    return read_table(spark, root, "api_responses").where(F.col("endpoint") == endpoint)


def wall_posts(responses: DataFrame) -> DataFrame:
    """One row per distinct post id over all stored wall pages; overlapping
    pages repeat identical copies, so any copy is kept."""
    items = responses.select(F.inline_outer(F.from_json("body", WALL_PAGE)["response"]["items"])).where(
        F.col("id").isNotNull())
    posts = items.select(
        F.col("id").alias("post_id"), "owner_id", F.timestamp_seconds("date").alias("posted_at"), "text",
        F.col("comments.count").alias("comments"), F.col("likes.count").alias("likes"),
        F.col("reposts.count").alias("reposts"))
    return posts.dropDuplicates(["post_id"])


def wall_posts_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Flattened wall posts with counters and UTC time."""
    return wall_posts(_responses(spark, root, "wall.get"))


def top_posts(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    posts = wall_posts(_responses(spark, root, "wall.get")).withColumn(
        "activity", row_sum(["comments", "likes", "reposts"]).cast("long"))
    top = posts.orderBy(F.desc("activity"), F.asc("post_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("activity"), F.asc("post_id"))).cast("int"))


def wall_top_posts(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` posts with most comments + likes + reposts, exported as CSV."""
    out = top_posts(spark, root, k).select(
        "rank", "post_id", "owner_id", F.date_format("posted_at", "yyyy-MM-dd HH:mm:ss").alias("date_utc"),
        "text", "activity").cache()
    write_csv(out.orderBy("rank"), work_dir(spark, "exports/wall_top_posts"))
    return out


def _comments(spark: SparkSession, root: str) -> DataFrame:
    pages = _responses(spark, root, "wall.getComments")
    return pages.select(F.col("post_id"), F.inline_outer(F.from_json("body", COMMENT_PAGE)["response"]["items"])).where(
        F.col("id").isNotNull())


def top_post_comments(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Non-empty comments on the top posts; the parent id is the request's
    post_id. The top list has at most ``k`` rows, so it is broadcast."""
    top = F.broadcast(top_posts(spark, root, k).select("post_id"))
    comments = _comments(spark, root).join(top, "post_id", "left_semi").where(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"(?U)\s", "") != "")
    out = comments.select(
        "post_id", F.col("id").alias("comment_id"),
        F.date_format(F.timestamp_seconds("date"), "yyyy-MM-dd HH:mm:ss").alias("date_utc"),
        "text", F.col("likes.count").alias("likes_count")).dropDuplicates(["post_id", "comment_id"]).cache()
    write_csv(out.orderBy("post_id", "comment_id"), work_dir(spark, "exports/top_post_comments"))
    return out


def comment_count_reconciliation(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Declared comment count against distinct comments stored, per top post
    and in total (the row with post_id NULL)."""
    top = top_posts(spark, root, k).select("post_id", F.coalesce("comments", F.lit(0)).alias("declared"))
    loaded = (_comments(spark, root).join(F.broadcast(top.select("post_id")), "post_id", "left_semi")
              .groupBy("post_id").agg(F.count_distinct("id").alias("loaded")))
    per = top.join(loaded, "post_id", "left").select(
        "post_id", "declared", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"))
    per = per.withColumn("gap", F.col("declared") - F.col("loaded"))
    total = per.agg(F.sum("declared").alias("declared"), F.sum("loaded").alias("loaded"), F.sum("gap").alias("gap"))
    return per.unionByName(total.select(F.lit(None).cast("long").alias("post_id"), "declared", "loaded", "gap"))


def breach_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per (response, address, known breach) of stored breach
    lookups; each listed id is looked up in the same response's id-keyed map,
    unknown ids drop out and repeats count once."""
    parsed = _responses(spark, root, "breach.lookup").select("response_id", F.from_json("body", BREACH_LOOKUP).alias("j"))
    per_email = parsed.select("response_id", "j.breaches", F.explode("j.summary").alias("email", "s"))
    per_id = per_email.select("response_id", "email", "breaches",
                              F.explode(F.array_distinct("s.breaches")).alias("breach_id"))
    found = per_id.select("response_id", "email", "breach_id",
                          F.element_at("breaches", F.col("breach_id").cast("string")).alias("b")).where(
        F.col("b").isNotNull())
    return found.select("response_id", "email", "breach_id",
                        F.try_to_timestamp(F.col("b.publishDate")).alias("publish_date"),
                        F.col("b.site").alias("site"), F.col("b.description").alias("description"))


LISTING_KEYWORDS = ("security", "privacy", "malware", "phishing")
ARTICLE_PATTERNS = ("malware", "phishing", "скидка", r"ransom\w*")


def blog_listing_extract(spark: SparkSession, root: str, keywords=LISTING_KEYWORDS) -> DataFrame:
    """Article cards with an id from listing pages whose title or a tag
    contains a keyword (case-insensitive), with the keywords found."""
    pages = read_table(spark, root, "web_pages").where(F.col("kind") == "listing")
    cards = extract_cards(pages).where(F.col("card_id").rlike(r"^\d+$"))
    title, tags = F.lower(F.col("title")), F.col("tags")

    def tag_has(k):
        return lambda t: F.lower(t).contains(k)

    found = F.array(*[F.when(title.contains(k) | F.exists(tags, tag_has(k)), F.lit(k)) for k in keywords])
    matched = cards.withColumn("matched", F.filter(found, lambda m: m.isNotNull()))
    out = matched.where(F.size("matched") > 0).select(
        F.col("card_id").cast("long").alias("article_id"), F.try_to_timestamp("published").alias("published_at"),
        "title", "link", "tags", "matched")
    return out.dropDuplicates(["article_id"])


def blog_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absolute article links on each listing page."""
    pages = read_table(spark, root, "web_pages").where(F.col("kind") == "listing")
    return extract_links(pages).dropDuplicates(["page_id", "link"])


def blog_article_search(spark: SparkSession, root: str, patterns=ARTICLE_PATTERNS) -> DataFrame:
    """Latest crawl of each article whose body matches any pattern,
    case-insensitively with Unicode, with the patterns matched in order."""
    pages = read_table(spark, root, "web_pages").where(F.col("kind") == "article")
    newest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    arts = extract_articles(pages.join(newest.select("newest.page_id"), "page_id", "left_semi"))
    found = F.array(*[F.when(F.col("body").rlike("(?iU)" + p), F.lit(p)) for p in patterns])
    out = arts.withColumn("matched", F.filter(found, lambda m: m.isNotNull())).where(F.size("matched") > 0)
    return out.select("url", "title", F.try_to_timestamp("published").alias("published_at"), "body", "matched")
