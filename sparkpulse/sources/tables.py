"""Explicit schemas of the raw tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

INVOICE_LINES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

EXPERIMENT_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("test_group", T.StringType()),
    T.StructField("geo_group", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("first_view_at", T.TimestampType()),
    T.StructField("order_at", T.TimestampType()),
    T.StructField("purchase_amount", T.DoubleType()),
])

GAME_PLAYERS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("sum_gamerounds", T.LongType()),
    T.StructField("retention_1", T.BooleanType()),
    T.StructField("retention_7", T.BooleanType()),
])

GYM_CLIENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

WORKOUTS = T.StructType([
    T.StructField("workout_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("trainer_id", T.LongType()),
    T.StructField("trainer_department", T.StringType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("workout_schedule_type", T.StringType()),
])

CAR_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title_status", T.StringType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("color", T.StringType()),
    T.StructField("vin", T.StringType()),
    T.StructField("lot", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SMS_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("message", T.StringType()),
])

WORD_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("stopword", T.BooleanType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "invoice_lines": INVOICE_LINES,
    "experiment_users": EXPERIMENT_USERS,
    "game_players": GAME_PLAYERS,
    "gym_clients": GYM_CLIENTS,
    "workouts": WORKOUTS,
    "car_listings": CAR_LISTINGS,
    "api_responses": API_RESPONSES,
    "web_pages": WEB_PAGES,
    "sms_messages": SMS_MESSAGES,
    "word_forms": WORD_FORMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with its declared schema.

    The schema is given, not inferred, so a drifted file fails at read time
    and column pruning and filter pushdown reach the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
