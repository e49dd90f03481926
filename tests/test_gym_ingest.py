import pytest
from pyspark.sql import functions as F

from table_checks import TABLES, assert_same_rows, duck, to_pandas
from sparkpulse.plans import gym as G
from sparkpulse.plans import ingest as I
from sparkpulse.plans import profile as P

CASES = [
    (G.gym_daily_load, G.GYM_DAILY_LOAD_SQL),
    (G.trainer_workload, G.TRAINER_WORKLOAD_SQL),
    (G.no_show_rates, G.NO_SHOW_RATES_SQL),
    (G.weekday_profile, G.WEEKDAY_PROFILE_SQL),
    (G.trainer_weekday_matrix, G.TRAINER_WEEKDAY_MATRIX_SQL),
    (G.trial_conversion_report, G.TRIAL_CONVERSION_REPORT_SQL),
    (G.gym_client_profiles, G.GYM_CLIENT_PROFILES_SQL),
    (I.feed_events_ingest, I.FEED_EVENTS_INGEST_SQL),
    (I.message_events_ingest, I.MESSAGE_EVENTS_INGEST_SQL),
    (I.invoice_lines_ingest, I.INVOICE_LINES_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(to_pandas(job(spark, root)), duck(root, sql))


def test_ingest_rerun_is_idempotent(spark, root):
    a = I.feed_events_ingest(spark, root).count()
    b = I.feed_events_ingest(spark, root).count()
    assert a == b


def test_readers_find_the_version_published_last(spark):
    from sparkpulse.session import work_dir
    from sparkpulse.sources.versions import current_version, publish

    table = work_dir(spark, "versions_test", fresh=True)
    assert current_version(spark, table) is None
    first = publish(spark.range(3), table)
    assert current_version(spark, table) == first
    second = publish(spark.range(5).withColumn("p", F.col("id") % 2), table, ["p"])
    assert current_version(spark, table) == second
    assert spark.read.parquet(current_version(spark, table)).count() == 5 and spark.read.parquet(first).count() == 3


def test_quarantine_names_the_reason(spark):
    """Made-up rows: one valid twice, one with an unknown action, one without a user."""
    from sparkpulse.session import work_dir
    from sparkpulse.sources.tables import FEED_ACTIONS
    from sparkpulse.sources.versions import current_version

    rows = spark.createDataFrame([(1, " View"), (1, "view"), (2, "share"), (None, "like")], "user_id long, action string").select(
        *[(F.col(f.name) if f.name in ("user_id", "action") else F.lit("2024-05-01 01:02:03") if f.name == "time" else F.lit(1))
          .cast(f.dataType).alias(f.name) for f in FEED_ACTIONS.fields])
    table = work_dir(spark, "quarantine_test", fresh=True)
    clean = I.ingest(I.tagged_feed(rows), table, ["event_date"]).collect()
    assert [(r.user_id, r.action, str(r.event_date)) for r in clean] == [(1, "view", "2024-05-01")]
    bad = spark.read.parquet(current_version(spark, table)).where("part = 'quarantine'").collect()
    assert sorted(r.reason for r in bad) == ["missing user_id", "unknown action"]


def test_profile(spark, root):
    got = to_pandas(P.table_profile(spark, root))
    for t in TABLES:
        n = duck(root, f"SELECT count(*) AS n FROM {t}").n[0]
        sub = got[got.table_name == t]
        assert (sub.rows == n).all() and len(sub) > 0
        for r in sub.itertuples():
            nn = duck(root, f'SELECT count("{r.column_name}") AS n FROM {t}').n[0]
            assert r.non_null == nn


def test_age_bins(spark):
    from sparkpulse.functions.columns import bin_by_edges
    df = spark.createDataFrame([(20.0,), (21.0,), (50.0,), (51.0,)], "age double")
    got = [r.b for r in df.select(bin_by_edges("age", G.AGE_EDGES, G.AGE_LABELS).alias("b")).collect()]
    assert got == ["0-20", "21-25", "46-50", "50+"]


def test_daily_metrics_count_any_action(spark, root):
    """A day whose only rows, made up here, have another action than view and like is a day like any other."""
    from sparkpulse.session import work_dir
    from sparkpulse.sources.tables import read_table

    state = work_dir(spark, "upsert_any_action", fresh=True)
    feed, messages = (read_table(spark, root, name).limit(0) for name in ("feed_actions", "message_actions"))
    user = read_table(spark, root, "feed_actions").limit(1)
    shared = user.withColumns({"action": F.lit("share"), "time": F.expr("TIMESTAMP '2031-02-03 04:05:06'"), "city": F.lit(None).cast("string")})
    for batch in (feed, shared.union(shared), shared):
        I.upsert_daily_metrics(batch, messages, state)
    assert [tuple(r)[1:] for r in I.read_daily_metrics(spark, state).collect()] == [(1, 0, 0, None, 0, 0)]
    assert spark.read.parquet(f"{state}/feed_events").count() == 1
