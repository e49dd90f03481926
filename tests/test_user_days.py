import os

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_root, duck, to_pandas

from sparkpulse.plans import purchasing, user_days
from sparkpulse.session import work_dir
from sparkpulse.sources.day_tables import read_days, refresh_days

CASES = [
    (user_days.user_day_mart, user_days.USER_DAY_MART_SQL),
    (purchasing.purchase_plan_classes, purchasing.PURCHASE_PLAN_CLASSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    """The folders follow each other on one stored table, whose days must all be replaced."""
    if not os.path.isdir(data_root(folder)):
        pytest.skip("no such tables")
    assert_same_rows(to_pandas(job(spark, data_root(folder))), duck(data_root(folder), sql))


def test_only_changed_days_are_built(spark):
    """Made-up visits: a late row, a repeated row, a rerun and a day that leaves the source."""
    table = work_dir(spark, "day_table_test", fresh=True)

    def visits(*rows):
        return spark.createDataFrame(list(rows), "user int, at string").select("user", F.col("at").cast("timestamp").alias("time"))

    def refresh(*rows):
        days = refresh_days({"visits": visits(*rows)}, lambda visits: visits.dropDuplicates().groupBy(
            F.to_date("time").alias("day")).agg(F.count("*").alias("n")), table)
        return [str(d) for d in days], sorted((str(r.day), r.n) for r in read_days(spark, table).collect())

    first, second, late = (1, "2024-05-01 10:00:00"), (2, "2024-05-03 23:59:59"), (3, "2024-05-01 00:00:00")
    assert refresh(first, second, (4, None)) == (["2024-05-01", "2024-05-03"], [("2024-05-01", 1), ("2024-05-03", 1)])
    assert refresh(second, first) == ([], [("2024-05-01", 1), ("2024-05-03", 1)])
    assert refresh(first, second, late) == (["2024-05-01"], [("2024-05-01", 2), ("2024-05-03", 1)])
    assert refresh(first, second, late, late) == (["2024-05-01"], [("2024-05-01", 2), ("2024-05-03", 1)])
    assert refresh(second) == ([], [("2024-05-03", 1)])
