"""Catalog tables: read and saved by name, and a history from a bucketed log without a shuffle."""

from __future__ import annotations

import pytest

from idlespan.operators import status_history
from idlespan.plans import catalog, shop_daily
from idlespan.sinks.catalog import save_as_table
from idlespan.sources.tables import read_table
from tests.conftest import rows_of


@pytest.fixture()
def schema(spark, sf001):
    spark.sql("CREATE SCHEMA IF NOT EXISTS shops_test")
    for name in ("shop_daily", "report_quarters"):
        save_as_table(read_table(spark, sf001, name), f"shops_test.{name}")
    return "shops_test"


def test_analysis_by_name_and_again(spark, sf001, schema):
    for _ in range(2):
        dimension = catalog.shop_status_from_catalog(spark, f"{schema}.shop_daily", f"{schema}.report_quarters", schema)
        assert rows_of(dimension) == rows_of(shop_daily.shop_history(spark, sf001))
        for table, job in (("shops_ever_closed", shop_daily.shops_ever_closed), ("shops_open_at_quarter_start", shop_daily.shops_open_at_quarter_start)):
            assert rows_of(spark.table(f"{schema}.{table}")) == rows_of(job(spark, sf001))


def test_a_session_that_lost_its_catalog_replaces_the_table(spark, schema):
    before = spark.table(f"{schema}.report_quarters").count()
    spark.sql(f"DROP TABLE {schema}.report_quarters")  # its files stay, as they do when a session ends
    save_as_table(spark.range(3).toDF("n"), f"{schema}.report_quarters")
    assert before == 8 and [r.n for r in spark.table(f"{schema}.report_quarters").orderBy("n").collect()] == [0, 1, 2]


def test_history_of_a_bucketed_log_moves_nothing(spark, sf001, schema):
    days = catalog.save_shop_days(spark, f"{schema}.shop_daily", schema)
    history = status_history(days, "shop_id")
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan parquet") == 1
    assert rows_of(history) == rows_of(shop_daily.shop_history(spark, sf001))
