"""Reading tables under their declared schemas."""

from __future__ import annotations

import pytest

from idlespan.sources.tables import SHOP_DAILY, read_table


def test_declared_schema_is_applied(spark, sf001):
    daily = read_table(spark, sf001, "shop_daily")
    assert daily.schema == SHOP_DAILY
    assert read_table(spark, sf001, "shop_daily", "shop_id", "trans_date").columns == ["shop_id", "trans_date"]


def test_drifted_column_type_fails_at_the_scan(spark, tmp_path):
    # Made-up table whose shop ids arrive as text instead of bigint.
    spark.createDataFrame([("17", None, 3, None)], "shop_id string, trans_date date, n_trans bigint, "
                          "reported_at timestamp").write.parquet(str(tmp_path / "shop_daily.parquet"))
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "shop_daily").collect()
