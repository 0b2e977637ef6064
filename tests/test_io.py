"""Round trips through the Parquet and CSV sinks, open end date included."""

from __future__ import annotations

import datetime as dt

from idlespan.functions.dates import END_DATE
from idlespan.sinks.files import history_schema, read_csv, write_csv, write_table

ROWS = [
    (2, "open", dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
    (2, "closed", dt.date(2024, 1, 6), dt.date(2024, 2, 29)),
    (2, "open", dt.date(2024, 3, 1), END_DATE),
    (1, "open", dt.date(2024, 1, 10), END_DATE),
]


def test_csv_round_trip_is_ordered_and_typed(spark, tmp_path):
    df = spark.createDataFrame(ROWS, history_schema("shop_id")).repartition(3)
    target = str(tmp_path / "export")
    write_csv(df, target, order_by=["shop_id", "valid_from"])
    back = read_csv(spark, target, history_schema("shop_id"))
    assert [tuple(r) for r in back.collect()] == sorted(ROWS, key=lambda r: (r[0], r[2]))
    text = "".join(p.read_text() for p in sorted((tmp_path / "export").glob("part-*.csv")))
    assert "9999-12-31" in text and text.startswith("shop_id,status,valid_from,valid_to")


def test_table_rewrite_replaces_the_target(spark, tmp_path):
    target = str(tmp_path / "table")
    df = spark.createDataFrame(ROWS, history_schema("shop_id"))
    write_table(df, target, order_by=["shop_id", "valid_from"])
    write_table(df, target, order_by=["shop_id", "valid_from"])
    back = spark.read.parquet(target)
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)
    assert back.schema == history_schema("shop_id")
