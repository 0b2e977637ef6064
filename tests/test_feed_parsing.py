"""Strict parsing of franchise CSV cells."""

from __future__ import annotations

import datetime as dt
import os

from idlespan.sources.feed import classify_lines, read_activity_csv, rejected_lines, typed_lines

# Made-up feed lines for the test, one per kind of cell the files are known to carry.
LINES = [
    ("f.csv", 2, "1001", "2022-03-01", "12", (1001, dt.date(2022, 3, 1), 12, None)),
    ("f.csv", 3, "  1002 ", " 2022-03-01 ", " 7 ", (1002, dt.date(2022, 3, 1), 7, None)),
    ("f.csv", 4, "0001003", "2022-03-01 00:00:00", "1,234", (1003, dt.date(2022, 3, 1), None, None)),
    ("f.csv", 5, "1004", "2022-02-29", "3", (None, None, None, "bad_date")),
    ("f.csv", 6, "1005", "01/03/2022", "3", (None, None, None, "bad_date")),
    ("f.csv", 7, "10O6", "2022-03-01", "3", (None, None, None, "bad_shop_id")),
    ("f.csv", 8, "１００７", "2022-03-01", "3", (None, None, None, "bad_shop_id")),
    ("f.csv", 9, None, "2022-03-01", "3", (None, None, None, "bad_shop_id")),
    ("f.csv", 10, "SHOP_ID", "DATE", "N_TRANS", (None, None, None, "header")),
    ("f.csv", 11, " shop_id ", "date", "n_trans", (None, None, None, "header")),
    ("f.csv", 12, "1008", None, "3", (None, None, None, "bad_date")),
    ("f.csv", 13, "1009", "2024-02-29", "-1", (1009, dt.date(2024, 2, 29), -1, None)),
    ("f.csv", 14, "1010", "2022-03-01", "n/a", (1010, dt.date(2022, 3, 1), None, None)),
    ("f.csv", 15, "1011", "2022-3-1", None, (None, None, None, "bad_date")),
    ("f.csv", 16, "99999999999999999999", "2022-03-01", "1", (None, None, None, "bad_shop_id")),
]
SCHEMA = "source_file string, line_no bigint, SHOP_ID string, DATE string, N_TRANS string"


def lines_df(spark):
    return spark.createDataFrame([row[:5] for row in LINES], SCHEMA)


def test_each_cell_kind(spark):
    got = {r["line_no"]: (r["shop_id"], r["trans_date"], r["n_trans"] if r["reason"] is None else None, r["reason"])
           for r in classify_lines(lines_df(spark)).collect()}
    for row in LINES:
        shop_id, day, n, reason = row[5]
        if reason is None:
            assert got[row[1]] == (shop_id, day, n, None), row
        else:
            assert got[row[1]][3] == reason, row


def test_every_line_lands_in_exactly_one_output(spark):
    df = lines_df(spark)
    typed = {r["line_no"] for r in typed_lines(df).collect()}
    rejected = {r["line_no"] for r in rejected_lines(df).collect()}
    assert typed.isdisjoint(rejected)
    assert typed | rejected == {row[1] for row in LINES}


def test_reads_csv_files_as_text(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    # Made-up franchise file with a repeated header and a padded id.
    (folder / "franchise_01a_2022-03.csv").write_text(
        "SHOP_ID,DATE,N_TRANS\n0042,2022-03-01,5\nSHOP_ID,DATE,N_TRANS\n 43 ,2022-03-02,n/a\n")
    lines = read_activity_csv(spark, str(folder))
    assert lines.schema.simpleString().startswith("struct<SHOP_ID:string,DATE:string,N_TRANS:string")
    typed = sorted(tuple(r) for r in typed_lines(lines).collect())
    assert typed == [
        ("franchise_01a_2022-03.csv", 42, dt.date(2022, 3, 1), 5),
        ("franchise_01a_2022-03.csv", 43, dt.date(2022, 3, 2), None),
    ]
    assert [r["reason"] for r in rejected_lines(lines).collect()] == ["header"]
    assert os.listdir(folder) == ["franchise_01a_2022-03.csv"]
