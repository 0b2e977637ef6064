"""CSV files whose columns stand in different orders, read together."""

from __future__ import annotations

import datetime as dt

from idlespan.plans.feed import status_history_from_csv_files
from idlespan.sources.csv_files import read_csv_by_header
from idlespan.sources.feed import read_activity_csv, typed_lines

# Made-up franchise files, one for each way a header is known to differ.
FILES = {
    "a.csv": "SHOP_ID,DATE,N_TRANS\n1,2022-01-01,5\n",
    "b reversed.csv": "N_TRANS,DATE,SHOP_ID\n6,2022-03-01,1\nN_TRANS,DATE,SHOP_ID\n",
    "c [1]%20{x}.csv": '\ufeffNOTE, date ,"shop_id",CITY,N_TRANS\n"said ""no"", twice",2022-03-02,2,Town,7\n',
    "d.csv": "\nDATE,SHOP_ID\n2022-03-03,3\n2022-03-04,4,extra\n",
    "e.csv": "",
    "f.csv": "SHOP_ID,N_TRANS\n5,1\n",
    "g.csv": "DATE,SHOP_ID,N_TRANS\n",
}


def written(folder) -> str:
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_columns_are_taken_by_name(spark, tmp_path):
    lines = read_activity_csv(spark, written(tmp_path))
    assert lines.columns == ["SHOP_ID", "DATE", "N_TRANS", "source_file"]
    found = {(r.SHOP_ID, r.DATE, r.N_TRANS) for r in lines.collect()}
    assert found == {
        ("1", "2022-01-01", "5"), ("1", "2022-03-01", "6"), ("SHOP_ID", "DATE", "N_TRANS"), ("2", "2022-03-02", "7"),
        ("3", "2022-03-03", None), ("4", "2022-03-04", None), ("5", None, "1")}
    assert sorted(r.shop_id for r in typed_lines(lines).collect()) == [1, 1, 2, 3, 4]


def test_quoted_cells_and_files_without_lines(spark, tmp_path):
    folder = written(tmp_path)
    assert [r.NOTE for r in read_csv_by_header(spark, folder, ["NOTE"]).where("NOTE IS NOT NULL").collect()] == ['said "no", twice']
    assert read_csv_by_header(spark, f"{folder}/e.csv", ["NOTE"]).count() == 0


def test_headers_of_files_read_in_several_blocks(spark, tmp_path):
    rows = "".join(f"2022-01-{d:02d},{s}\n" for d in range(1, 29) for s in range(2000))
    (tmp_path / "long.csv").write_text("DATE,SHOP_ID\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        lines = read_activity_csv(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 4 and typed_lines(lines).count() == 28 * 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_history_of_mixed_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    history = status_history_from_csv_files(spark, written(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r)[1:3] for r in history.where("shop_id = 1").orderBy("valid_from").collect()] == [
        ("open", dt.date(2022, 1, 1)), ("closed", dt.date(2022, 1, 2)), ("open", dt.date(2022, 3, 1))]
