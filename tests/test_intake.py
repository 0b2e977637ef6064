"""Franchise files taken in as they arrive: receipts, new days, and batches that are repeated."""

from __future__ import annotations

import datetime as dt
import os

from idlespan.streaming import intake

DAY = dt.date(2022, 3, 1)
# Made-up files: plain, with other columns and a bad line, sent again, with a header alone, and empty.
DELIVERIES = [
    {"a 1.csv": "SHOP_ID,DATE,N_TRANS\n1,2022-03-01,5\n1,2022-03-02,5\n", "b+.csv": "DATE,SHOP_ID\n2022-03-02,1\n2022-03-03,1\nbad,1\n"},
    {"c.csv": "SHOP_ID,DATE,N_TRANS\n1,2022-03-01,5\n1,2022-03-02,5\n", "d.csv": "SHOP_ID,DATE,N_TRANS\n", "e.csv": ""},
]
RECEIPTS = {
    "a 1.csv": (2, 2, 0, DAY, DAY + dt.timedelta(days=1), 2),
    "b+.csv": (3, 2, 1, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2), 1),
    "c.csv": (2, 2, 0, DAY, DAY + dt.timedelta(days=1), 0),
    "d.csv": (0, 0, 0, None, None, 0),
}


def test_every_file_has_one_receipt(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "intake")
    landing.mkdir()
    for files in DELIVERIES:
        for name, text in files.items():
            (landing / name).write_text(text)
        for _ in range(2):  # the second run finds nothing new
            intake.run_intake_stream(spark, str(landing), root)
    found = intake.receipts(spark, root).collect()
    assert {r.source_file: tuple(r)[1:] for r in found} == RECEIPTS and len(found) == len(RECEIPTS)
    assert sorted(r.trans_date.day for r in intake.typed_days(spark, root).collect()) == [1, 2, 3]
    rejected = spark.read.parquet(f"{root}/lines").where("outcome = 'rejected'").collect()
    assert [(r.source_file, r.reason) for r in rejected] == [("b+.csv", "bad_date")]


def test_a_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    root, headers = str(tmp_path / "intake"), []
    intake._prepare(spark, root)
    for number, files in enumerate(DELIVERIES):
        for name, text in files.items():
            (tmp_path / name).write_text(text)
        headers.append([(f"file:{tmp_path}/{name}".replace(" ", "%20"), text.split("\n")[0]) for name, text in files.items() if text])
        intake._take_in(spark, headers[-1], root, number)
    intake._take_in(spark, headers[1], root, 1)
    assert {r.source_file: tuple(r)[1:] for r in intake.receipts(spark, root).collect()} == RECEIPTS
    assert sorted(os.listdir(f"{root}/receipts")) == ["batch=-1", "batch=0", "batch=1"]
