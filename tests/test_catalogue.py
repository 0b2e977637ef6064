"""Every SQL statement beside the jobs belongs to a job, and every job name is unique."""

from __future__ import annotations

import inspect

from idlespan.__main__ import jobs, main
from idlespan.plans import calendars, closures, entities, feed, maintenance, shop_daily, shops, sql_statement_names, transactions


def test_each_statement_names_a_job():
    assert set(sql_statement_names()) <= set(jobs())


def test_job_names_are_unique():
    names = [n for m in (shop_daily, feed, transactions, entities, shops, closures, calendars, maintenance) for n in m.JOBS]
    assert len(names) == len(set(names))


def test_jobs_take_a_session_and_a_folder():
    for name, job in jobs().items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_command_line_runner_writes_a_job(spark, sf001, tmp_path):
    target = str(tmp_path / "ever_closed")
    assert main(["shops_ever_closed", "--tables", sf001, "--output", target]) == 0
    expected = shop_daily.shops_ever_closed(spark, sf001).collect()
    assert spark.read.parquet(target).collect() == expected
