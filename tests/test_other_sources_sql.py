"""Jobs over the franchise lines, payments, shipments, orders and events against their SQL."""

from __future__ import annotations

import pytest

from idlespan.plans import entities, feed, shop_daily, shops, sql_statement, transactions
from tests.conftest import assert_same_rows

JOBS = [
    (feed, "shop_daily_typed"),
    (feed, "shop_daily_quarantine"),
    (feed, "shop_status_dimension_csv"),
    (feed, "shop_status_report"),
    (feed, "status_history_combined_sources"),
    (transactions, "shop_activity_from_transactions"),
    (transactions, "shop_status_from_transactions"),
    (transactions, "payments_per_status_period"),
    (transactions, "like_for_like_sales"),
    (entities, "status_history_suppliers"),
    (entities, "suppliers_ever_closed"),
    (entities, "suppliers_open_at_quarter_start"),
    (entities, "status_history_customers"),
    (entities, "observed_status_spans_customers"),
    (entities, "status_history_events"),
]


SHOP_JOBS = ["declared_closure_check", "open_shops_by_format_at_quarter_start", "closure_lengths_by_format"]


@pytest.mark.parametrize("name", SHOP_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shop_master_jobs_match_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(shops, name)(spark, tables), tables, sql_statement(name))


def _history_ctes(name: str) -> str:
    """The statement of a history job without its final SELECT, to build further on."""
    text = sql_statement(name)
    return text[: text.rindex("SELECT shop_id, status, valid_from, valid_to FROM history")]


def test_dimension_rerun_leaves_the_same_table(spark, sf001, tmp_path):
    target = str(tmp_path / "dimension")
    first = sorted(map(tuple, shop_daily.shop_status_dimension(spark, sf001, target=target).collect()))
    again = sorted(map(tuple, shop_daily.shop_status_dimension(spark, sf001, target=target).collect()))
    assert first == again
