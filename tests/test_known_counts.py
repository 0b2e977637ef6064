"""Counts on the sample tables that were measured independently with DuckDB."""

from __future__ import annotations

import os

import pytest

from idlespan.operators import count_entities_with_gap, inactive_periods
from idlespan.plans import entities
from tests.conftest import data_root

# (scale, history rows, closures, suppliers ever closed) for the supplier log, threshold 30.
SUPPLIERS = [("sf0.001", 18, 4, 4), ("sf0.01", 228, 64, 50), ("sf0.1", 2016, 508, 409)]


@pytest.mark.parametrize("scale,history_rows,closures,ever_closed", SUPPLIERS)
def test_supplier_log(spark, scale, history_rows, closures, ever_closed):
    tables = os.path.join(data_root(), scale)
    days = entities.supplier_days(spark, tables)
    assert entities.status_history_suppliers(spark, tables).count() == history_rows
    assert inactive_periods(days, "entity_id").count() == closures
    assert entities.suppliers_ever_closed(spark, tables).first()[0] == ever_closed


def test_customer_log(spark, sf001):
    days = entities.customer_days(spark, sf001)
    assert entities.status_history_customers(spark, sf001).count() == 25_056
    assert inactive_periods(days, "entity_id").count() == 11_778
    assert count_entities_with_gap(days, "entity_id").first()[0] == 1_497
    assert entities.observed_status_spans_customers(spark, sf001).count() == 5_497


def test_event_log_with_three_day_threshold(spark, sf001):
    days = entities.user_days(spark, sf001)
    assert entities.status_history_events(spark, sf001).count() == 230
    assert inactive_periods(days, "entity_id", min_gap_days=3).count() == 40
    assert count_entities_with_gap(days, "entity_id", min_gap_days=3).first()[0] == 39
