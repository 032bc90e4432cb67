"""Loads, checks and summaries over a few made-up rows, with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from rentwise import jobs
from rentwise.functions.dates import date_lit, month_label
from rentwise.sources.tables import SCHEMAS

LONG_NAME = "A name of thirty-one characters"


def day(month, number):
    return dt.date(2025, month, number)


def order(order_id, date, status="accepted", user=1, path="a"):
    return (order_id, date, status, user, path, None, None)


PRICE = Decimal("2.50")
TABLES = {
    "rent_orders": [
        order(1, day(6, 1), "pending", 7, "vk-cpc/"), order(2, day(6, 3), "pending", None, None), order(3, day(6, 3), "accepted", 9, ""),
        order(4, day(6, 6), "rejected", 7), order(4, day(6, 6), "Pending", 8), order(5, day(6, 29), "pending", 6),
    ],
    "crm_rent": [(1, day(6, 1), day(6, 2), day(6, 4), "x" * 31), (3, day(6, 3), day(6, 4), day(6, 5), None), (8, day(6, 1), day(6, 2), day(6, 3), None)],
    "order_lines": [(10, 1, 1), (11, 1, 1), (12, 3, 2), (13, 3, 5), (14, 6, 3), (15, 4, 1)],
    "rental_items": [
        (1, "Cat", 1, PRICE, PRICE, None, 1), (2, LONG_NAME, 1, PRICE, None, 2, 9), (3, "Dog ", 77, None, PRICE, 2, 1),
    ],
    "category": [(1, "cats", "A"), (1, "Cats", "A")],
    "country": [(1, "Here", "North", 4_294_967_295), (2, "There", "North", 4_294_967_296), (3, "Gone", "South", -1)],
    "ad_costs": [(day(6, 2), "b", 1, PRICE), (day(6, 1), "a", None, None), (day(6, 2), "b", 2, PRICE), (day(6, 2), "B", 2, PRICE)],
    "status_decisions": [(1, 1, "accepted", dt.datetime(2025, 6, 2), None), (2, 99, "accepted", dt.datetime(2025, 6, 2), None)],
    "staged_orders": [],
    "staged_lines": [(10, 1, 1, "Cat", 1, PRICE, PRICE, 1)],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_key_violations(spark, source):
    assert rows(jobs.dq_keys(spark, source)) == sorted([
        ("rent_orders.id", "duplicate", "4", 2),
        ("category.id", "duplicate", "1", 2),
        ("ad_costs.cost_date,cost_source", "duplicate", "2025-06-02|b", 2),
        ("crm_rent.id", "orphan", "8", 1),
        ("order_lines.order_id", "orphan", "6", 1),
        ("status_decisions.order_id", "orphan", "99", 1),
        ("order_lines.item_id", "orphan", "5", 1),
        ("rental_items.category_id", "orphan", "9", 1),
        ("rental_items.country_id", "orphan", "77", 1),
    ], key=repr)


def test_column_checks_store_valid_rows_and_return_the_others(spark, source):
    wh = jobs.fresh_warehouse(spark)
    assert rows(jobs.dq_columns(spark, source, warehouse=wh)) == sorted([
        ("rent_orders", 1, ["promocode_too_long"]), ("rent_orders", 2, ["no_crm_row"]), ("rent_orders", 4, ["no_crm_row"]),
        ("rent_orders", 4, ["no_crm_row"]), ("rent_orders", 5, ["no_crm_row"]),
        ("order_lines", 12, ["item_name_too_long"]), ("order_lines", 13, ["unknown_item"]),
        ("country", 2, ["population_out_of_range"]), ("country", 3, ["population_out_of_range"]),
    ], key=repr)
    assert rows(wh.table("checked_rent_orders")) == [TABLES["rent_orders"][2]]
    assert rows(wh.table("checked_order_lines")) == [(10, 1, 1), (11, 1, 1), (14, 6, 3), (15, 4, 1)]
    assert rows(wh.table("checked_country")) == [TABLES["country"][0]]


def test_lines_are_staged_with_catalogue_values(spark, source):
    wh = jobs.fresh_warehouse(spark)
    assert rows(jobs.load_stage_lines(spark, source, warehouse=wh)) == [
        (11, 1, 1, "Cat", 1, PRICE, PRICE, 1), (14, 6, 3, "Dog ", 77, None, PRICE, 1), (15, 4, 1, "Cat", 1, PRICE, PRICE, 1),
    ]
    assert rows(wh.table("quarantine_lines")) == [(12, ["item_name_too_long"]), (13, ["unknown_item"])]
    assert jobs.load_stage_lines(spark, source, warehouse=wh).count() == 0


def test_costs_are_stored_sorted_by_day(spark, source):
    wh = jobs.fresh_warehouse(spark)
    assert rows(jobs.load_costs(spark, source, warehouse=wh)) == sorted(TABLES["ad_costs"], key=repr)
    dates = [row.cost_date for row in wh.table("costs").collect()]
    assert dates == sorted(dates)


def test_orders_without_lines_or_terms(spark, source):
    assert rows(jobs.orders_without_lines(spark, source)) == [(2,), (5,)]
    assert rows(jobs.orders_without_crm(spark, source)) == [(2, day(6, 3)), (4, day(6, 6)), (4, day(6, 6)), (5, day(6, 29))]


def test_missing_dates_are_printed_and_returned(spark, source, capsys):
    expected = [(day(6, number),) for number in (*range(4, 6), *range(7, 29))]
    assert rows(jobs.dq_missing_dates(spark, source, after="2025-06-02")) == sorted(expected, key=repr)
    assert "2025-06-04, 2025-06-05, 2025-06-07" in capsys.readouterr().out
    assert rows(jobs.dq_missing_dates(spark, source, after="2025-06-29")) == []


def test_run_summary_covers_stale_pending_orders(spark, source):
    # Order 5 is dated a day before the run date, and 'Pending' isn't 'pending'.
    summary = json.loads(jobs.status_run_summary(spark, source, as_of="2025-06-30").first()[0])
    assert summary == {"start_date": "2025-06-01", "end_date": "2025-06-03"}
    assert json.loads(jobs.status_run_summary(spark, source, as_of="2025-06-01").first()[0]) == {"start_date": None, "end_date": None}


def test_highest_ids_and_returning_customers(spark, source):
    assert rows(jobs.next_ids(spark, source)) == [(5, 9, 15)]
    assert rows(jobs.returning_customer_pool(spark, source, as_of="2025-06-30", days=24)) == [(7,), (9,)]


def test_repeated_lines_are_merged(spark, source):
    assert rows(jobs.dedupe_order_lines(spark, source)) == [(10, 1, 1, 2), (12, 3, 2, 1), (13, 3, 5, 1), (14, 6, 3, 1), (15, 4, 1, 1)]


def test_touches_keep_empty_pieces(spark, source):
    got = [row for row in rows(jobs.explode_touches(spark, source)) if row[0] < 4]
    assert got == [(1, 1, "vk-cpc"), (1, 2, ""), (2, 1, "direct")]


def test_views_show_the_fact_and_the_marts(spark, sf001):
    listed = {row.view_name: row.row_count for row in jobs.register_views(spark, sf001).collect()}
    assert set(listed) == {"revenue_fact", "category_data", "cohort", "rolling_metrics"}
    assert listed["revenue_fact"] == jobs.refresh_revenue(spark, sf001).count()
    summed = spark.sql("select count(distinct order_id) from revenue_fact").first()[0]
    assert summed == spark.read.parquet(f"{sf001}/staged_orders.parquet").count()


def test_month_label(spark):
    assert spark.range(1).select(month_label(date_lit("2024-02-29"))).first()[0] == "2024-02"
