"""Tests for materialized reports, report parameters and the error bounds of approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.support import get_formatted_plan, rows, run_sql
from tillbook.plans.reports import customers, estimates, sales, shipping
from tillbook.queries import get_query_sql
from tillbook.schemas import ORDERLINE

PARAMETRIZE_DATASETS = pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])


def assert_close_counts(estimated, exact):
    """Assert that 95% of errors are within max(5%, 2), all are within max(20%, 3), and zeros are exact."""
    errors = [
        (abs(estimate - count), count)
        for estimate, count in zip(estimated, exact, strict=True)
    ]
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(
        error <= (max(0.2 * count, 3) if count else 0) for error, count in errors
    )


def test_monthly_sales_supports_partition_pruning_and_drops_empty_months(corner):
    with corner.transaction() as tx:
        sales.store_monthly_sales(tx)
    assert "PartitionFilters" in get_formatted_plan(
        corner.read(sales.MONTHLY_SALES).where("month = '2024-02'")
    )
    with corner.transaction() as tx:
        tx.replace(ORDERLINE, tx.read(ORDERLINE).where("order_id < 102"))
        sales.store_monthly_sales(tx)
    assert rows(
        corner.read(sales.MONTHLY_SALES), "month", "product_id", "revenue_rank"
    ) == [
        ("2024-01", 1, 1),
        ("2024-01", 2, 2),
    ]


def test_mailing_labels_exclude_incomplete_rows_and_partition_by_state(corner):
    with corner.transaction() as tx:
        customers.store_mailing_labels(tx)
    labels_df = corner.read(customers.MAILING_LABELS)
    assert rows(labels_df, "state", "customer_id") == [
        ("OK", 12),
        ("TX", 2),
        ("TX", 10),
    ]
    assert "PartitionFilters" in get_formatted_plan(labels_df.where("state = 'TX'"))


def test_reports_respect_parameters(spark, corner_dir):
    pick_list_df = shipping.state_day_pick_list(
        spark, corner_dir, "NY", date(2024, 2, 3)
    )
    assert rows(pick_list_df, "product_id", "units") == [(2, 1)]
    assert shipping.state_day_pick_list(
        spark, corner_dir, "TX", date(2024, 2, 3)
    ).isEmpty()
    bulk_df = customers.bulk_purchase_flags(
        spark, corner_dir, min_quantity=2, min_price=Decimal(4500)
    )
    assert rows(bulk_df, "order_id", "line_total") == [(101, 9000)]


@PARAMETRIZE_DATASETS
def test_approx_buyer_counts_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT product_id, count(order_id), count(DISTINCT customer_id)
        FROM pos_product LEFT JOIN pos_orderline USING (product_id) LEFT JOIN pos_order USING (order_id)
        GROUP BY ALL ORDER BY ALL"""
    actual = list(zip(*rows(estimates.approx_buyers_per_product(spark, data_dir))))
    expected = list(zip(*run_sql(data_dir, sql).fetchall()))
    assert actual[:2] == expected[:2]
    assert_close_counts(actual[2], expected[2])


@PARAMETRIZE_DATASETS
def test_approx_customer_reach_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """WITH placed AS (
            SELECT state, date_trunc('month', date_placed) AS first_day, customer_id
            FROM pos_order JOIN pos_customer USING (customer_id) JOIN pos_city USING (zip)
        )
        SELECT m.state, strftime(m.first_day, '%Y-%m'), count(*) FILTER (p.first_day = m.first_day),
            count(DISTINCT customer_id) FILTER (p.first_day = m.first_day), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT state, first_day FROM placed) m
        JOIN placed p ON p.state = m.state AND date_diff('month', p.first_day, m.first_day) BETWEEN 0 AND 11
        GROUP BY m.state, m.first_day ORDER BY ALL"""
    actual = list(zip(*rows(estimates.approx_customer_reach(spark, data_dir))))
    expected = list(zip(*run_sql(data_dir, sql).fetchall()))
    assert actual[:3] == expected[:3]
    assert_close_counts(actual[3], expected[3])
    assert_close_counts(actual[4], expected[4])


@PARAMETRIZE_DATASETS
def test_approx_percentiles_are_observed_totals_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""SELECT strftime(date_placed, '%Y-%m'), order_total
        FROM ({get_query_sql(sales.order_totals)}) JOIN pos_order USING (order_id) ORDER BY order_total"""
    totals = defaultdict(list)
    for month, total in run_sql(data_dir, sql).fetchall():
        for period in filter(None, (month, "all")):
            totals[period].append(total)

    actual = rows(estimates.approx_order_total_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (period, percent, len(totals[period]))
        for period in sorted(totals)
        for percent in (50, 90, 95, 99)
    ]
    for period, percent, n, total in actual:
        min_rank = bisect_left(totals[period], total) + 1
        max_rank = bisect_right(totals[period], total)
        tolerance = 0.001 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * percent / 100 <= max_rank + tolerance
        )
