"""Report tests on a dataset small enough to verify by hand, covering ties, nulls and boundary values.

All names and invalid values are synthetic.
"""

from datetime import date, datetime

import pytest

from tests.made_up import write_tables
from tests.support import rows
from tillbook import schemas
from tillbook.queries import discover_queries

NEW_YEAR = date(2023, 1, 1)
MARCH = date(2023, 3, 1)
LATEST = date(2024, 1, 15)
NINE, TEN, NOON = (datetime(2025, 1, 1, hour) for hour in (9, 10, 12))
SHOP = {
    schemas.CITY: [(1, "Austin", "TX"), (2, "Nowhere", None)],
    schemas.CUSTOMER: [
        (1, "Ana", "Ruiz", " A@example.com", None, None, None, None, 1),
        (2, "Ana", "Ruiz", None, None, None, None, None, 1),
        (3, "Cy", None, None, None, None, None, None, 2),
        (4, "Di", "Ng", None, None, None, None, None, None),
    ],
    schemas.PRODUCT: [
        (1, "Desk", 10, 3),
        (2, "Lamp", 5, -1),
        (3, "Desk", 1, None),
        (4, "desk", None, 10),
    ],
    schemas.ORDERS: [
        (10, date(2023, 1, 31), date(2023, 2, 2), 1),
        (11, NEW_YEAR, NEW_YEAR, 2),
        (12, MARCH, None, 1),
        (13, LATEST, date(2024, 1, 14), 3),
        (14, None, None, 2),
        (15, LATEST, None, None),
    ],
    schemas.ORDERLINE: [
        *[(10, 1, 2), (10, 4, 1), (11, 1, None), (11, 2, 1), (12, 1, 2)],
        *[(13, 3, 5), (14, 1, 2), (15, 1, 2), (15, 2, 2)],
    ],
    schemas.PRODUCT_UPDATES: [
        (3, NOON, 1, "Desk", 10, 0),
        (1, TEN, 1, "Desk", 12, 0),
        (2, TEN, 1, "Desk", None, 0),
        (1, TEN, 1, "Desk", 12, 0),
        (4, None, 2, "Lamp", 6, 0),
        (5, NOON, 9, "Stool", 7, 0),
        (6, NOON, 4, "desk", None, 0),
    ],
    schemas.LINE_CHANGES: [
        (3, TEN, "delete", 10, 1, None),
        (1, NINE, "insert", 10, 1, 3),
        (2, TEN, "delete", 10, 1, None),
        (3, TEN, "delete", 10, 1, None),
        (4, TEN, "insert", 10, 1, 1),
        (5, NOON, "insert", 99, 9, 2),
        (6, TEN, "insert", 10, 9, 1),
        (7, NOON, "INSERT", 99, 9, 1),
        (8, None, "insert", 10, 1, 1),
        (9, NOON, "insert", 10, 2, None),
    ],
    schemas.RAW_CUSTOMERS: [],
    schemas.RAW_PRODUCTS: [],
    schemas.RAW_ORDERS: [
        ("1", None, "2/29/2024", "2/30/2024"),
        (" 1 ", None, "2/29/2023", "2/31/2024"),
        ("  ", None, "0000-00-00", " "),
        ("\t😀😀😀", None, " 2024-01-02", None),
    ],
    schemas.RAW_ORDERLINES: [],
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), SHOP)
    queries = discover_queries()
    return lambda name, *args: queries[name](spark, data_dir, *args)


def test_recall_contact_list_distinguishes_duplicate_names_and_skips_null_customers(
    ask,
):
    assert rows(ask("recall_contact_list", "Desk")) == [
        (1, 1, "Ana Ruiz", " A@example.com", 2, 2, 2, date(2023, 2, 2)),
        (1, 2, "Ana Ruiz", None, 2, 0, 2, NEW_YEAR),
        (3, 3, None, None, 1, 5, 0, date(2024, 1, 14)),
    ]


def test_demand_trend_zero_fills_months_without_sales(ask):
    trend = {
        (product, month): metrics
        for product, month, *metrics in rows(ask("monthly_demand_trend"))
    }
    assert len(trend) == 13 + 13 + 1 + 13
    assert trend[1, "2023-01"] == [2, None, None, 2]
    assert trend[1, "2023-02"] == [0, 2, None, 2]
    assert trend[1, "2023-03"] == [2, 0, None, 4]
    assert trend[4, "2024-01"] == [0, 0, 1, 0]


def test_stock_cover_excludes_sales_on_lookback_boundary(ask):
    assert rows(ask("stock_cover", 349)) == [
        (1, "Desk", 3, 6, 4, 0),
        (2, "Lamp", -1, 2, 2, 0),
        (4, "desk", 10, 0, 0, None),
    ]
    assert rows(ask("stock_cover", 350))[-1] == (4, "desk", 10, 0, 1, 3500)


def test_delivery_profile_distinguishes_blank_padded_and_null_values(ask):
    profile = {
        (table, column): metrics
        for table, column, *metrics in rows(ask("delivery_profile"))
    }
    assert len(profile) == 20
    assert profile["stg_orders", "order_id"] == [4, 0, 1, 1, 2, 4]
    assert profile["stg_orders", "customer_id"] == [4, 4, 0, 0, 0, None]
    assert profile["stg_products", "price"] == [0, 0, 0, 0, 0, None]
