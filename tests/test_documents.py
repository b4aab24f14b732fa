"""Tests for building, exporting, refreshing and querying document collections."""

import json
import re
from decimal import Decimal

import pytest

from tests.support import get_formatted_plan, rows
from tillbook.operators.frames import literal_rows
from tillbook.plans.documents import build
from tillbook.plans.documents.changed_customers import (
    store_customer_collection,
    update_customer_collection,
)
from tillbook.schemas import (
    BRANCH_LINES,
    LINE_CHANGES,
    ORDERS,
    PAGED_COLUMN,
    PRODUCT,
    PRODUCT_UPDATES,
)
from tillbook.sources.tables import Shop


def get_shape_name(shape):
    return shape.name


def unordered(value):
    if isinstance(value, list):
        return sorted(map(unordered, value), key=json.dumps)
    return (
        {key: unordered(entry) for key, entry in value.items()}
        if isinstance(value, dict)
        else value
    )


def test_customer_with_few_large_orders_is_paginated(spark, corner):
    lines_df = spark.range(2000).selectExpr(
        "100 + id % 2 * 2 AS order_id", "id AS product_id", "1 AS quantity"
    )
    shop = Shop.from_snapshot(corner.snapshot()).with_tables(orderline=lines_df)
    assert rows(
        build.customer_documents(shop, page_size=10)
        .where(PAGED_COLUMN)
        .select("_id")
        .distinct()
    ) == [(2,)]


def test_projection_prunes_unused_scans_and_aggregations(awkward_shop):
    assert "pos_orderline" not in get_formatted_plan(
        build.manifest_documents(awkward_shop, only=["customer_name"])
    )
    assert "collect_list" not in get_formatted_plan(
        build.demand_documents(awkward_shop, only=["total_revenue"])
    )


def test_offsetting_price_changes_do_not_mark_order_as_changed(spark, corner):
    updates = [
        (1, None, 1, "Desk", Decimal("4501.00"), 5),
        (2, None, 3, "Sofa", Decimal("8999.01"), 0),
    ]
    with corner.transaction() as tx:
        store_customer_collection(tx)
        feeds = spark.createDataFrame([], LINE_CHANGES.ddl), literal_rows(
            spark, updates, PRODUCT_UPDATES.ddl
        )
        changed_df = update_customer_collection(tx, *feeds)
        assert rows(changed_df, "customer_id", "changed_orders") == [(2, 1), (10, 1)]
