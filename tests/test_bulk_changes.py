"""Tests for the shuffle behavior and correctness of bulk table changes."""

import pytest
from pyspark.sql.functions import struct, to_json

from tests.support import (
    assert_matches_sql,
    get_formatted_plan,
    rows,
    count_shuffles_with_column,
)
from tests.test_warehouse import STOCK, stock
from tillbook.operators import batches
from tillbook.plans.documents import build
from tillbook.queries import discover_queries, get_query_sql
from tillbook.schemas import CUSTOMER_DOCUMENTS
from tillbook.sources.warehouse import Transaction


@pytest.fixture
def plans_in_bulk(spark, awkward_dir, large_batches, written_plans, monkeypatch):
    """Provide a function that runs a query in bulk mode, checks it against its SQL and returns the write plans."""
    monkeypatch.setattr(
        "tillbook.sources.warehouse.BULK_ROWS_PER_BUCKET", 0, raising=False
    )
    monkeypatch.setattr(Transaction, "_buckets_needed", lambda *_: 2)

    def run_query(name):
        query = discover_queries()[name]
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_query_sql(query))
        return written_plans

    return run_query


def test_bucketing_is_deferred_until_first_small_upsert(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(Transaction, "_buckets_needed", lambda *_: 2)
    with warehouse.transaction() as tx:
        tx.replace(STOCK, spark.range(6000).selectExpr("id AS item", "0 AS units"))
        tx.upsert(
            STOCK,
            spark.range(3000).selectExpr("id AS item", "int(id) AS units"),
            size=3000,
        )
        assert (
            len(tx.folders[STOCK.name]) == 1
            and count_shuffles_with_column("units", *written_plans) == 0
        )
        tx.upsert(STOCK, stock(tx, (-1, 5)), size=1)
        assert len(tx.folders[STOCK.name]) == 2
        tx.upsert(
            STOCK,
            spark.range(5000, 8000).selectExpr("id AS item", "int(id) AS units"),
            size=3000,
        )
        assert len(tx.folders[STOCK.name]) == 2
    assert rows(warehouse.read(STOCK)) == [
        (-1, 5),
        *((n, 0 if 3000 <= n < 5000 else n) for n in range(8000)),
    ]


@pytest.mark.parametrize(
    "limit, shuffles", [(0, 2), (10_000, 0)], ids=["large catalogue", "small catalogue"]
)
def test_orders_are_built_per_page_without_shuffling_item_arrays(
    awkward_shop, configure, monkeypatch, limit, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(batches, "MAX_BROADCAST_ROWS", limit)
    shop = awkward_shop.with_tables(
        orders=awkward_shop.orders.union(awkward_shop.orders.where("order_id % 7 = 0")),
        product=awkward_shop.product.where("product_id % 5 != 0"),
    )
    plan = get_formatted_plan(build.customer_documents(shop))
    assert (
        count_shuffles_with_column("items", plan),
        count_shuffles_with_column("product_name", plan),
    ) == (0, shuffles)
    pages_df = build.customer_documents(shop, 5)
    whole_order_pages_df = build.customer_documents(
        shop, 5, only=CUSTOMER_DOCUMENTS.entry.names
    )
    json_col = to_json(struct("*"))
    assert rows(pages_df, json_col) == rows(whole_order_pages_df, json_col)


def test_customer_documents_are_replaced_without_shuffle(plans_in_bulk):
    plans = plans_in_bulk("refresh_changed_customers")
    assert (
        count_shuffles_with_column("Orders", *plans)
        == count_shuffles_with_column("items", *plans)
        == 0
    )


def test_bulk_stream_does_not_rebalance_demand_lines_or_orders(plans_in_bulk):
    rebalance_plans = "".join(
        plan for plan in plans_in_bulk("stream_monthly_demand") if "REBALANCE" in plan
    )
    assert not [
        name
        for name in ("revenue", "last_seq", "date_shipped")
        if count_shuffles_with_column(name, rebalance_plans)
    ]
