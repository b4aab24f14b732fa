"""Incrementally refresh the Customers collection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from tillbook import defaults
from tillbook.functions.columns import is_distinct_from
from tillbook.functions.money import MONEY, line_total, sum_money, coalesce_zero
from tillbook.operators.batches import Batch
from tillbook.operators.frames import limit_task_size
from tillbook.plans.documents.build import customer_documents
from tillbook.plans.documents.questions import customer_spending
from tillbook.plans.upkeep.catalog import apply_product_updates
from tillbook.plans.upkeep.lines import apply_line_changes
from tillbook.schemas import (
    CUSTOMER_DOCUMENTS,
    LINE_CHANGES,
    ORDERLINE,
    PRODUCT_UPDATES,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop, create_warehouse_from_tables, read_table
from tillbook.sources.warehouse import Transaction

_CUSTOMERS = CUSTOMER_DOCUMENTS.stored


def store_customer_collection(tx: Transaction) -> None:
    shop = Shop.from_snapshot(tx)
    with limit_task_size(shop.orderline):
        tx.replace(_CUSTOMERS, customer_documents(shop))


def update_customer_collection(
    tx: Transaction,
    line_changes: DataFrame,
    product_updates: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply both change feeds to the tables and upsert only the affected customer documents.

    The stored collection must be up to date beforehand; the result then matches a full rebuild. Returns each
    affected customer with the number of changed orders and the sum of all order totals before and after.
    """
    lines_before = tx.read(ORDERLINE)
    updated_products = apply_product_updates(tx, product_updates, run_time)
    line_effects = apply_line_changes(tx, line_changes, details=["current_price"])
    shop = Shop.from_snapshot(tx)

    with limit_task_size(shop.orderline):
        customer_deltas = materialize(
            _compute_order_deltas(lines_before, updated_products, line_effects)
            .join(shop.orders.dropna(subset="customer_id"), "order_id")
            .groupBy("customer_id")
            .agg(count("*").alias("changed_orders"), sum_money("gain").alias("gain"))
        )
        customers = Batch.of(customer_deltas)
        tx.upsert(
            _CUSTOMERS,
            customer_documents(shop.only_customers(customers)),
            size=customers.size,
        )
    return customer_deltas.join(
        customer_spending(tx.read(_CUSTOMERS)), "customer_id"
    ).select(
        "customer_id",
        "changed_orders",
        (col("total_spent") - col("gain")).cast(MONEY).alias("total_before"),
        col("total_spent").alias("total_after"),
    )


def _compute_order_deltas(
    lines_before: DataFrame, updated_products: Batch, line_effects: Batch
) -> DataFrame:
    """Return orders whose items or total changed, with the change in total as `gain`.

    The delta is the effect of the new prices on the old lines, plus the line changes valued at the new prices.
    Price changes that cancel out within an order leave its entry unchanged.
    """
    price_delta = coalesce_zero("current_price") - coalesce_zero("old.current_price")
    is_renamed = is_distinct_from("old.product_name", "product_name")
    product_diffs = updated_products.rows.select(
        "product_id", price_delta.alias("rise"), is_renamed.alias("item_differs")
    )
    # A feed holds many updates per product, so recompute the batch size.
    changed_products = Batch.of(product_diffs.where("item_differs OR rise != 0"))
    affected_lines = changed_products.join_to(
        changed_products.narrow(lines_before, ["product_id"]), ["product_id"]
    )
    product_deltas = affected_lines.select(
        "order_id", "item_differs", line_total("rise").alias("gain")
    )
    is_quantity_changed = (col("op") == "insert") & is_distinct_from(
        "old_quantity", "quantity"
    )
    line_deltas = line_effects.rows.select(
        "order_id",
        (col("lines_gained") != 0) | is_quantity_changed,
        line_total(quantity="units_gained"),
    )
    return (
        product_deltas.union(line_deltas)
        .groupBy("order_id")
        .agg(
            bool_or("item_differs").alias("items_differ"),
            sum_money("gain").alias("gain"),
        )
        .where("items_differ OR gain != 0")
    )


def refresh_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Customers collection, apply both change feeds, and list the documents that were replaced.

    Returns one row per customer with an order whose total or items changed.
    """
    warehouse = create_warehouse_from_tables(spark, data_dir)
    with warehouse.transaction() as tx:
        store_customer_collection(tx)
    feeds = read_table(spark, data_dir, LINE_CHANGES), read_table(
        spark, data_dir, PRODUCT_UPDATES
    )
    with warehouse.transaction() as tx:
        return update_customer_collection(tx, *feeds, defaults.RUN_TIME)
