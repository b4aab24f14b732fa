"""Generate an alert whenever a recalled product is added to an order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillbook import defaults
from tillbook.operators.batches import Batch
from tillbook.operators.joins import skew_join
from tillbook.schemas import CUSTOMER, LINE_CHANGES, ORDERS, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop, create_warehouse_from_tables
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming.runner import Feed, catch_up, follow, replay_feed

RECALL_ALERTS = Table(
    "recall_alerts",
    """seq bigint, ts timestamp_ntz, order_id bigint, product_id bigint, quantity int, customer_id bigint,
    email string""",
)


def follow_recall(
    warehouse: Warehouse, changes: Feed, product_name: str = defaults.RECALLED_PRODUCT
) -> DataStreamWriter:
    """Build a stream writer that appends to `recall_alerts` when an order line for `product_name` is inserted."""
    process_batch = partial(raise_alerts, product_name=product_name)
    return follow(warehouse, "recall", changes, process_batch, creates=[RECALL_ALERTS])


def raise_alerts(tx: Transaction, changes: DataFrame, product_name: str) -> None:
    """Append one alert per distinct matching insert, even for unknown orders. Deletes do not retract alerts."""
    shop = Shop.from_snapshot(tx.start)
    inserts_df = changes.where(col("op") == "insert")
    recalled_df = shop.product.where(col("product_name") == product_name)
    matches = Batch.of(
        materialize(skew_join(inserts_df, recalled_df, ["product_id"], "left_semi"))
    )
    if matches.size:
        new_matches = matches.derive(matches.unseen(tx.read(RECALL_ALERTS)))
        matches_with_orders = matches.derive(
            new_matches.look_up((shop.orders, ORDERS.key))
        )
        tx.append(
            RECALL_ALERTS, matches_with_orders.look_up((shop.customer, CUSTOMER.key))
        )


def stream_recall_alerts(
    spark: SparkSession, data_dir: str, product_name: str = defaults.RECALLED_PRODUCT
) -> DataFrame:
    """Replay the order line feed and return all recall alerts with the customer ID and contact email."""
    warehouse = create_warehouse_from_tables(spark, data_dir)
    catch_up(
        follow_recall(
            warehouse, replay_feed(spark, data_dir, LINE_CHANGES), product_name
        )
    )
    return warehouse.read(RECALL_ALERTS)
