"""Consume the product update feed to maintain the catalog and a price history corrected for late updates."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook import defaults
from tillbook.plans.upkeep.catalog import apply_product_updates
from tillbook.plans.upkeep.live_audit import LIVE_PRICE_HISTORY, audit_price_updates
from tillbook.schemas import PRODUCT, PRODUCT_UPDATES
from tillbook.sources.tables import create_warehouse_from_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Feed, catch_up, follow, replay_feed


def build_catalog_writer(warehouse: Warehouse, updates: Feed) -> DataStreamWriter:
    """Build a stream writer that maintains the catalog. Updates too late to apply go to `late_product_updates`."""
    return follow(warehouse, "catalog", updates, apply_product_updates)


def build_price_history_writer(
    warehouse: Warehouse, updates: Feed, run_time: datetime | None = None
) -> DataStreamWriter:
    """Build a stream writer that maintains `live_price_history`, starting from the catalog as of the first batch."""
    process_batch = partial(audit_price_updates, run_time=run_time)
    return follow(
        warehouse, "price_updates", updates, process_batch, creates=[LIVE_PRICE_HISTORY]
    )


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the product update feed and return the updated catalog."""
    warehouse = create_warehouse_from_tables(spark, data_dir)
    catch_up(
        build_catalog_writer(warehouse, replay_feed(spark, data_dir, PRODUCT_UPDATES))
    )
    return warehouse.read(PRODUCT)


def stream_price_history(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Replay the product update feed and return the price history, which matches `price_history` except for IDs."""
    warehouse = create_warehouse_from_tables(spark, data_dir)
    catch_up(
        build_price_history_writer(
            warehouse, replay_feed(spark, data_dir, PRODUCT_UPDATES), run_time
        )
    )
    history_df = warehouse.read(LIVE_PRICE_HISTORY)
    return history_df.select(
        "seq", "history_id", "product_id", "old_price", "new_price", "ts"
    )
