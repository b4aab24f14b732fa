"""Consume the order line feed to maintain the order lines and all tables derived from them."""

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook import defaults
from tillbook.plans.upkeep.buyers import read_buyer_summary, store_buyer_summary
from tillbook.plans.upkeep.demand import MONTHLY_DEMAND, store_monthly_demand
from tillbook.plans.upkeep.lines import apply_line_changes
from tillbook.plans.upkeep.watch_list import read_watch_list, start_watch_list
from tillbook.schemas import LINE_CHANGES
from tillbook.sources.tables import create_warehouse_from_tables
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse
from tillbook.streaming.runner import Feed, catch_up, follow, replay_feed


def follow_line_changes(warehouse: Warehouse, changes: Feed) -> DataStreamWriter:
    """Build a stream writer that maintains order lines and any stored buyer summary, monthly demand and watch list."""
    return follow(
        warehouse, "line_changes", changes, partial(apply_line_changes, details=())
    )


def _replay_and_snapshot(
    spark: SparkSession,
    data_dir: str,
    init_derived_tables: Callable[[Transaction], None],
) -> Snapshot:
    warehouse = create_warehouse_from_tables(spark, data_dir)
    with warehouse.transaction() as tx:
        init_derived_tables(tx)
    catch_up(follow_line_changes(warehouse, replay_feed(spark, data_dir, LINE_CHANGES)))
    return warehouse.snapshot()


def stream_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order line feed and return the updated buyer summary."""
    return read_buyer_summary(
        _replay_and_snapshot(spark, data_dir, store_buyer_summary)
    )


def stream_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order line feed and return the line count, units and revenue per month and product."""
    return _replay_and_snapshot(spark, data_dir, store_monthly_demand).read(
        MONTHLY_DEMAND
    )


def stream_high_value_orders(
    spark: SparkSession, data_dir: str, threshold: Decimal = defaults.FRAUD_THRESHOLD
) -> DataFrame:
    """Replay the order line feed and return the fraud watch list of edited orders above `threshold`."""
    return read_watch_list(
        _replay_and_snapshot(
            spark, data_dir, partial(start_watch_list, threshold=threshold)
        )
    )
