"""Measure the downstream impact of a delivery's data errors so that fixes can be prioritized.

A load quarantines every row that references a row it did not load. One misspelled city therefore cascades to
all customers in its zip, then to their orders, then to those orders' lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillbook.functions.money import sum_units
from tillbook.operators.frames import union_all
from tillbook.plans.ingest.load import judge_delivery
from tillbook.sources.delivery import Delivery

_LOSS_COLUMNS = ("lost_customers", "lost_orders", "lost_lines")


def count_orphans_by_root_cause(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows by root cause: the nearest missing ancestor that is not itself an orphan.

    Counts are aggregated at each level before rolling up to the next, which avoids row-level joins.
    """
    orphans = {
        name: df.where(col("verdict") == "orphan")
        for name, df in validated_tables.items()
    }

    def init_loss_counts(table_name: str, loss_column: str) -> DataFrame:
        return orphans[table_name].withColumns(
            {name: lit(int(name == loss_column)) for name in _LOSS_COLUMNS}
        )

    def sum_losses(dfs: list[DataFrame], key: str, *parent_keys: str) -> DataFrame:
        sums = (sum_units(name).alias(name) for name in _LOSS_COLUMNS)
        return (
            union_all(dfs)
            .groupBy(key)
            .agg(*sums, *(F.max(name).alias(name) for name in parent_keys))
        )

    lines = init_loss_counts("orderline", "lost_lines")
    is_product_missing = col("reason") == "unknown product_id"
    by_product = sum_losses([lines.where(is_product_missing)], "product_id")
    orders = init_loss_counts("orders", "lost_orders")
    customers = init_loss_counts("customer", "lost_customers")
    by_order = sum_losses(
        [orders, lines.where(~is_product_missing)], "order_id", "customer_id"
    )
    by_customer = sum_losses(
        [customers, by_order.dropna(subset="customer_id")], "customer_id", "zip"
    )
    root_causes = {
        "product": by_product,
        "orders": by_order.where(isnull("customer_id")),
        "customer": by_customer.where(isnull("zip")),
        "city": sum_losses([by_customer.dropna(subset="zip")], "zip"),
    }
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).alias("key_value"),
            *_LOSS_COLUMNS
        )
        for name, df in root_causes.items()
    )


def load_fault_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows quarantined because of each missing, invalid or conflicting key in the staged delivery.

    Returns one row per such key that is referenced. A line missing both its product and its order is
    attributed to the product.
    """
    return count_orphans_by_root_cause(
        judge_delivery(Delivery.from_folder(spark, data_dir))
    )
