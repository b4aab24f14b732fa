"""Find buyer summary rows that incremental line updates leave stale when the catalog also changes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.upkeep.buyers import adopt_with_buyer_summary, repair_buyer_summary
from tillbook.plans.upkeep.catalog import apply_product_updates
from tillbook.plans.upkeep.lines import apply_line_changes
from tillbook.schemas import LINE_CHANGES, PRODUCT_UPDATES
from tillbook.sources.tables import read_table


def buyers_staleness_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change feeds, repair the buyer summary, and return products whose row was missing or stale."""
    warehouse = adopt_with_buyer_summary(spark, data_dir)
    with warehouse.transaction() as tx:
        apply_product_updates(tx, read_table(spark, data_dir, PRODUCT_UPDATES))
        apply_line_changes(tx, read_table(spark, data_dir, LINE_CHANGES))
    with warehouse.transaction() as tx:
        return repair_buyer_summary(tx)
