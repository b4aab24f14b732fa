"""Check primary key and foreign key constraints on typed tables.

A load enforces these constraints, and every job relies on them. Check tables from other sources before use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.functions.columns import any_of
from tillbook.functions.money import sum_units
from tillbook.operators.frames import union_all
from tillbook.schemas import LIVE_TABLES, PARENT_TABLES
from tillbook.sources.tables import Shop


def check_constraints(shop: Shop) -> DataFrame:
    """Return one row per primary or foreign key constraint, with counts of checked and violating rows."""
    tables = {name: shop.read(table) for name, table in LIVE_TABLES.items()}
    row_count, results = col("count"), []

    def add_result(
        counts: DataFrame, table_name: str, rule: str, is_violation: Column
    ) -> None:
        results.append(
            counts.agg(
                lit(table_name).alias("table_name"),
                lit(rule).alias("rule"),
                sum_units(row_count).alias("checked_rows"),
                sum_units(when(is_violation, row_count)).alias("broken_rows"),
            )
        )

    for name, table in LIVE_TABLES.items():
        pk_counts = tables[name].groupBy(*table.key).count()
        add_result(
            pk_counts,
            name,
            "primary key",
            (row_count > 1) | any_of(map(isnull, table.key)),
        )
        for parent in PARENT_TABLES.get(name, ()):
            (foreign_key,) = LIVE_TABLES[parent].key
            parent_keys = (
                tables[parent].select(foreign_key, lit(True).alias("known")).distinct()
            )
            fk_counts = (
                tables[name].dropna(subset=foreign_key).groupBy(foreign_key).count()
            )
            add_result(
                fk_counts.join(parent_keys, foreign_key, "left"),
                name,
                f"refers to {parent}",
                isnull("known"),
            )
    return union_all(results)


def table_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every primary and foreign key of the live tables."""
    return check_constraints(Shop.from_folder(spark, data_dir))
