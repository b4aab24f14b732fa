"""Preview the changes a reload would make before it overwrites the live tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tillbook.functions.columns import is_distinct_from
from tillbook.operators.frames import union_all
from tillbook.plans.ingest.load import judge_delivery
from tillbook.plans.ingest.quarantine import accepted_rows
from tillbook.schemas import LIVE_TABLES, Table
from tillbook.session import run_concurrently
from tillbook.sources.delivery import Delivery
from tillbook.sources.tables import create_warehouse_from_tables
from tillbook.sources.warehouse import Snapshot, Transaction


def get_reload_feed_table(table: Table) -> Table:
    """Return the change feed definition for a live table: `op` plus the `old` and `new` rows, where present."""
    row_type = f"struct<{_get_row_schema(table).toDDL()}>"
    return Table(f"reload_{table.name}", f"op string, old {row_type}, new {row_type}")


def write_reload_feeds(tx: Transaction, delivery: Delivery) -> None:
    """Diff each live table against the delivery's accepted rows and write the result as a change feed."""
    validated_tables = judge_delivery(delivery)

    def write_feed(name: str, table: Table) -> None:
        row = struct(*_get_row_schema(table).names)
        current_rows = tx.read(table).select(*table.key, row.alias("old"))
        incoming_rows = accepted_rows(validated_tables[name]).select(
            *table.key, row.cast(_get_row_schema(table)).alias("new")
        )
        op = (
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update")
        )
        changes = current_rows.join(incoming_rows, list(table.key), "full").where(
            is_distinct_from("old", "new")
        )
        tx.replace(get_reload_feed_table(table), changes.withColumn("op", op))

    run_concurrently(
        tx.spark, (partial(write_feed, *entry) for entry in LIVE_TABLES.items())
    )


def apply_reload_feed(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a live table with its reload feed applied."""
    feed = snapshot.read(get_reload_feed_table(table))
    old_rows = feed.dropna(subset="old").select("old.*")
    unchanged_rows = (
        snapshot.read(table)
        .drop("last_seq")
        .join(old_rows, list(table.key), "left_anti")
    )
    return unchanged_rows.unionByName(feed.dropna(subset="new").select("new.*"))


def build_reload_report(snapshot: Snapshot) -> DataFrame:
    """Return one row per change in the reload feeds, listing the changed columns for updates."""

    def describe_changes(name: str, table: Table) -> DataFrame:
        keys = [
            *(coalesce("old", "new")[key_column] for key_column in table.key),
            lit(None).cast("bigint"),
        ]
        changed_columns = (
            when(is_distinct_from(f"old.{col}", f"new.{col}"), col)
            for col in _get_row_schema(table).names
        )
        return snapshot.read(get_reload_feed_table(table)).select(
            lit(name).alias("table_name"),
            keys[0].alias("row_id"),
            keys[1].alias("line_product_id"),
            "op",
            when(F.col("op") == "update", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )

    return union_all(describe_changes(*entry) for entry in LIVE_TABLES.items())


def _get_row_schema(table: Table) -> StructType:
    return StructType([field for field in table.schema if field.name != "last_seq"])


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that loading the staged delivery would insert, update or delete in the live tables.

    `row_id` is the row's key; order lines also have a `line_product_id`. Rows that the load would
    quarantine are treated as absent from the delivery.
    """
    with create_warehouse_from_tables(spark, data_dir).transaction() as tx:
        write_reload_feeds(tx, Delivery.from_folder(spark, data_dir))
    return build_reload_report(tx)
