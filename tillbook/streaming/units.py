"""Streaming ingestion of raw point-of-sale files, which contain one row per unit sold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.money import sum_units
from tillbook.functions.parsing import is_blank, parse_id
from tillbook.operators.batches import Batch
from tillbook.plans.ingest.cleanse import roll_up_units
from tillbook.schemas import RAW_ORDERLINES, Table
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse
from tillbook.streaming.runner import Feed, catch_up, follow, replay_feed

UNIT_COUNTS = Table(
    "unit_counts",
    "order_id bigint, product_id bigint, quantity int",
    key=("order_id", "product_id"),
    bucket_by=("order_id",),
)
REJECTED_UNITS = Table("rejected_units", f"{RAW_ORDERLINES.ddl}, reason string")
BEST_SELLER_COUNTERS = Table("best_seller_counters", "product_id bigint, units bigint")

# With this many counters, estimates never overcount, and undercount by less than 1/2000 of total units.
MAX_COUNTERS = 2000


def _has_valid_ids() -> Column:
    return parse_id("order_id").isNotNull() & parse_id("product_id").isNotNull()


def follow_unit_rows(warehouse: Warehouse, rows: Feed) -> DataStreamWriter:
    """Build a stream writer that updates order line quantities in `unit_counts`.

    Rows with a missing or invalid order or product ID go to `rejected_units`.
    """
    return follow(
        warehouse,
        "unit_rows",
        rows,
        add_unit_rows,
        creates=[UNIT_COUNTS, REJECTED_UNITS],
    )


def add_unit_rows(tx: Transaction, batch: DataFrame) -> None:
    """Add a micro-batch's units to the order line quantities and quarantine invalid rows."""

    def upsert_counts() -> None:
        incoming = Batch.of(materialize(roll_up_units(batch)))
        lines = incoming.rows.unionByName(
            incoming.find_in(tx.read(UNIT_COUNTS, near=incoming.rows), UNIT_COUNTS.key)
        )
        tx.upsert(
            UNIT_COUNTS,
            lines.groupBy(*UNIT_COUNTS.key).agg(F.sum("quantity").alias("quantity")),
        )

    def append_rejected_rows() -> None:
        reason = when(
            is_blank("order_id") | is_blank("product_id"), "blank_id"
        ).otherwise("bad_id")
        tx.append(
            REJECTED_UNITS, batch.where(~_has_valid_ids()).withColumn("reason", reason)
        )

    run_concurrently(tx.spark, [upsert_counts, append_rejected_rows])


def build_best_sellers_writer(warehouse: Warehouse, rows: Feed) -> DataStreamWriter:
    """Build a stream writer that maintains a best-seller sketch, bounded regardless of catalogue size."""
    return follow(
        warehouse,
        "best_sellers",
        rows,
        count_best_sellers,
        creates=[BEST_SELLER_COUNTERS],
    )


def count_best_sellers(
    tx: Transaction, batch: DataFrame, counters: int = MAX_COUNTERS
) -> None:
    """Merge a micro-batch's product counts into the Misra-Gries sketch.

    If the result exceeds `counters` entries, subtract the (`counters` + 1)-th largest count
    from every entry and keep only the positive counts.
    """
    by_product = batch.where(_has_valid_ids()).groupBy(
        parse_id("product_id").alias("product_id")
    )
    batch_counts = materialize(by_product.agg(count("*").alias("units")))
    merged_counts = (
        batch_counts.unionByName(tx.read(BEST_SELLER_COUNTERS))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
    )
    top_counts = merged_counts.orderBy(desc("units"), "product_id").limit(counters + 1)
    decrement = top_counts.agg(
        when(count("*") > counters, F.min("units")).otherwise(0)
    ).scalar()
    tx.replace(
        BEST_SELLER_COUNTERS,
        top_counts.withColumn("units", col("units") - decrement).where(
            col("units") > 0
        ),
    )
    tx.notes[BEST_SELLER_COUNTERS.name] = (
        _get_total_units(tx) + batch_counts.agg(sum_units("units")).first()[0]
    )


def read_best_sellers(snapshot: Snapshot, min_share: float = 0.005) -> DataFrame:
    """Return all products with at least `min_share` of total units.

    May include products that fall below the threshold by at most the sketch's error bound.
    """
    total_units = _get_total_units(snapshot)
    best_sellers = snapshot.read(BEST_SELLER_COUNTERS).where(
        col("units") >= (min_share - 1 / MAX_COUNTERS) * total_units
    )
    return best_sellers.withColumn("total_units", lit(total_units).cast("bigint"))


def _get_total_units(snapshot: Snapshot) -> int:
    return snapshot.notes.get(BEST_SELLER_COUNTERS.name, 0)


def stream_orderline_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged unit rows and return the resulting order line quantities."""
    warehouse = Warehouse.temporary(spark)
    catch_up(follow_unit_rows(warehouse, replay_feed(spark, data_dir, RAW_ORDERLINES)))
    return warehouse.read(UNIT_COUNTS)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged unit rows and return products with roughly 0.5% or more of total units."""
    warehouse = Warehouse.temporary(spark)
    catch_up(
        build_best_sellers_writer(
            warehouse, replay_feed(spark, data_dir, RAW_ORDERLINES)
        )
    )
    return read_best_sellers(warehouse.snapshot())
