"""Incrementally maintain line counts, units and revenue per order month and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillbook.functions.money import line_total, coalesce_zero, sum_units
from tillbook.functions.months import month_label, month_of
from tillbook.operators.batches import Batch
from tillbook.operators.frames import limit_task_size, union_all
from tillbook.plans.facts import aggregate_monthly_units, with_revenue
from tillbook.schemas import Table
from tillbook.sources.tables import Shop
from tillbook.sources.warehouse import Transaction

MONTHLY_DEMAND = Table(
    "monthly_demand",
    "month string, product_id bigint, n_lines bigint, units bigint, revenue decimal(18,2)",
    key=("month", "product_id"),
    bucket_by=("product_id",),
)


def store_monthly_demand(tx: Transaction) -> None:
    """Build the monthly demand table at current prices. Later line changes update it incrementally."""
    shop = Shop.from_snapshot(tx)
    with limit_task_size(shop.orderline):
        tx.replace(
            MONTHLY_DEMAND,
            with_revenue(aggregate_monthly_units(shop), shop).withColumn(
                "month", month_label()
            ),
        )


def update_monthly_demand(tx: Transaction, line_deltas: Batch) -> None:
    """Apply order line deltas to the affected demand rows, deleting rows whose line count drops to zero."""
    deltas = line_deltas.rows.where(isnotnull("date_placed")).select(
        month_of(),
        "product_id",
        "current_price",
        col("lines_gained").alias("n_lines"),
        col("units_gained").alias("units"),
    )
    existing = line_deltas.derive(deltas).find_in(
        tx.read(MONTHLY_DEMAND, near=deltas), MONTHLY_DEMAND.key
    )
    sums = (sum_units(name).alias(name) for name in ("n_lines", "units"))
    updated = (
        union_all([existing, deltas])
        .groupBy(*MONTHLY_DEMAND.key)
        .agg(*sums, F.max("current_price").alias("current_price"))
    )
    tx.upsert(
        MONTHLY_DEMAND,
        _with_revenue(updated),
        remove=col("n_lines") == 0,
        size=line_deltas.size,
    )


def reprice_monthly_demand(tx: Transaction, price_changes: Batch) -> None:
    """Recalculate revenue for the products in `price_changes` at their new `current_price`."""
    existing = tx.read(MONTHLY_DEMAND, near=price_changes.rows)
    tx.upsert(
        MONTHLY_DEMAND, _with_revenue(price_changes.join_to(existing, ["product_id"]))
    )


def _with_revenue(demand: DataFrame) -> DataFrame:
    return demand.withColumn("revenue", coalesce_zero(line_total(quantity="units")))
