"""Maintain a fraud watch list of edited orders whose current total exceeds a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook import defaults
from tillbook.functions.money import line_total, sum_money
from tillbook.operators.batches import Batch
from tillbook.operators.frames import union_all
from tillbook.operators.joins import semi_join
from tillbook.plans.facts import get_priced_lines
from tillbook.schemas import ORDERLINE, PRODUCT, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop
from tillbook.sources.warehouse import Snapshot, Transaction

# Orders no longer above the threshold are kept unlisted, preserving their original total in case of relisting.
EDITED_ORDERS = Table(
    "edited_orders",
    """order_id bigint, customer_id bigint, total_before decimal(18,2), total_after decimal(18,2),
    last_seq bigint, listed boolean""",
    key=("order_id",),
)


def start_watch_list(
    tx: Transaction, threshold: Decimal = defaults.FRAUD_THRESHOLD
) -> None:
    """Initialize an empty watch list. Later line changes update it incrementally."""
    tx.define(EDITED_ORDERS)
    tx.notes[EDITED_ORDERS.name] = {"threshold": str(threshold)}


def read_watch_list(snapshot: Snapshot) -> DataFrame:
    """Return listed orders with their original total and the sequence number of their last applied change."""
    return snapshot.read(EDITED_ORDERS).where("listed").drop("listed")


def update_watch_list(tx: Transaction, line_deltas: Batch) -> None:
    """Recalculate totals for orders affected by line changes and update their watch list status."""
    amount_delta = line_total(quantity="units_gained").alias("gain")
    edits = line_deltas.rows.select(
        "order_id", "customer_id", col("seq").alias("last_seq"), amount_delta
    )
    _evaluate_edited_orders(tx, line_deltas.derive(edits))


def reprice_watch_list(tx: Transaction, price_changes: Batch) -> None:
    """Re-evaluate the edited orders that contain a product in `price_changes`."""
    lines = price_changes.find_in(tx.read(ORDERLINE), ["product_id"])
    affected = semi_join(tx.read(EDITED_ORDERS), lines, ["order_id"])
    _evaluate_edited_orders(
        tx, Batch.of(materialize(affected.select("order_id", lit(0).alias("gain"))))
    )


def _evaluate_edited_orders(tx: Transaction, edits: Batch) -> None:
    """Upsert edited orders' totals and status, combining lines, edits and existing rows in one aggregation."""
    lines, existing = (
        edits.find_in(tx.read(table, near=edits.rows), ["order_id"])
        for table in (ORDERLINE, EDITED_ORDERS)
    )
    # Pricing reads the lines up to three times: for bucket pruning, hot key detection and the join.
    lines = materialize(lines)
    lines = get_priced_lines(
        Shop.from_snapshot(tx).with_tables(
            orderline=lines, product=tx.read(PRODUCT, lines)
        )
    )
    total = sum_money("line_total")
    threshold = Decimal(tx.notes[EDITED_ORDERS.name]["threshold"])
    evaluated_orders = (
        union_all([lines.select("order_id", "line_total"), edits.rows, existing])
        .groupBy("order_id")
        .agg(
            *(F.max(name).alias(name) for name in ("customer_id", "last_seq")),
            coalesce(F.max("total_before"), total - sum_money("gain")).alias(
                "total_before"
            ),
            total.alias("total_after"),
            (total > threshold).alias("listed"),
        )
    )
    tx.upsert(EDITED_ORDERS, evaluated_orders)
