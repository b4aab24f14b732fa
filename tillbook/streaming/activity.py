"""Change activity metrics: counts per refresh window and edit sessions per order.

Both use event time from the till, which can lag by days. Each job stores its change history and recomputes
only the windows or orders affected by a batch. Changes with a null timestamp are excluded.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.batches import Batch
from tillbook.operators.frames import union_all
from tillbook.operators.joins import skew_join
from tillbook.schemas import LINE_CHANGES, PRODUCT_UPDATES, Table
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming.runner import Feed, catch_up, follow, replay_feed

REFRESH_INTERVAL = timedelta(minutes=2)
SESSION_GAP = timedelta(minutes=10)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# `window_no` is the number of refresh intervals since the Unix epoch.
WINDOWED_CHANGES = Table(
    "windowed_changes",
    "window_no bigint, feed string, seq bigint, op string, product_id bigint",
    key=("window_no",),
)
REFRESH_WINDOWS = Table(
    "refresh_windows",
    "window_start timestamp_ntz, n_inserts bigint, n_deletes bigint, n_updates bigint, n_products bigint",
    key=("window_start",),
)
ORDER_EDITS = Table(
    "order_edits",
    "seq bigint, ts timestamp_ntz, op string, order_id bigint, product_id bigint",
    key=("order_id",),
)
EDIT_SESSIONS = Table(
    "edit_sessions",
    """order_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_changes bigint, n_deletes bigint,
    n_products bigint""",
    key=("order_id",),
)


def _window_number(length: timedelta) -> Column:
    """Return the index of the tumbling window of the given length that contains `ts`."""
    start = window("ts", f"{int(length.total_seconds())} seconds")["start"]
    return call_function("div", start - expr(_EPOCH), lit(length))


def follow_refresh_windows(
    warehouse: Warehouse, changes: Feed, updates: Feed
) -> DataStreamWriter:
    """Build a stream writer that maintains `refresh_windows`, the change counts for each collection refresh."""
    tables = [WINDOWED_CHANGES, REFRESH_WINDOWS]
    return follow(
        warehouse, "refresh_windows", [changes, updates], count_windows, creates=tables
    )


def count_windows(tx: Transaction, changes: DataFrame, updates: DataFrame) -> None:
    """Recompute counts for the windows a batch affects. Duplicates share a window, so they are counted once."""
    feeds = {"lines": changes, "products": updates}
    events_df = union_all(
        df.withColumn("feed", lit(name)) for name, df in feeds.items()
    )
    merged_df = _merge_with_history(
        tx,
        WINDOWED_CHANGES,
        events_df.withColumn("window_no", _window_number(REFRESH_INTERVAL)),
    )
    counts_df = (
        merged_df.groupBy("window_no")
        .agg(
            count_if(col("op") == "insert").alias("n_inserts"),
            count_if(col("op") == "delete").alias("n_deletes"),
            count_if(col("feed") == "products").alias("n_updates"),
            count_distinct("product_id").alias("n_products"),
        )
        .withColumn(
            "window_start", expr(_EPOCH) + col("window_no") * lit(REFRESH_INTERVAL)
        )
    )
    writes = [
        partial(tx.upsert, REFRESH_WINDOWS, counts_df),
        partial(tx.upsert, WINDOWED_CHANGES, merged_df),
    ]
    run_concurrently(tx.spark, writes)


def follow_edit_sessions(warehouse: Warehouse, changes: Feed) -> DataStreamWriter:
    """Build a stream writer that maintains `edit_sessions`, to detect repeatedly edited and voided orders."""
    return follow(
        warehouse,
        "edit_sessions",
        changes,
        regroup_sessions,
        creates=[ORDER_EDITS, EDIT_SESSIONS],
    )


def regroup_sessions(tx: Transaction, changes: DataFrame) -> None:
    """Recompute all sessions of the orders in a batch, since a late change may merge two sessions."""
    merged_df = _merge_with_history(tx, ORDER_EDITS, changes)
    writes = [
        partial(tx.upsert, EDIT_SESSIONS, edit_sessions(merged_df)),
        partial(tx.upsert, ORDER_EDITS, merged_df),
    ]
    run_concurrently(tx.spark, writes)


def _merge_with_history(
    tx: Transaction, history_table: Table, changes: DataFrame
) -> DataFrame:
    """Union the timestamped changes with the `history_table` rows that share their keys, then deduplicate."""
    timestamped_df = changes.where(isnotnull("ts")).select(*history_table.columns)
    history_df = Batch.of(timestamped_df).find_in(
        tx.read(history_table, near=timestamped_df), history_table.key
    )
    return materialize(timestamped_df.unionByName(history_df).distinct())


def edit_sessions(edits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each order's changes, starting a new session after inactivity longer than `gap`.

    Changes in the same tumbling window of length `gap` always share a session, so they are pre-aggregated by
    window. Only an order's windows need sorting, and their number is bounded by the time range.
    """
    edits = edits.withColumn("stretch", _window_number(gap))
    time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    order_window = Window.partitionBy("order_id").orderBy("stretch")
    sessions_df = (
        edits.groupBy("order_id", "stretch")
        .agg(*time_bounds)
        .withColumn(
            "after_pause", col("first_ts") > lag("last_ts").over(order_window) + gap
        )
        .select(
            "order_id",
            "stretch",
            count_if("after_pause").over(order_window).alias("session"),
        )
    )
    return (
        skew_join(edits, sessions_df, ["order_id", "stretch"])
        .groupBy("order_id", "session")
        .agg(
            *time_bounds,
            count("*").alias("n_changes"),
            count_if(col("op") == "delete").alias("n_deletes"),
            count_distinct("product_id").alias("n_products"),
        )
        .drop("session")
    )


def stream_refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return the change counts per two-minute refresh window."""
    warehouse = Warehouse.temporary(spark)
    feeds = (
        replay_feed(spark, data_dir, feed) for feed in (LINE_CHANGES, PRODUCT_UPDATES)
    )
    catch_up(follow_refresh_windows(warehouse, *feeds))
    return warehouse.read(REFRESH_WINDOWS)


def stream_order_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order line feed and return each order's edit sessions, split on inactivity gaps."""
    warehouse = Warehouse.temporary(spark)
    catch_up(
        follow_edit_sessions(warehouse, replay_feed(spark, data_dir, LINE_CHANGES))
    )
    return warehouse.read(EDIT_SESSIONS)
