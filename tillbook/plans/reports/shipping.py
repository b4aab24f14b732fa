"""Shipping reports: pick lists, stock shortfalls, days of cover and lead times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_diff,
    date_sub,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook import defaults
from tillbook.functions.money import coalesce_zero, sum_units
from tillbook.functions.months import month_of
from tillbook.operators.ordered import Ordered
from tillbook.plans.facts import get_dated_orders, with_destination, join_products
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop


def state_day_pick_list(
    spark: SparkSession,
    data_dir: str,
    state: str = defaults.STATE,
    day: date | None = None,
) -> DataFrame:
    """Return the units shipped to `state` per ship date and product, optionally filtered to `day`."""
    shop = Shop.from_folder(spark, data_dir)
    shipped = shop.orders.where(
        col("date_shipped") == day if day else isnotnull("date_shipped")
    )
    orders = with_destination(shipped, shop).where(col("state") == state)
    picks = (
        shop.orderline.join(orders, "order_id")
        .groupBy(col("date_shipped").alias("shipping_date"), "product_id")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("zip").alias("n_zips"),
            sum_units().alias("units"),
        )
    )
    pick_list = picks.join(shop.product, "product_id")
    return pick_list.select(
        "shipping_date", "product_id", "product_name", "n_orders", "n_zips", "units"
    )


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to unshipped orders (oldest first, undated last) and return lines with a shortfall."""
    shop = Shop.from_folder(spark, data_dir)
    unshipped = shop.orders.where(isnull("date_shipped"))
    open_lines = (
        join_products(shop.orderline.join(unshipped, "order_id"), shop)
        .where((col("quantity") > 0) & isnotnull("available_quantity"))
        .select(
            "order_id", "product_id", "date_placed", "quantity", "available_quantity"
        )
    )
    sorted_lines = Ordered.of(
        open_lines, [asc_nulls_last("date_placed"), "order_id"], within=["product_id"]
    )
    remaining_stock = greatest(col("available_quantity") - col("claimed"), lit(0))
    return (
        sorted_lines.sum_before("claimed", "quantity")
        .rows.where(remaining_stock < col("quantity"))
        .select(
            "order_id",
            "product_id",
            "date_placed",
            "quantity",
            remaining_stock.alias("allotted"),
            (col("quantity") - remaining_stock).alias("short_units"),
        )
    )


def stock_cover(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Return each product's days of cover, based on the sales rate over the last `days` days of sales.

    Stock allocated to unshipped orders is excluded. Days of cover is null for products without recent sales.
    """
    shop = Shop.from_folder(spark, data_dir)
    daily_sales = materialize(
        shop.orderline.where(col("quantity") > 0)
        .join(shop.orders, "order_id")
        .groupBy("product_id", "date_placed", isnull("date_shipped").alias("is_open"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    is_recent = (
        col("date_placed")
        > daily_sales.agg(date_sub(F.max("date_placed"), days)).scalar()
    )
    conditions = {"open_units": col("is_open"), "recent_units": is_recent}
    units = daily_sales.withColumns(
        {name: when(cond, col("quantity")) for name, cond in conditions.items()}
    )
    demand = units.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    inventory = shop.product.where(isnotnull("available_quantity")).join(
        demand, "product_id", "left"
    )
    unallocated_stock = greatest(
        col("available_quantity") - coalesce_zero("open_units"), lit(0)
    )
    return inventory.select(
        "product_id",
        "product_name",
        "available_quantity",
        *(coalesce_zero(name).alias(name) for name in conditions),
        floor(unallocated_stock * days / col("recent_units")).alias("days_of_cover"),
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-shipment lead time statistics, in days, per state and order month.

    Orders with a null or negative lead time are counted separately. The median and the 90th percentile are
    exact. They are computed from a histogram of lead times, which avoids sorting individual orders.
    """
    shop = Shop.from_folder(spark, data_dir)
    lead_time = date_diff("date_shipped", "date_placed").alias("days")
    histogram = (
        with_destination(get_dated_orders(shop), shop)
        .groupBy("state", month_of(), lead_time)
        .count()
    )

    days, order_count = col("days"), col("count")
    valid_count = when(days >= 0, order_count)
    window = Window.partitionBy("state", "month")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum(valid_count).over(window.orderBy("days")),
            "n": F.sum(valid_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("n") * percent, days))

    return cumulative_counts.groupBy("state", "month").agg(
        sum_units(order_count).alias("n_orders"),
        sum_units(when(days.isNull(), order_count)).alias("unshipped"),
        sum_units(when(days < 0, order_count)).alias("shipped_early"),
        (F.sum(valid_count * days) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
