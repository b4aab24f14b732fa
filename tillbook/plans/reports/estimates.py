"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tillbook.functions.money import from_cents, coalesce_zero, to_cents
from tillbook.functions.months import month_label, month_number, month_of
from tillbook.plans.facts import get_customer_orders, get_order_totals, with_destination
from tillbook.schemas import Table
from tillbook.sources.tables import Shop, create_warehouse_from_tables
from tillbook.sources.warehouse import Snapshot, Transaction

REACH_SKETCHES = Table(
    "customer_reach_sketches",
    "state string, month_number int, n_orders bigint, customers binary",
)

PERCENTILES = (50, 90, 95, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# 2^13 registers take about 4 KB and give a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)


def store_reach_sketches(tx: Transaction) -> None:
    """Store one HyperLogLog sketch of active customers per state and month."""
    shop = Shop.from_snapshot(tx)
    orders = with_destination(get_customer_orders(shop), shop).where(isnotnull("state"))
    by_state_month = orders.groupBy("state", month_number())
    tx.replace(
        REACH_SKETCHES,
        by_state_month.agg(
            count("*").alias("n_orders"), _customer_sketch().alias("customers")
        ),
    )


def estimate_customer_reach(snapshot: Snapshot) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per state, using only the stored sketches."""
    trailing_year = (
        Window.partitionBy("state").orderBy("month_number").rangeBetween(-11, 0)
    )
    return snapshot.read(REACH_SKETCHES).select(
        "state",
        month_label(),
        "n_orders",
        hll_sketch_estimate("customers").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("customers").over(trailing_year)).alias(
            "year_customers"
        ),
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly sketches and estimate each state's monthly and yearly customers from them."""
    with create_warehouse_from_tables(spark, data_dir).transaction() as tx:
        store_reach_sketches(tx)
    return estimate_customer_reach(tx)


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, to size a recall without building buyer lists."""
    shop = Shop.from_folder(spark, data_dir)
    product_sales = (
        shop.orderline.join(shop.orders, "order_id", "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_estimate(_customer_sketch()).alias("buyers"),
        )
    )
    products = shop.product.join(product_sales, "product_id", "left")
    return products.select(
        "product_id",
        *(coalesce_zero(name).alias(name) for name in ("n_lines", "buyers")),
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total percentiles per month and overall (`all`), to calibrate the fraud threshold."""
    periods = explode(array_compact(array(month_of(), lit("all")))).alias("period")
    totals = get_order_totals(Shop.from_folder(spark, data_dir)).select(
        periods, to_cents("order_total").alias("cents")
    )
    estimates = percentile_approx(
        "cents", [percentile / 100 for percentile in PERCENTILES], _PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), estimates)
    return (
        totals.groupBy("period")
        .agg(count("*").alias("n_orders"), percentile_map.alias("estimates"))
        .select("period", "n_orders", explode("estimates").alias("percentile", "cents"))
        .select(
            "period", "percentile", "n_orders", from_cents("cents").alias("order_total")
        )
    )
