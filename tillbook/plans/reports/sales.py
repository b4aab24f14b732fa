"""Sales and revenue reports, calculated at current prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    when,
)

from tillbook.functions.money import MONEY, from_cents, sum_money, to_cents, sum_units
from tillbook.functions.months import month_label, month_of
from tillbook.operators.frames import limit_task_size, repartition_by_key, union_all
from tillbook.operators.ordered import Ordered
from tillbook.operators.ranking import top_k
from tillbook.plans.facts import (
    get_dated_orders,
    aggregate_monthly_units,
    get_order_totals,
    with_address,
    with_destination,
    with_revenue,
)
from tillbook.schemas import Table
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop, create_warehouse_from_tables
from tillbook.sources.warehouse import Transaction

MONTHLY_SALES = Table(
    "monthly_product_sales",
    """month string, product_id bigint, units bigint, revenue decimal(18,2), n_orders bigint, n_buyers bigint,
    revenue_rank bigint""",
    partition_by=("month",),
)


def fill_missing_months(
    monthly_units: DataFrame, until: int | None = None
) -> DataFrame:
    """Zero-fill each product's series from its first month to `until` (default: the latest month overall)."""
    end_month = (
        monthly_units.agg(F.max("month_number")).scalar()
        if until is None
        else lit(until)
    )
    first_months = monthly_units.groupBy("product_id").agg(
        F.min("month_number").alias("first")
    )
    months = first_months.select(
        "product_id", sequence("first", end_month).alias("months")
    )
    calendar = months.select("product_id", explode("months").alias("month_number"))
    series = repartition_by_key(
        union_all([calendar, monthly_units]), "product_id"
    ).groupBy("product_id", "month_number")
    return series.agg(*(sum_units(name).alias(name) for name in ("units", "n_lines")))


def store_monthly_sales(tx: Transaction) -> None:
    """Overwrite the monthly product sales table, partitioned by month to allow partition pruning.

    Products with equal revenue share a rank, so only the distinct revenues of a month need sorting.
    """
    shop = Shop.from_snapshot(tx)
    dated_lines = shop.orderline.join(
        get_dated_orders(shop).select("order_id", "customer_id", month_of()), "order_id"
    )
    monthly_totals = dated_lines.groupBy("month", "product_id").agg(
        sum_units().alias("units"),
        count("*").alias("n_orders"),
        count_distinct("customer_id").alias("n_buyers"),
    )
    with limit_task_size(shop.orderline):
        sales = materialize(
            with_revenue(monthly_totals, shop).select(
                *monthly_totals.columns, "revenue"
            )
        )
        tie_counts = Ordered.of(
            sales.groupBy("month", "revenue").count(),
            [desc("revenue")],
            within=["month"],
        )
        ranks = tie_counts.sum_before("ahead", "count").rows.withColumn(
            "revenue_rank", col("ahead") + 1
        )
        tx.replace(MONTHLY_SALES, sales.join(ranks, ["month", "revenue"]))


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return units, revenue, orders, buyers and revenue rank per order month and product."""
    with create_warehouse_from_tables(spark, data_dir).transaction() as tx:
        store_monthly_sales(tx)
    return tx.read(MONTHLY_SALES)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its total and the number of lines missing a price or quantity."""
    orders = get_order_totals(Shop.from_folder(spark, data_dir))
    return orders.select(
        "order_id", "customer_id", "n_lines", "units", "unpriced_lines", "order_total"
    )


def top_products_overall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` products by revenue over all dated orders, breaking ties by lowest product ID."""
    shop = Shop.from_folder(spark, data_dir)
    product_units = (
        aggregate_monthly_units(shop)
        .groupBy("product_id")
        .agg(sum_units("units").alias("units"), count("*").alias("n_months"))
    )
    totals = with_revenue(product_units, shop).select(
        "product_id",
        "product_name",
        col("revenue").alias("total_revenue"),
        col("units").alias("total_units"),
        "n_months",
    )
    return top_k(totals, [desc("total_revenue"), "product_id"], k)


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly units per product, with 1- and 12-month lags and a rolling 3-month sum."""
    series = fill_missing_months(
        materialize(aggregate_monthly_units(Shop.from_folder(spark, data_dir)))
    )
    # Each product has one row per month, so the number of months bounds the window partition size.
    product_window = Window.partitionBy("product_id").orderBy("month_number")
    return series.select(
        "product_id",
        month_label(),
        "units",
        lag("units", 1).over(product_window).alias("previous_units"),
        lag("units", 12).over(product_window).alias("year_ago_units"),
        F.sum("units").over(product_window.rowsBetween(-2, 0)).alias("units_3_months"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by descending revenue: A until 80% of the total is reached, B until 95%, then C."""
    shop = Shop.from_folder(spark, data_dir)
    sales = with_revenue(
        shop.orderline.groupBy("product_id").agg(sum_units().alias("units")), shop
    )
    sorted_sales = Ordered.of(
        sales.where(col("revenue") > 0).select("product_id", "revenue"),
        [desc("revenue"), "product_id"],
    )
    total = sorted_sales.rows.agg(sum_money("revenue")).scalar()
    ranked = (
        sorted_sales.number("place").sum_before("cents_ahead", to_cents("revenue")).rows
    )
    prior_total = from_cents("cents_ahead")
    abc_class = (
        when(prior_total * 100 < total * 80, "A")
        .when(prior_total * 100 < total * 95, "B")
        .otherwise("C")
    )
    cumulative = (prior_total + col("revenue")).cast(MONEY)
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        cumulative.alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def state_month_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by state and month, with subtotals.

    `level` distinguishes subtotal rows from rows with a null grouping key.
    """
    shop = Shop.from_folder(spark, data_dir)
    customer_totals = (
        get_order_totals(shop)
        .where(isnotnull("date_placed"))
        .groupBy("customer_id", month_of())
        .agg(count("*").alias("n_orders"), sum_money("order_total").alias("revenue"))
    )
    levels = array(*map(lit, ("state_month", "state", "month", "all")))
    return (
        with_address(customer_totals.join(shop.customer, "customer_id", "left"), shop)
        .cube("state", "month")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("n_orders").alias("n_orders"),
            count_distinct("customer_id").alias("n_buyers"),
            sum_money("revenue").alias("revenue"),
        )
        .select("level", "state", "month", "n_orders", "n_buyers", "revenue")
    )


def collections_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each collection's revenue per order month, breaking down excluded revenue by reason.

    Each order falls in the first matching category: `no_customer`, `unshipped`, `no_state` or `in_manifests`.
    Undated orders are grouped under a null month.
    """
    shop = Shop.from_folder(spark, data_dir)
    category = (
        when(isnull("has_customer"), "no_customer")
        .when(isnull("date_shipped"), "unshipped")
        .when(isnull("state"), "no_state")
        .otherwise("in_manifests")
    )
    conditions = {
        "all_orders": lit(True),
        **{
            name: category == name
            for name in ("no_customer", "unshipped", "no_state", "in_manifests")
        },
        "in_customers": col("has_customer"),
        "in_demand": isnotnull("date_placed"),
    }
    sums = (
        sum_money(when(cond, col("order_total"))).alias(name)
        for name, cond in conditions.items()
    )
    return with_destination(get_order_totals(shop), shop).groupBy(month_of()).agg(*sums)
