"""Customer reports: activity, contact lists, bulk purchase flags, RFM scores and cohort retention."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tillbook import defaults
from tillbook.functions.columns import all_of
from tillbook.functions.labels import customer_name
from tillbook.functions.money import sum_money, coalesce_zero, to_cents, sum_units
from tillbook.functions.months import month_label, month_number
from tillbook.operators.batches import Batch
from tillbook.operators.ordered import Ordered
from tillbook.operators.ranking import top_k
from tillbook.plans.facts import (
    get_customer_orders,
    get_priced_lines,
    get_order_totals,
    with_address,
    join_customers,
)
from tillbook.schemas import Table
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop, create_warehouse_from_tables
from tillbook.sources.warehouse import Transaction

MAILING_LABELS = Table(
    "mailing_labels",
    """customer_id bigint, state string, customer_name string, printed_address_1 string,
    printed_address_2 string""",
    partition_by=("state",),
)


def aggregate_customer_activity(shop: Shop) -> DataFrame:
    """Aggregate each customer's dated orders into `last_order`, `n_orders` and `total_spent`."""
    return (
        get_order_totals(shop)
        .dropna(subset=["customer_id", "date_placed"])
        .groupBy("customer_id")
        .agg(
            F.max("date_placed").alias("last_order"),
            count("*").alias("n_orders"),
            sum_money("order_total").alias("total_spent"),
        )
    )


def store_mailing_labels(tx: Transaction) -> DataFrame:
    """Write complete labels partitioned by state, and return all customers with a state, mailable or not."""
    shop = Shop.from_snapshot(tx)
    labels = (
        with_address(shop.customer, shop)
        .where(isnotnull("state"))
        .select(*MAILING_LABELS.columns)
    )
    flagged_labels = labels.withColumn(
        "mailable", all_of(map(isnotnull, labels.columns))
    )
    tx.replace(MAILING_LABELS, flagged_labels.where("mailable"))
    return flagged_labels


def state_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store mailing labels, partitioned by each customer's actual state of residence."""
    with create_warehouse_from_tables(spark, data_dir).transaction() as tx:
        return store_mailing_labels(tx)


def top_customer_by_orders(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` customers by order count, breaking ties by lowest customer ID."""
    shop = Shop.from_folder(spark, data_dir)
    order_counts = shop.customer.join(
        shop.orders.groupBy("customer_id").count(), "customer_id", "left"
    )
    customers = order_counts.select(
        "customer_id", customer_name(), coalesce_zero("count").alias("n_orders")
    )
    return top_k(customers, [desc("n_orders"), "customer_id"], k)


def recall_contact_list(
    spark: SparkSession, data_dir: str, product_name: str = defaults.RECALLED_PRODUCT
) -> DataFrame:
    """Return the buyers of each recalled product, with contact details and shipped and unshipped units."""
    shop = Shop.from_folder(spark, data_dir)
    is_shipped = isnotnull("date_shipped")
    recalled_products = Batch.of(
        shop.product.where(col("product_name") == product_name)
    )
    purchases = (
        recalled_products.find_in(shop.orderline, ["product_id"])
        .join(shop.orders, "order_id")
        .groupBy("product_id", "customer_id")
        .agg(
            count("*").alias("n_orders"),
            sum_units(when(is_shipped, col("quantity"))).alias("shipped_units"),
            sum_units(when(~is_shipped, col("quantity"))).alias("unshipped_units"),
            F.max("date_shipped").alias("last_shipped"),
        )
    )
    return purchases.join(shop.customer, "customer_id").select(
        "product_id", "customer_id", customer_name(), "email", *purchases.columns[2:]
    )


def bulk_purchase_flags(
    spark: SparkSession,
    data_dir: str,
    min_quantity: int = 50,
    min_price: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Return customer order lines with at least `min_quantity` units of a product priced `min_price` or more."""
    shop = Shop.from_folder(spark, data_dir)
    is_bulk = (col("quantity") >= min_quantity) & (col("current_price") >= min_price)
    flagged_lines = join_customers(
        get_priced_lines(shop).where(is_bulk).join(shop.orders, "order_id"), shop
    )
    detail_cols = "date_placed", "product_name", "quantity", "line_total"
    return flagged_lines.select(
        "order_id", "product_id", "customer_id", customer_name(), *detail_cols
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the fraction of customers with a lower value.

    Exact quintiles are computed from distinct value counts, so scoring compares against at most 15 boundaries.
    """
    activity = materialize(
        aggregate_customer_activity(Shop.from_folder(spark, data_dir))
    )
    measures = {
        "recency_score": unix_date("last_order"),
        "frequency_score": col("n_orders"),
        "spend_score": to_cents("total_spent"),
    }
    values = activity.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    counts = Ordered.of(
        values.groupBy("measure", "value").count(), ["value"], within=["measure"]
    )
    quintile = expr(f"5 * below DIV {activity.count()}").alias("fifth")
    bounds = (
        counts.sum_before("below", "count")
        .rows.groupBy("measure", quintile)
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for measure, quintile_index, lower_bound in sorted(bounds):
        scores[measure] = when(
            measures[measure] >= lower_bound, quintile_index + 1
        ).otherwise(scores[measure])
    return activity.withColumns(scores)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    orders = get_customer_orders(Shop.from_folder(spark, data_dir))
    monthly_orders = orders.groupBy("customer_id", month_number()).count()
    # Partitions of both windows stay small, with one row per month.
    cohort = F.min("month_number").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_orders.withColumn("cohort", cohort)
        .groupBy(
            month_label("cohort").alias("cohort_month"),
            (col("month_number") - col("cohort")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("count").alias("n_orders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
