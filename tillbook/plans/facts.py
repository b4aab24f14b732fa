"""Joins and aggregations shared across jobs. Order lines store no price, so all amounts use current prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull, lit

from tillbook.functions.labels import city_line, customer_name, street_line
from tillbook.functions.money import (
    MONEY,
    line_total,
    sum_money,
    coalesce_zero,
    sum_units,
)
from tillbook.functions.months import month_number
from tillbook.operators.joins import salted_join
from tillbook.sources.tables import Shop


def join_products(lines: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Join order lines to their products."""
    return salted_join(
        lines,
        shop.product,
        ["product_id"],
        how,
        salt=["order_id"],
        source=shop.orderline,
    )


def get_priced_lines(shop: Shop) -> DataFrame:
    """Return order lines with their product columns and `line_total`."""
    return join_products(shop.orderline, shop).withColumn("line_total", line_total())


def get_order_totals(shop: Shop) -> DataFrame:
    """Return every order with `n_lines`, `units`, `unpriced_lines` and `order_total`, all 0 for empty orders."""
    totals = (
        join_products(shop.orderline, shop, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            sum_units().alias("units"),
            count_if(line_total().isNull()).alias("unpriced_lines"),
            sum_money(line_total()).alias("order_total"),
        )
    )
    zero_filled_columns = {name: coalesce_zero(name) for name in totals.columns[1:]}
    return shop.orders.join(totals, "order_id", "left").withColumns(zero_filled_columns)


def get_dated_orders(shop: Shop) -> DataFrame:
    return shop.orders.where(col("date_placed").isNotNull())


def get_customer_orders(shop: Shop) -> DataFrame:
    """Return dated orders that have a customer, which excludes walk-in orders."""
    return get_dated_orders(shop).where(col("customer_id").isNotNull())


def join_lines_to_orders(shop: Shop) -> DataFrame:
    """Join order lines to their orders."""
    return shop.orderline.join(shop.orders, "order_id")


def get_distinct_purchases(shop: Shop, sales: DataFrame | None = None) -> DataFrame:
    """Return the distinct (product_id, customer_id) pairs with at least one order line."""
    customer_lines = (sales or join_lines_to_orders(shop)).where(
        isnotnull("customer_id")
    )
    return customer_lines.select("product_id", "customer_id").distinct()


def aggregate_monthly_units(shop: Shop, sales: DataFrame | None = None) -> DataFrame:
    """Aggregate `units` and `n_lines` for each product and `month_number` with at least one order line."""
    dated_lines = (sales or join_lines_to_orders(shop)).where(isnotnull("date_placed"))
    return dated_lines.groupBy("product_id", month_number()).agg(
        sum_units().alias("units"), count("*").alias("n_lines")
    )


def with_revenue(sales: DataFrame, shop: Shop) -> DataFrame:
    """Add product columns and `revenue` to `units` that are already aggregated per product.

    Pricing after aggregation avoids skew: a best seller enters the join as a few rows, not as all its lines.
    """
    revenue = coalesce_zero(line_total(quantity="units")).cast(MONEY)
    return sales.join(shop.product, "product_id").withColumn("revenue", revenue)


def join_customers(orders: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Join orders to their customers and add `has_customer`. Walk-in orders are kept only in a left join."""
    customers = shop.customer.withColumn("has_customer", lit(True))
    return salted_join(
        orders, customers, ["customer_id"], how, salt=["order_id"], source=shop.orders
    )


def with_address(customers: DataFrame, shop: Shop) -> DataFrame:
    """Add the formatted name and address, `state`, and a `has_city` flag for zips that match a city."""
    # Safe to broadcast: zips are unique and have five digits, so the city table never exceeds 100,000 rows.
    cities = broadcast(shop.city.withColumn("has_city", lit(True)))
    return customers.join(cities, "zip", "left").select(
        "*", customer_name(), street_line(), city_line()
    )


def with_destination(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add the `zip` and `state` of each order's customer, null where they are unknown."""
    orders_with_address = with_address(join_customers(orders, shop, "left"), shop)
    return orders_with_address.select(*orders.columns, "has_customer", "zip", "state")
