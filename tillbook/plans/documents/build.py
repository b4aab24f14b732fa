"""Build the four document collections bottom-up from the live tables.

Builders return pages (see `Collection`). A single order, with at most one item per product, is the largest unit
that is never split. Arrays are sorted by id within a page, so the output is deterministic.

`only` is a projection, as in a document store: entries of the top-level array keep only the listed fields.
Spark then prunes the joins and aggregations that only the other fields need.

When given a materialized `itemized_orders` result, builders do not rescan the orders or order lines.
"""

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.labels import customer_name
from tillbook.functions.money import line_total, sum_money, coalesce_zero
from tillbook.functions.months import month_label, month_number
from tillbook.operators.batches import Batch, size_aware_join
from tillbook.operators.frames import estimate_partitions, repartition_by_key, union_all
from tillbook.operators.joins import has_small_input, salted_join
from tillbook.operators.nesting import Paginator, collect_sorted_list, with_child_arrays
from tillbook.plans import facts
from tillbook.schemas import (
    CUSTOMER_DOCUMENTS,
    DEMAND_DOCUMENTS,
    MANIFEST_DOCUMENTS,
    PAGED_COLUMN,
    PRODUCT_DOCUMENTS,
    Collection,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

Projection = Container[str] | None

_LABEL_COLUMNS = ("customer_name", "printed_address_1", "printed_address_2")
# Page sizes assume typical orders. A large order counts as one order per this many items, rounded up.
_ITEMS_PER_ORDER = 16


def itemized_orders(shop: Shop) -> DataFrame:
    """Return every order with its `order_total` and `items`."""
    item = struct("product_id", "quantity", "product_name")
    baskets = (
        repartition_by_key(facts.get_priced_lines(shop), "order_id")
        .groupBy("order_id")
        .agg(
            sum_money("line_total").alias("order_total"),
            collect_sorted_list(item).alias("items"),
        )
    )
    orders = with_child_arrays(shop.orders, baskets, ["order_id"], "items")
    return orders.withColumn("order_total", coalesce_zero("order_total"))


def product_documents(
    shop: Shop, page_size: int | None = None, itemized: DataFrame | None = None
) -> DataFrame:
    """Build the Products collection: every product with its price and distinct buyers."""
    collection = PRODUCT_DOCUMENTS
    key = ["product_id"]
    purchases = materialize(
        facts.get_distinct_purchases(shop, itemized and _explode_items(itemized))
    )
    paginator = Paginator(
        purchases.groupBy(*key).count(), key, page_size or collection.page_size
    )
    buyers = paginator.spread(
        salted_join(purchases, shop.customer, ["customer_id"], salt=key),
        salt="customer_id",
    )
    pages = paginator.nest(
        shop.product,
        buyers,
        "buyers",
        _build_entry_struct(collection, None, "customer_id", customer_name()),
    )
    return _select_document_columns(
        pages,
        collection,
        "product_id",
        "current_price",
        "product_name",
        entries="buyers",
    )


def customer_documents(
    shop: Shop,
    page_size: int | None = None,
    itemized: DataFrame | None = None,
    only: Projection = None,
) -> DataFrame:
    """Build the Customers collection: formatted addresses and all orders, even undated, unshipped or empty."""
    collection = CUSTOMER_DOCUMENTS
    key = ["customer_id"]
    include_items = _is_field_selected(only, "Items")
    sizes = (
        _orders_with_weight(shop, itemized, include_items)
        .groupBy(*key)
        .agg(F.sum("weight").alias("count"))
    )
    paginator = Paginator(sizes, key, page_size or collection.page_size)
    if only is None and not itemized:
        orders = _paginate_itemized_orders(shop, paginator)
    else:
        orders = itemized or (
            itemized_orders(shop) if include_items else facts.get_order_totals(shop)
        )
        orders = paginator.spread(orders.dropna(subset=key), salt="order_id")
    # Entries are sorted by order id, although it is not one of their output fields.
    entry = _build_entry_struct(
        collection, only, "order_total", "date_placed", "date_shipped", "items"
    ).alias("shown")
    pages = paginator.nest(
        facts.with_address(shop.customer, shop),
        orders,
        "orders",
        struct("order_id", entry),
    )
    return _select_document_columns(
        pages, collection, "customer_id", *_LABEL_COLUMNS, entries="orders.shown"
    )


def customer_headers(shop: Shop) -> DataFrame:
    """Build customer documents without the `Orders` array, for consumers that need only names and addresses."""
    header = _cast_to_fields(
        CUSTOMER_DOCUMENTS.schema[:-1], "customer_id", *_LABEL_COLUMNS
    )
    return facts.with_address(shop.customer, shop).select(
        *header, lit(False).alias(PAGED_COLUMN)
    )


def manifest_documents(
    shop: Shop,
    page_size: int | None = None,
    itemized: DataFrame | None = None,
    only: Projection = None,
) -> DataFrame:
    """Build the Custom1 collection: a delivery manifest per ship date and state, for customers with a known city.

    A city with a null state also produces a manifest, which stays empty because no order can be routed to it.
    """
    collection = MANIFEST_DOCUMENTS
    key = ["date_shipped", "state"]

    def get_shipments(orders: DataFrame) -> DataFrame:
        shipped_orders = facts.join_customers(
            orders.where(isnotnull("date_shipped")), shop
        )
        return facts.with_address(shipped_orders, shop).where("has_city")

    weighted_orders = get_shipments(
        _orders_with_weight(shop, itemized, _is_field_selected(only, "items"))
    )
    manifests = materialize(
        weighted_orders.groupBy(*key).agg(F.sum("weight").alias("count"))
    )
    paginator = Paginator(manifests, key, page_size or collection.page_size)
    routed_orders = get_shipments(itemized or shop.orders).where(isnotnull("state"))
    if not itemized:
        # Items dominate an order's row size, so add them after the customer join.
        routed_orders = itemized_orders(shop.with_tables(orders=routed_orders))
    items = arrays_zip("items.product_id", "items.product_name", "items.quantity")
    entry = _build_entry_struct(
        collection, only, "order_id", *_LABEL_COLUMNS, "order_total", items
    )
    pages = paginator.nest(
        manifests, paginator.spread(routed_orders, salt="order_id"), "orders", entry
    )
    return _select_document_columns(pages, collection, *key, entries="orders")


def demand_documents(
    shop: Shop,
    page_size: int | None = None,
    itemized: DataFrame | None = None,
    only: Projection = None,
) -> DataFrame:
    """Build the Custom2 collection: products sold per order month, with their buyers and each buyer's lines.

    A month holds a fixed share of all sales, so it is always split by product. A product with more than a page
    of lines in the month spans several pages, and one buyer's lines may be split across them.
    Walk-in orders count toward the totals but are not listed under any buyer.
    """
    collection = DEMAND_DOCUMENTS
    key = ["product_id", "month_number"]
    orders = (
        (itemized or shop.orders)
        .dropna(subset="date_placed")
        .withColumn("month_number", month_number())
    )
    units = facts.aggregate_monthly_units(shop, itemized and _explode_items(itemized))
    totals = materialize(facts.with_revenue(units, shop))
    paginator = Paginator(
        totals.withColumnRenamed("n_lines", "count"),
        key,
        page_size or collection.page_size,
    )

    customer_orders = facts.join_customers(orders, shop).select(
        *orders.columns, customer_name()
    )
    lines = (
        _explode_items(customer_orders)
        if itemized
        else shop.orderline.join(customer_orders, "order_id")
    )
    buyers = (
        paginator.spread(lines, salt="order_id")
        .groupBy(*paginator.page_key, "customer_id", "customer_name")
        .agg(
            collect_sorted_list(struct("order_id", "date_placed", "quantity")).alias(
                "lines"
            )
        )
    )
    buyer = struct("customer_id", "customer_name", "lines")
    pages = paginator.nest(totals, buyers, "buyers", buyer)

    buyers_with_totals = transform("buyers", _add_line_totals)
    product = _build_entry_struct(
        collection,
        only,
        "product_id",
        "product_name",
        "units",
        "revenue",
        buyers_with_totals,
    )
    product_pages = _select_document_columns(
        pages, collection, month_label(), entries=array(product)
    )
    months, months_with_sales = (
        df.select("month_number").distinct() for df in (orders, totals)
    )
    months_without_sales = months.join(months_with_sales, "month_number", "left_anti")
    return product_pages.union(
        months_without_sales.select(month_label(), array(), lit(False))
    )


BUILDERS = {
    PRODUCT_DOCUMENTS: product_documents,
    CUSTOMER_DOCUMENTS: customer_documents,
    MANIFEST_DOCUMENTS: manifest_documents,
    DEMAND_DOCUMENTS: demand_documents,
}


def _paginate_itemized_orders(shop: Shop, paginator: Paginator) -> DataFrame:
    """Build `itemized_orders` for customer orders, aggregating each order within its target page.

    Product names dominate document size. A small product table is broadcast-joined after the last shuffle;
    a large one is joined just before it.
    """
    orders = shop.orders.dropna(subset="customer_id")
    order_headers = orders.select(
        "order_id", "customer_id", struct("date_placed", "date_shipped").alias("dates")
    )
    order_customers = (
        orders.select("order_id", "customer_id").repartition("order_id").distinct()
    )
    lines = shop.orderline.join(order_customers, "order_id")
    products = shop.product.select("product_id", "product_name", "current_price")
    product_lookup = products.withColumn("is_item", lit(True))

    def assign_pages(df: DataFrame) -> DataFrame:
        return paginator.spread(
            union_all([order_headers, df]),
            "order_id",
            estimate_partitions(shop.orderline),
        )

    if has_small_input(products) or Batch.of(products).is_small():
        paged_rows = assign_pages(lines).join(
            broadcast(product_lookup), "product_id", "left"
        )
    else:
        paged_rows = assign_pages(
            facts.join_products(lines, shop.with_tables(product=product_lookup))
        )
    items = collect_sorted_list(
        when(col("is_item"), struct("product_id", "quantity", "product_name"))
    )
    baskets = paged_rows.groupBy(*paginator.page_key, "order_id").agg(
        collect_list("dates").alias("dates"),
        sum_money(line_total()).alias("order_total"),
        items.alias("items"),
    )
    return baskets.select(
        *paginator.page_key, "order_id", inline("dates"), "order_total", "items"
    )


def _explode_items(itemized: DataFrame) -> DataFrame:
    items = inline(arrays_zip("items.product_id", "items.quantity"))
    return itemized.select(*itemized.drop("items").columns, items)


def _orders_with_weight(
    shop: Shop, itemized: DataFrame | None, include_items: bool
) -> DataFrame:
    """Return every order with its pagination `weight`: its size as a multiple of a typical order."""
    if not include_items:
        return shop.orders.withColumn("weight", lit(1))
    if itemized:
        n_items = greatest(size("items.product_id"), lit(1))
        return itemized.withColumn("weight", ceil(n_items / _ITEMS_PER_ORDER))
    weights = shop.orderline.groupBy("order_id").agg(
        ceil(count("*") / _ITEMS_PER_ORDER).alias("weight")
    )
    return size_aware_join(
        shop.orders, weights.where("weight > 1"), ["order_id"], "left"
    ).fillna({"weight": 1})


def _add_line_totals(buyer: Column) -> Column:
    """Add `line_total` to a buyer's lines. Doing so after nesting avoids a join with the product table."""

    def with_line_total(line: Column) -> Column:
        return line.withField("line_total", line_total(quantity=line["quantity"]))

    return buyer.withField("lines", transform(buyer["lines"], with_line_total))


def _is_field_selected(only: Projection, field: str) -> bool:
    return only is None or field in only


def _build_entry_struct(
    collection: Collection, only: Projection, *values: ColumnOrName
) -> Column:
    """Build the struct for one entry of the top-level array, keeping only the projected fields."""
    typed_fields = zip(
        collection.entry.names, _cast_to_fields(collection.entry, *values)
    )
    return struct(
        *(value for name, value in typed_fields if _is_field_selected(only, name))
    )


def _select_document_columns(
    pages: DataFrame,
    collection: Collection,
    *values: ColumnOrName,
    entries: ColumnOrName
) -> DataFrame:
    return pages.select(
        *_cast_to_fields(collection.schema[:-1], *values),
        as_column(entries).alias(collection.array),
        PAGED_COLUMN
    )


def _cast_to_fields(fields: StructType, *values: ColumnOrName) -> list[Column]:
    """Cast and rename the values by position to match `fields`, including nested fields."""
    return [
        as_column(value).cast(field.dataType).alias(field.name)
        for field, value in zip(fields, values, strict=True)
    ]
