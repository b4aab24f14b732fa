"""Schemas for the shop's staging tables, live tables, change feeds and document collections."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    An upsert replaces all rows matching on `key`, a tuple of SQL expressions. Large mutable tables are
    bucketed by `bucket_by`, defaulting to the key. Each `partition_by` value gets its own directory.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


RAW_CUSTOMERS = Table(
    "stg_customers",
    """customer_id string, first_name string, last_name string, city string, state string, zip string,
    address1 string, address2 string, email string, birthdate string""",
)
RAW_PRODUCTS = Table(
    "stg_products",
    "product_id string, product_name string, price string, qty_on_hand string",
)
RAW_ORDERS = Table(
    "stg_orders", "order_id string, customer_id string, ordered string, shipped string"
)
RAW_ORDERLINES = Table("stg_orderlines", "order_id string, product_id string")

CITY = Table("pos_city", "zip bigint, city string, state string", key=("zip",))
CUSTOMER = Table(
    "pos_customer",
    """customer_id bigint, first_name string, last_name string, email string, address1 string,
    address2 string, phone string, birthdate date, zip bigint""",
    key=("customer_id",),
)
ORDERS = Table(
    "pos_order",
    "order_id bigint, date_placed date, date_shipped date, customer_id bigint",
    key=("order_id",),
)
# `last_seq` identifies the last change applied to a row (null on initial load). Older changes are ignored.
PRODUCT = Table(
    "pos_product",
    """product_id bigint, product_name string, current_price decimal(6,2), available_quantity int,
    last_seq bigint""",
    key=("product_id",),
)
ORDERLINE = Table(
    "pos_orderline",
    "order_id bigint, product_id bigint, quantity int, last_seq bigint",
    key=("order_id", "product_id"),
    bucket_by=("order_id",),
)
PRICE_HISTORY = Table(
    "price_history",
    """history_id bigint, seq bigint, product_id bigint, old_price decimal(6,2), new_price decimal(6,2),
    ts timestamp_ntz""",
)
# Live tables keyed by the names used in reports, and the parent tables each references by foreign key.
LIVE_TABLES = {
    "city": CITY,
    "customer": CUSTOMER,
    "product": PRODUCT,
    "orders": ORDERS,
    "orderline": ORDERLINE,
}
PARENT_TABLES = {
    "customer": ("city",),
    "orders": ("customer",),
    "orderline": ("product", "orders"),
}

LINE_CHANGES = Table(
    "orderline_changes",
    "seq bigint, ts timestamp_ntz, op string, order_id bigint, product_id bigint, quantity int",
)
PRODUCT_UPDATES = Table(
    "product_updates",
    """seq bigint, ts timestamp_ntz, product_id bigint, new_name string, new_price decimal(6,2),
    new_quantity int""",
)
BRANCH_LINES = Table(
    "export_lines", "line_id bigint, export_id bigint, collection string, doc string"
)
MIDDAY_BRANCH_LINES = Table("midday_export_lines", BRANCH_LINES.ddl)

PAGED_COLUMN = "_paged"


@dataclass(frozen=True, kw_only=True)
class Collection(Table):
    """The schema of a document collection. Its last field is the document's top-level array.

    In DataFrames and in storage, a very large document is split into rows called pages. Each page repeats
    the document's other fields, holds a slice of the array and has `_paged` set. `page_size` is the number of
    child records per page, sized to a few megabytes. `amount` names the monetary field of the array elements.
    With `piece_by`, each array element is stored and exported as a separate document.
    """

    page_size: int
    amount: str | None = None
    piece_by: tuple[str, ...] = ()

    @property
    def array(self) -> str:
        return self.columns[-1]

    @property
    def entry(self) -> StructType:
        """The element schema of the top-level array."""
        return self.schema[self.array].dataType.elementType

    @cached_property
    def stored(self) -> Table:
        key = (*self.key, *self.piece_by)
        return Table(
            self.name, f"{self.ddl}, {PAGED_COLUMN} boolean", key, self.partition_by
        )


PRODUCT_DOCUMENTS = Collection(
    "Products",
    """ProductID bigint, currentPrice decimal(6,2), productName string,
    customers array<struct<CustomerID: bigint, `Customer Name`: string>>""",
    key=("ProductID",),
    page_size=65_536,
)
CUSTOMER_DOCUMENTS = Collection(
    "Customers",
    """_id bigint, customer_name string, printed_address_1 string, printed_address_2 string,
    Orders array<struct<
        `Order Total`: decimal(18,2), `Order Date`: date, `Shipping Date`: date,
        Items: array<struct<`Product ID`: bigint, Quantity: int, `Product Name`: string>>>>""",
    key=("_id",),
    page_size=8_192,
    amount="Order Total",
)
MANIFEST_DOCUMENTS = Collection(
    "Custom1",
    """shipping_date date, state string,
    orders array<struct<
        OrderID: bigint, customer_name: string, printed_address_1: string, printed_address_2: string,
        order_total: decimal(18,2),
        items: array<struct<ProductID: bigint, productName: string, quantity: int>>>>""",
    key=("shipping_date", "state"),
    partition_by=("state",),
    page_size=8_192,
    amount="order_total",
)
DEMAND_DOCUMENTS = Collection(
    "Custom2",
    """month string,
    products array<struct<
        ProductID: bigint, productName: string, total_units_ordered: bigint, total_revenue: decimal(18,2),
        customers: array<struct<
            CustomerID: bigint, customer_name: string,
            orders: array<struct<
                OrderID: bigint, `Order Date`: date, Quantity: int, `Line Total`: decimal(18,2)>>>>>>""",
    key=("month",),
    partition_by=("month",),
    piece_by=("get(products.ProductID, 0)",),
    page_size=32_768,
    amount="total_revenue",
)
COLLECTIONS = (
    PRODUCT_DOCUMENTS,
    CUSTOMER_DOCUMENTS,
    MANIFEST_DOCUMENTS,
    DEMAND_DOCUMENTS,
)
