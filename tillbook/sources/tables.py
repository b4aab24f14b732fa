"""Read the shop's tables from a folder of `<table>.parquet` datasets or from a warehouse root."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.batches import Batch
from tillbook.schemas import (
    CITY,
    CUSTOMER,
    LIVE_TABLES,
    ORDERLINE,
    ORDERS,
    PRICE_HISTORY,
    PRODUCT,
    Table,
)
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Snapshot, Warehouse


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


class Shop:
    """A snapshot of the five live tables. Primary keys are non-null and unique, and foreign keys are valid.

    Tables are loaded lazily, because even listing the files of a large table is slow.
    """

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self.read = cache(lambda table: reader(table).drop("last_seq"))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        warehouse = Warehouse(spark, data_dir)
        if warehouse.version():
            return cls.from_snapshot(warehouse.snapshot())
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "Shop":
        return cls(snapshot.read)

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """Return a new shop with the named tables replaced by the given DataFrames."""
        overrides = {LIVE_TABLES[name]: df for name, df in tables.items()}
        return Shop(
            lambda table: overrides[table] if table in overrides else self.read(table)
        )

    def only_products(self, products_df: DataFrame) -> "Shop":
        """Return the shop filtered to the given products and their order lines."""
        product_batch = Batch.of(materialize(products_df))
        lines_df = materialize(product_batch.find_in(self.orderline, ["product_id"]))
        return self.with_tables(product=product_batch.rows, orderline=lines_df)

    def only_orders(self, orders_df: DataFrame) -> "Shop":
        """Return the shop filtered to the given orders and their order lines."""
        order_batch = Batch.of(materialize(orders_df.select(*ORDERS.columns)))
        lines_df = materialize(order_batch.find_in(self.orderline, ["order_id"]))
        return self.with_tables(orders=order_batch.rows, orderline=lines_df)

    def only_customers(self, customer_batch: Batch) -> "Shop":
        """Return the shop filtered to the customers in a batch, with all their orders and order lines.

        If the batch covers most customers, order lines are left unfiltered and a few unrelated orders may
        remain. Dropping those in a later join with the customers is cheaper than materializing the rest.
        """
        if 2 * customer_batch.size > self.customer.count():
            filtered_shop = self.with_tables(
                orders=customer_batch.narrow(self.orders, ["customer_id"])
            )
        else:
            filtered_shop = self.only_orders(
                customer_batch.find_in(self.orders, ["customer_id"])
            )
        return filtered_shop.with_tables(
            customer=customer_batch.find_in(self.customer, ["customer_id"])
        )

    @property
    def city(self) -> DataFrame:
        return self.read(CITY)

    @property
    def customer(self) -> DataFrame:
        return self.read(CUSTOMER)

    @property
    def product(self) -> DataFrame:
        return self.read(PRODUCT)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def orderline(self) -> DataFrame:
        return self.read(ORDERLINE)


def create_warehouse_from_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Create a warehouse that references the live tables in `data_dir` without ever copying or modifying them.

    If `root` is omitted, it is created in scratch space, which is useful for dry runs of jobs that write.
    """
    warehouse = Warehouse(spark, root) if root else Warehouse.temporary(spark)
    if warehouse.version():
        raise FileExistsError(f"{warehouse.root} already holds tables.")
    source_folders = Warehouse(spark, data_dir).snapshot().folders
    with warehouse.transaction() as tx:
        for table in LIVE_TABLES.values():
            tx.define(
                table,
                source_folders.get(
                    table.name, [str(Location(spark, table_path(data_dir, table)))]
                ),
            )
        tx.define(PRICE_HISTORY, source_folders.get(PRICE_HISTORY.name, []))
    return warehouse
