"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillbook import defaults
from tillbook.plans.documents import (
    branch_books,
    branch_files,
    changed_customers,
    questions,
    sql_catalog,
)
from tillbook.plans.documents.export import export_folder
from tillbook.plans.documents.refresh import export_collections, refresh
from tillbook.plans.ingest import preview
from tillbook.plans.ingest.first_run import first_run
from tillbook.plans.ingest.load import load_delivery, load_strict
from tillbook.plans.models import (
    forecast,
    recommendations,
    repeat_purchase,
    shipping_time,
)
from tillbook.plans.models.lifecycle import ModelStore
from tillbook.plans.reports.customers import store_mailing_labels
from tillbook.plans.reports.estimates import store_reach_sketches
from tillbook.plans.reports.sales import store_monthly_sales
from tillbook.plans.upkeep import buyers, catalog
from tillbook.plans.upkeep.demand import store_monthly_demand
from tillbook.plans.upkeep.lines import apply_line_changes
from tillbook.plans.upkeep.watch_list import start_watch_list
from tillbook.queries import discover_queries
from tillbook.schemas import (
    COLLECTIONS,
    CUSTOMER_DOCUMENTS,
    DEMAND_DOCUMENTS,
    LINE_CHANGES,
    MANIFEST_DOCUMENTS,
    ORDERLINE,
    PRODUCT,
    PRODUCT_DOCUMENTS,
    PRODUCT_UPDATES,
    RAW_ORDERLINES,
    RAW_PRODUCTS,
    Table,
)
from tillbook.session import build_session
from tillbook.sources.csv_files import Dialect, read_csv
from tillbook.sources.delivery import Delivery
from tillbook.sources.json_lines import read_branch_files
from tillbook.sources.run_log import read_run_log
from tillbook.sources.tables import Shop, create_warehouse_from_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import activity, alerts, collections, lines, prices, units
from tillbook.streaming.runner import Feed, catch_up, read_feed

EXIT_REJECTED = 3

_DERIVED_TABLE_BUILDERS = {
    "buyer-summary": buyers.store_buyer_summary,
    "monthly-demand": store_monthly_demand,
    "monthly-sales": store_monthly_sales,
    "mailing-labels": store_mailing_labels,
    "reach-sketches": store_reach_sketches,
}
_PREDICTIONS = {
    "demand": forecast.forecast_coming_month,
    "offers": recommendations.recommend_now,
    "repeat-purchases": repeat_purchase.score_customers_now,
    "shipping-times": shipping_time.predict_open_orders,
}


class DeliveryRejectedError(Exception):
    """Raised when a strict load fails validation and publishes nothing. `args[0]` is the load report."""


def _load(
    warehouse: Warehouse,
    input_folder: str,
    strict: bool = False,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load a CSV delivery, quarantining invalid rows; with --strict, reject the delivery if it has any."""
    if not strict:
        return load_delivery(warehouse, input_folder, dialect)
    published, report_df = load_strict(warehouse, input_folder, dialect)
    if not published:
        raise DeliveryRejectedError(report_df)
    return report_df


def _preview(
    warehouse: Warehouse, input_folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """List the rows a CSV delivery would insert, update or delete, without applying the changes."""
    with warehouse.transaction() as tx:
        preview.write_reload_feeds(
            tx, Delivery.from_csv(warehouse.spark, input_folder, dialect)
        )
    return preview.build_reload_report(tx)


def _adopt(warehouse: Warehouse, data_dir: str) -> None:
    """Create a warehouse from typed Parquet tables, without copying them."""
    create_warehouse_from_tables(warehouse.spark, data_dir, str(warehouse.root))


def _export(
    warehouse: Warehouse,
    page_lines: bool = False,
    without_id: bool = False,
    compress: bool = False,
) -> None:
    """Export the four collections as JSON Lines and print their output paths."""
    with warehouse.transaction() as tx:
        export_collections(
            tx, page_lines=page_lines, with_id=not without_id, compress=compress
        )
    for collection in COLLECTIONS:
        print(collection.name, export_folder(tx, collection))


def _store(warehouse: Warehouse, table: Literal[*_DERIVED_TABLE_BUILDERS]) -> None:
    """Build a derived table. Once built, the buyer summary and monthly demand are updated incrementally."""
    with warehouse.transaction() as tx:
        _DERIVED_TABLE_BUILDERS[table](tx)


def _watch(warehouse: Warehouse, threshold: Decimal = defaults.FRAUD_THRESHOLD) -> None:
    """Create a fraud watch list that is updated incrementally as changes are applied."""
    with warehouse.transaction() as tx:
        start_watch_list(tx, threshold)


def _apply(
    warehouse: Warehouse,
    line_changes: str | None = None,
    product_updates: str | None = None,
    update_customers: bool = False,
) -> DataFrame | None:
    """Apply product updates, then order line changes, from Parquet files in a single transaction."""
    changes_df, updates_df = (
        warehouse.spark.read.schema(table.ddl).parquet(*([path] if path else []))
        for table, path in (
            (LINE_CHANGES, line_changes),
            (PRODUCT_UPDATES, product_updates),
        )
    )
    with warehouse.transaction() as tx:
        if update_customers:
            return changed_customers.update_customer_collection(
                tx, changes_df, updates_df
            )
        if product_updates:
            catalog.apply_product_updates(tx, updates_df)
        if line_changes:
            apply_line_changes(tx, changes_df)
    return None


def _merge_catalog(
    warehouse: Warehouse, products_csv: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Merge a product CSV file into the product catalog."""
    with warehouse.transaction() as tx:
        before_df = tx.read(PRODUCT)
        catalog.merge_catalog_file(
            tx, read_csv(warehouse.spark, products_csv, RAW_PRODUCTS, dialect)
        )
    return (
        catalog.compare_catalogs(before_df, tx.read(PRODUCT)).groupBy("outcome").count()
    )


def _repair_buyers(warehouse: Warehouse) -> DataFrame:
    """Rewrite the buyer summary rows that differ from the live tables."""
    with warehouse.transaction() as tx:
        return buyers.repair_buyer_summary(tx)


def _import_branches(warehouse: Warehouse, folder: str) -> DataFrame:
    """Import branch exports, laid out as FOLDER/<export id>/<collection>.json."""
    report_df = branch_files.import_branch_lines(
        warehouse, read_branch_files(warehouse.spark, folder)
    )
    return report_df.groupBy("collection", "status").count()


def _restore_branches(warehouse: Warehouse, folder: str) -> None:
    """Rebuild the branch_sales table from exports laid out as FOLDER/<export id>/<collection>.json."""
    with warehouse.transaction() as tx:
        branch_books.store_restored_sales(
            tx, read_branch_files(warehouse.spark, folder)
        )


def _follow(
    warehouse: Warehouse,
    job: Literal[
        "lines",
        "catalog",
        "collections",
        "prices",
        "units",
        "best-sellers",
        "recall",
        "windows",
        "sessions",
    ],
    feeds: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    dialect: Dialect = Dialect(),
    product_name: str = defaults.RECALLED_PRODUCT,
) -> None:
    """Stream from FEEDS/<feed name>/: process available files and stop, or poll with --every '2 minutes'."""

    def read_source(table: Table) -> Feed:
        folder = f"{feeds}/{table.name}"
        return read_feed(
            warehouse.spark, folder, table, files_per_batch, file_format, dialect
        )

    change_feeds = map(read_source, (LINE_CHANGES, PRODUCT_UPDATES))
    writer_factories = {
        "lines": lambda: lines.follow_line_changes(
            warehouse, read_source(LINE_CHANGES)
        ),
        "catalog": lambda: prices.build_catalog_writer(
            warehouse, read_source(PRODUCT_UPDATES)
        ),
        "collections": lambda: collections.follow_collections(warehouse, *change_feeds),
        "prices": lambda: prices.build_price_history_writer(
            warehouse, read_source(PRODUCT_UPDATES)
        ),
        "units": lambda: units.follow_unit_rows(warehouse, read_source(RAW_ORDERLINES)),
        "best-sellers": lambda: units.build_best_sellers_writer(
            warehouse, read_source(RAW_ORDERLINES)
        ),
        "recall": lambda: alerts.follow_recall(
            warehouse, read_source(LINE_CHANGES), product_name
        ),
        "windows": lambda: activity.follow_refresh_windows(warehouse, *change_feeds),
        "sessions": lambda: activity.follow_edit_sessions(
            warehouse, read_source(LINE_CHANGES)
        ),
    }
    writer = writer_factories[job]()
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        catch_up(writer)


def _ask(
    warehouse: Warehouse,
    question: Literal[
        "address",
        "best-customers",
        "recall",
        "buyers",
        "large-orders",
        "shipments",
        "dispatch",
        "best-products",
    ],
    pattern: str = defaults.STATE,
    state: str = defaults.STATE,
    product_name: str = defaults.RECALLED_PRODUCT,
    threshold: Decimal = defaults.FRAUD_THRESHOLD,
    k: int = 5,
    limit: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Run a predefined business query against the stored collections."""
    query_specs = {
        "address": (CUSTOMER_DOCUMENTS, questions.search_addresses, pattern, limit),
        "best-customers": (CUSTOMER_DOCUMENTS, questions.best_customers, k),
        "recall": (CUSTOMER_DOCUMENTS, questions.buyers_by_name, product_name),
        "buyers": (PRODUCT_DOCUMENTS, questions.buyers_of_products, product_name),
        "large-orders": (CUSTOMER_DOCUMENTS, questions.suspicious_customers, threshold),
        "shipments": (
            MANIFEST_DOCUMENTS,
            questions.manifest_recipients,
            state,
            limit,
            day,
        ),
        "dispatch": (MANIFEST_DOCUMENTS, questions.dispatch_sheet, state, day),
        "best-products": (DEMAND_DOCUMENTS, questions.best_product_months, k),
    }
    collection, query, *query_args = query_specs[question]
    return query(warehouse.read(collection.stored), *query_args)


def _predict(
    warehouse: Warehouse, what: Literal[*_PREDICTIONS], model_dir: str
) -> DataFrame:
    """Run batch inference on the current snapshot, using a model that a query saved with --model-dir."""
    shop = Shop.from_snapshot(warehouse.snapshot())
    return _PREDICTIONS[what](shop, ModelStore(warehouse.spark, model_dir))


def _sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on the stored tables, the product_buyers view and run_log."""
    sql_catalog.expose_all(warehouse)
    read_run_log(warehouse).createOrReplaceTempView("run_log")
    if warehouse.snapshot().has(ORDERLINE):
        buyers.define_buyers_view(warehouse)
    return warehouse.spark.sql(statement)


def _compact(warehouse: Warehouse, keep_versions: int = 2) -> None:
    """Compact append-only tables and print the superseded folders that can be deleted."""
    with warehouse.transaction() as tx:
        for table in tx.tables:
            if not table.key and len(tx.folders[table.name]) > 1:
                tx.compact(table)
    for folder in warehouse.superseded_folders(keep_versions):
        print(folder)


_COMMANDS = {
    "first-run": first_run,
    "load": _load,
    "preview": _preview,
    "adopt": _adopt,
    "refresh": refresh,
    "export": _export,
    "store": _store,
    "watch": _watch,
    "apply": _apply,
    "merge-catalog": _merge_catalog,
    "repair-buyers": _repair_buyers,
    "import-branches": _import_branches,
    "restore-branches": _restore_branches,
    "follow": _follow,
    "ask": _ask,
    "predict": _predict,
    "sql": _sql,
    "publish": sql_catalog.publish,
    "compact": _compact,
}


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"not an amount: {text}") from None


_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: _parse_amount,
}


def _add_command(subparsers, name: str, handler: Callable) -> None:
    """Register a subcommand. Required parameters become positional arguments; the rest become options."""
    description = inspect.getdoc(handler).replace("%", " percent")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=handler)
    signature = inspect.signature(handler)
    for parameter in signature.parameters.values():
        arg_type = parameter.annotation
        option = "--" + parameter.name.replace("_", "-")
        if arg_type is SparkSession:
            continue
        if arg_type is Dialect:
            parser.add_argument(
                "--escape", default="", help="the CSV files' escape character, if any"
            )
            parser.add_argument(
                "--null-text", default="", help="a value that stands for null in them"
            )
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif typing.get_origin(arg_type) is Literal:
            parser.add_argument(parameter.name, choices=typing.get_args(arg_type))
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            arg_type = next(iter(typing.get_args(arg_type)), arg_type)
            parser.add_argument(
                option,
                type=_CONVERTERS.get(arg_type, arg_type),
                default=parameter.default,
            )
    if signature.return_annotation is not None:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Point-of-sale data jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        _add_command(commands, name, handler)
    query_parser = commands.add_parser(
        "query", help="Run a ready-made query on a data folder, changing nothing there."
    )
    queries = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(discover_queries().items()):
        _add_command(queries, name, query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or `EXIT_REJECTED` for a rejected delivery."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("function")
    output_path = arguments.pop("output", None)
    num_rows = arguments.pop("rows", 0)
    if "escape" in arguments and "null_text" in arguments:
        arguments["dialect"] = Dialect(
            arguments.pop("escape"), arguments.pop("null_text")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    spark = build_session()
    target = (
        Warehouse(spark, arguments.pop("warehouse"))
        if "warehouse" in arguments
        else spark
    )
    try:
        result_df, exit_code = handler(target, **arguments), 0
    except DeliveryRejectedError as exc:
        result_df, exit_code = exc.args[0], EXIT_REJECTED
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(num_rows, truncate=80)
    return exit_code
