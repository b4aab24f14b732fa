"""Inspect and profile a raw delivery before any type conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    trim,
    when,
)

from tillbook.functions.money import sum_units
from tillbook.functions.parsing import is_blank, parse_birthdate, parse_order_date
from tillbook.operators.frames import literal_rows, union_all
from tillbook.sources.csv_files import Dialect
from tillbook.sources.delivery import RAW_TABLES, Delivery


def union_records_by_position(delivery: Delivery) -> DataFrame:
    """Union the four files as `file_name` and positional fields `f1`, `f2`, ..., padded with nulls."""
    return union_all(
        raw_df.select(
            lit(file_name).alias("file_name"),
            *(
                col(field).alias(f"f{position}")
                for position, field in enumerate(raw_df.columns, 1)
            ),
        )
        for file_name, raw_df in delivery._asdict().items()
    )


def profile_columns(delivery: Delivery) -> DataFrame:
    """Profile each column: row, null, blank, padded and distinct trimmed value counts, and maximum length.

    Each table is scanned once, and equal values are partially aggregated before the shuffle.
    """
    cells = union_all(
        raw_df.unpivot([], raw_df.columns, "column_name", "value").withColumn(
            "table_name", lit(table.name)
        )
        for table, raw_df in zip(RAW_TABLES, delivery)
    )
    value_stats = cells.groupBy(
        "table_name", "column_name", trim("value").alias("trimmed")
    ).agg(
        count("*").alias("rows"),
        count_if(trim("value") != col("value")).alias("padded"),
        F.max(length("value")).alias("length"),
    )
    column_names = [
        (table.name, column) for table in RAW_TABLES for column in table.columns
    ]
    all_columns = literal_rows(
        cells.sparkSession, column_names, "table_name string, column_name string"
    )
    trimmed = col("trimmed")
    row_count = col("rows")
    return (
        union_all([value_stats, all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            sum_units(row_count).alias("n_rows"),
            sum_units(when(trimmed.isNull(), row_count)).alias("n_null"),
            sum_units(when(trimmed == "", row_count)).alias("n_blank"),
            sum_units(when(trimmed != "", col("padded"))).alias("n_padded"),
            count_if(trimmed != "").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
    )


def count_unparseable_dates(delivery: Delivery) -> DataFrame:
    """Count non-blank dates that parse to null, grouped by `layout`: the text with every digit masked as 9.

    An invalid date never fails a load, so this is where format drift in a point-of-sale system shows up.
    All-zero placeholders are left unmasked.
    """
    sources = (
        ("customer", delivery.customers, ["birthdate"], parse_birthdate),
        ("orders", delivery.orders, ["ordered", "shipped"], parse_order_date),
    )
    unparseable_dates = union_all(
        raw_df.unpivot([], date_columns, "column_name", "text")
        .where(~is_blank("text") & parse("text").isNull())
        .withColumn("table_name", lit(table_name))
        for table_name, raw_df, date_columns, parse in sources
    )
    text = col("text")
    layout = when(text.rlike("[1-9]"), regexp_replace(text, "[0-9]", "9")).otherwise(
        text
    )
    return unparseable_dates.groupBy(
        "table_name", "column_name", layout.alias("layout")
    ).agg(count("*").alias("n_rows"), F.min(text).alias("example"))


def lost_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of staged dates that would load as null, with an example of each."""
    return count_unparseable_dates(Delivery.from_folder(spark, data_dir))


def csv_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged delivery as its four CSV inputs and read every record back as text."""
    csv_dir = Delivery.from_folder(spark, data_dir).to_csv()
    return union_records_by_position(Delivery.from_csv(spark, csv_dir))


def escaped_csv_load(
    spark: SparkSession, data_dir: str, escape: str = "\\"
) -> DataFrame:
    """Write the staged delivery as escaped CSV, like a database dump, and read every record back.

    Nulls, empty strings and strings equal to the null marker all remain distinguishable.
    """
    csv_dir = Delivery.from_folder(spark, data_dir).to_csv(dialect=Dialect(escape))
    return union_records_by_position(Delivery.from_csv(spark, csv_dir, Dialect(escape)))


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the staged delivery."""
    return profile_columns(Delivery.from_folder(spark, data_dir))
