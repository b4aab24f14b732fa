"""Formatted names and mailing addresses built from the customer and city table columns.

If a required part is null, the whole label is null, so partial names and addresses are never printed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lpad, when

from tillbook.functions.parsing import is_blank


def customer_name() -> Column:
    return concat("first_name", lit(" "), "last_name").alias("customer_name")


def street_line() -> Column:
    """Format the street address with an optional unit, e.g. `1 Oak St #4B`."""
    unit = when(is_blank("address2"), "").otherwise(concat(lit(" #"), "address2"))
    return concat("address1", unit).alias("printed_address_1")


def city_line() -> Column:
    """City, state and five-digit zip: `Holtsville, NY   00501`."""
    zip_code = lpad(col("zip").cast("string"), 5, "0")
    return concat("city", lit(", "), "state", lit("   "), zip_code).alias(
        "printed_address_2"
    )
