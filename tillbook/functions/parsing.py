"""Parse raw strings into typed values. Invalid input returns null instead of raising an error.

Input is validated with a regex before each cast, because Spark's casts accept formats that are not allowed in
the source data (tabs, exponents, partial dates). Trimming removes only the space character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column

_YEAR = "(?!0000)[0-9]{4}"
_US_DATE = f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _to_date(text: Column) -> Column:
    return regexp_replace(text, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2").try_cast(
        "date"
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def trimmed_or_null(text: ColumnOrName) -> Column:
    return when(trim(text) != "", trim(text))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string of digits as a bigint, ignoring leading zeros and surrounding spaces."""
    return _null_unless_matches(trim(text), "[0-9]+").try_cast("bigint")


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _null_unless_matches(trim(text), "[+-]?[0-9]+").try_cast("int")


def parse_zip(text: ColumnOrName) -> Column:
    """Parse the first five digits as a number, so 501, 00501 and 00501-0417 normalize to the same value."""
    return _null_unless_matches(substring(trim(text), 1, 5), "[0-9]+").try_cast(
        "bigint"
    )


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price from -9999.99 to 9999.99, rounding to cents and ignoring dollar signs, commas and spaces."""
    number = translate(text, "$, ", "")
    return _null_unless_matches(number, r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)").try_cast(
        "decimal(6,2)"
    )


def parse_birthdate(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy or yyyy-M-d date. The month and day may have one or two digits."""
    return _to_date(
        _null_unless_matches(
            trim(text), f"{_US_DATE}|{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}"
        )
    )


def parse_order_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd or M/d/yyyy date, dropping an optional time. Surrounding spaces are invalid."""
    return _to_date(
        _null_unless_matches(
            as_column(text), f"({_US_DATE}|{_YEAR}-[0-9]{{2}}-[0-9]{{2}})( {_TIME})?"
        )
    )
