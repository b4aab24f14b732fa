"""Calendar months as display labels and as consecutive integers for date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_format, lit, month, year

from tillbook.functions.columns import ColumnOrName, as_column


def month_of(date: ColumnOrName = "date_placed") -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM").alias("month")


def month_number(date: ColumnOrName = "date_placed") -> Column:
    """Return the number of months since January 1970."""
    return ((year(date) - 1970) * 12 + month(date) - 1).alias("month_number")


def month_label(number: ColumnOrName = "month_number") -> Column:
    """Convert a month number to its yyyy-MM label."""
    return month_of(add_months(lit("1970-01-01").cast("date"), as_column(number)))
