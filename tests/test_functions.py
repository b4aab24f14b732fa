"""Tests for column expressions. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tillbook.functions import labels, money, months

SCHEMA_DDL = "name string, price decimal(6,2), day date, lines array<struct<n: int>>"


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_labels_are_null_when_required_field_is_null(spark):
    customers_df = spark.createDataFrame(
        [
            ("Ana", "Ruiz", "1 Oak St", " 4B", "Holtsville", "NY", 501),
            ("Bo", None, "2 Elm St", "  ", "Waco", None, 76701),
            (None, "Li", None, "7", None, "TX", 76701),
        ],
        """first_name string, last_name string, address1 string, address2 string,
        city string, state string, zip long""",
    )
    assert customers_df.select(
        labels.customer_name(), labels.street_line(), labels.city_line()
    ).collect() == [
        ("Ana Ruiz", "1 Oak St # 4B", "Holtsville, NY   00501"),
        (None, "2 Elm St", None),
        (None, None, None),
    ]


def test_array_sums_are_exact_and_skip_nulls(spark):
    large_amount = Decimal("1234567890123456.78")
    arrays = [[large_amount, None, Decimal("0.01")], [None], [], None]
    sums = evaluate(spark, money.array_money_sum, arrays, "array<decimal(18,2)>")
    assert sums == [large_amount + Decimal("0.01"), 0, 0, 0]


def test_month_number_converts_to_year_month_label(spark):
    dates = [date(2024, 12, 31), date(1969, 12, 1), date(987, 1, 15), None]
    actual = evaluate(
        spark,
        lambda date_col: months.month_label(months.month_number(date_col)),
        dates,
        "date",
    )
    assert actual == ["2024-12", "1969-12", "0987-01", None]
