"""Tests for CSV reading and writing. The edge-case values are synthetic."""

import csv
from itertools import product

import pytest

from tests.support import assert_same_rows, rows
from tillbook.schemas import Table
from tillbook.sources.csv_files import Dialect, read_csv, write_csv

PAIR_TABLE = Table("pair", "a string, b string")
SINGLE_LINE_VALUES = [
    " a ",
    "007",
    '"',
    '""',
    'a"b',
    '",',
    "\\",
    '\\"',
    "a,b",
    "\t",
    "#c",
    "\\N",
    " ",
    "😀",
    " ",
    "",
    None,
]
MULTILINE_VALUES = [
    *SINGLE_LINE_VALUES,
    "a\nb",
    "a\r\nb",
    "x\r",
    "\r",
    "\n",
    "\n\n",
    '",\n"',
    '\n"\n',
]


def expected_round_trip_rows(values):
    return [(a or None, b or None) for a, b in product(values, repeat=2)]


@pytest.mark.parametrize(
    "values", [SINGLE_LINE_VALUES, MULTILINE_VALUES], ids=["one_line", "with_breaks"]
)
@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["few_quotes", "all_quotes"]
)
def test_reads_single_file_across_input_splits(
    spark, tmp_path, configure, many_partitions, values, ending, quoting
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    with open(tmp_path / "pairs.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
            [("b", "a"), *product(values, repeat=2)]
        )
    assert_same_rows(
        read_csv(spark, file.name, PAIR_TABLE), expected_round_trip_rows(values)
    )


def test_write_read_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        list(product(MULTILINE_VALUES, repeat=2)), PAIR_TABLE.ddl
    )
    write_csv(df.repartition(3), str(tmp_path / "parts"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "parts"), PAIR_TABLE),
        expected_round_trip_rows(MULTILINE_VALUES),
    )


@pytest.mark.parametrize("last", ["4", "4\r\n5"])
def test_handles_mixed_line_endings_and_row_matching_header(spark, tmp_path, last):
    (tmp_path / "mixed.csv").write_bytes(f'a,b\r\n1,2\na,b\r\n\n3,"{last}"'.encode())
    assert rows(read_csv(spark, str(tmp_path / "mixed.csv"), PAIR_TABLE)) == [
        ("1", "2"),
        ("3", last),
        ("a", "b"),
    ]


def test_null_marker_is_read_as_null(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("a,b\n\\N,\\No\n")
    df = read_csv(
        spark, str(tmp_path / "dump.csv"), PAIR_TABLE, Dialect(null_text="\\N")
    )
    assert rows(df) == [(None, "\\No")]


def test_unbalanced_quote_raises_error(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,2\n3,"cut\n5,6\n')
    with pytest.raises(Exception, match="Unbalanced quote in .*open.csv, line 3"):
        read_csv(spark, str(tmp_path / "open.csv"), PAIR_TABLE).collect()


@pytest.mark.parametrize("escape", ["\\", "^"])
def test_escaped_dialect_distinguishes_null_from_empty_string(spark, tmp_path, escape):
    pairs = list(product([*MULTILINE_VALUES, "NULL", "\\n", "^N", "\0"], repeat=2))
    write_csv(
        spark.createDataFrame(pairs, PAIR_TABLE.ddl),
        str(tmp_path / "parts"),
        Dialect(escape),
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "parts"), PAIR_TABLE, Dialect(escape)), pairs
    )


def test_escaped_dialect_quotes_values_only_when_required(spark, tmp_path):
    pairs = [('24" Desk', None), ('"a"', "b,\t"), ("NULL", "")]
    write_csv(
        spark.createDataFrame(pairs, PAIR_TABLE.ddl).coalesce(1),
        str(tmp_path / "parts"),
        Dialect("\\"),
    )
    (file,) = tmp_path.glob("parts/part-*")
    assert file.read_text().splitlines() == [
        "a,b",
        r'24" Desk,\N',
        r'"\"a\"","b,\t"',
        '"NULL",',
    ]


PLAIN_RECORDS = {
    '1,24" Desk\r\n': ("1", '24" Desk'),
    '2,"two\n""lines"",\r\n"\n': ("2", 'two\n"lines",\r\n'),
    '3",4"\n': ('3"', '4"'),
    '"5\n","\n6"\r\n': ("5\n", "\n6"),
    '"Big" Desk\n': ('"Big" Desk', None),
    "7,8,9\n": ("7", "8"),
}
ESCAPED_RECORDS = {
    '1,"Big \\"Oak\\", Desk"\n': ("1", 'Big "Oak", Desk'),
    'a\\,b\\\n"c,\\0\\b\\Z\\q\\\\\n': ('a,b\n"c', "\0\b\x1aq\\"),
    'NULL,"NULL"\r\n': (None, "NULL"),
    '"a\\\n""b",c\\\r\n': ('a\n"b', "c\r"),
}
