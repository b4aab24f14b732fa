"""Read and write CSV files with one header line, parsing all input splits with the same grammar.

A quote opens a quoted value only at the start of a field, so `24" Desk` is plain text. Spark's `multiLine` mode
is not used: it reads each file in a single task, rewrites CRLF inside values and loses records when line
endings are mixed. Multiline records are reassembled here instead, then parsed like single-line records.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    size,
    struct,
    substring,
    transform,
    when,
)

from tillbook.operators.nesting import collect_sorted_list
from tillbook.schemas import Table
from tillbook.sources.scratch import materialize

LINES_PER_BLOCK = 1024
# Maps the character after an escape to its decoded value. Any other escaped character is taken literally.
_ESCAPE_SEQUENCES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "b": "\b", "Z": "\x1a"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Dialect:
    """CSV quoting, escaping and null rules. Quoted values may contain doubled quotes and line breaks.

    Without an `escape` character, empty fields are null. With one, as in database dumps, empty strings are
    preserved, and null is an escaped N or an unquoted NULL. Values equal to `null_text` are also null.
    """

    escape: str = ""
    null_text: str = ""

    def __post_init__(self):
        if not re.fullmatch(r'[^\w\s",]?', self.escape):
            raise ValueError(
                "The escape character must be one symbol other than the quote and the comma."
            )

    def pattern(self, template: str) -> str:
        """Build a regex from `template`, where FIELD matches a whole field and INSIDE its quoted content."""
        escape = self.escape and rf"\x{{{ord(self.escape):x}}}"
        escaped = escape and f"|{escape}."
        field = rf'(?:"INSIDE"|(?!"))(?:[^,\n{escape}]++{escaped})*+'
        content = f'(?:[^"{escape}]++|""{escaped})*+'
        return "(?s)" + template.replace("FIELD", field).replace("INSIDE", content)

    def ends_inside(self, text: Column) -> Column:
        """Check whether `text`, which starts at a record boundary, ends inside a quoted value."""
        return text.contains('"') & text.rlike(
            self.pattern(r'\A(?:FIELD[,\n])*+"INSIDE\z')
        )

    def escapes_end(self, text: Column, suffix: str) -> Column:
        """Check whether `text` ends with an odd number of escape characters followed by `suffix`."""
        if not self.escape:
            return lit(False)
        body = left(text, length(text) - len(suffix))
        is_odd = (length(body) - length(rtrim(body, lit(self.escape)))) % 2 == 1
        return text.endswith(self.escape + suffix) & is_odd

    def split(self, record: Column) -> Column:
        is_plain = ~record.contains('"') & ~record.contains(self.escape or '"')
        fields = regexp_extract_all(
            concat(record, lit(",")), lit(self.pattern(r"\G(FIELD),"))
        )
        return when(is_plain, F.split(record, ",")).otherwise(fields)

    def decode(self, field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"')
        content = substring(field, 2, length(field) - 2)
        value = when(is_quoted, _replace(content, {'""': '"'})).otherwise(field)
        if self.escape:
            value = (
                when(field.isin("NULL", f"{self.escape}N"), None)
                .when(~field.contains(self.escape), value)
                .when(
                    field.rlike(self.pattern(r'\A"INSIDE"\z')),
                    self._unescape(content, doubled='"(")'),
                )
                .otherwise(self._unescape(field, doubled="(?!)()"))
            )
        null_markers = {self.null_text} - {""} if self.escape else {self.null_text, ""}
        return when(~value.isin(*null_markers), value) if null_markers else value

    def encode(self, value: Column) -> Column:
        """Encode a value as an escaped CSV field, quoting it only when necessary."""
        escape_codes = {
            self.escape: self.escape,
            **{_ESCAPE_SEQUENCES[code]: code for code in "nrt"},
        }
        unquoted = _replace(
            value, {char: self.escape + code for char, code in escape_codes.items()}
        )
        quoted = concat(
            lit('"'), _replace(unquoted, {'"': f'{self.escape}"'}), lit('"')
        )
        needs_quotes = value.contains(",") | value.startswith('"') | (value == "NULL")
        return coalesce(when(needs_quotes, quoted), unquoted, lit(f"{self.escape}N"))

    def _unescape(self, text: Column, doubled: str) -> Column:
        """Decode escape sequences, first splitting on doubled escapes so each remaining one starts a sequence."""
        escape = rf"\x{{{ord(self.escape):x}}}"
        sequences = {
            self.escape + code: char for code, char in _ESCAPE_SEQUENCES.items()
        }

        def unescape(part: Column) -> Column:
            return regexp_replace(
                _replace(part, sequences), f"(?s){escape}(.)|{doubled}", "$1$2"
            )

        return array_join(transform(F.split(text, escape * 2), unescape), self.escape)


def write_csv(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write string columns as CSV so that every value round-trips unchanged."""
    if not dialect.escape:
        df.write.options(quoteAll=True, escape='"', **_PRESERVE_WHITESPACE_OPTIONS).csv(
            path
        )
        return
    # Spark only adds the header: encoded records contain no carriage returns, so it quotes nothing.
    records = concat_ws(",", *(dialect.encode(col(name)) for name in df.columns))
    raw_options = {
        "sep": "\t",
        "quote": "\r",
        "escapeQuotes": "false",
        "comment": "\t",
        **_PRESERVE_WHITESPACE_OPTIONS,
    }
    df.select(records.alias(",".join(df.columns))).write.options(**raw_options).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: Table,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV files or directories as strings, mapping fields to the columns of `table` by position.

    Records may end in LF or CRLF. Blank lines are skipped, missing fields are null, and extra ones ignored.
    """
    value = col("value")
    lines = spark.read.text(paths, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        (dialect.ends_inside(value) | dialect.escapes_end(value, "")).alias(
            "continues"
        ),
    )
    # Materialize because a second scan may use different splits if executors are added or removed.
    records = _split_records(materialize(lines), dialect).where(
        btrim(value, lit(" \r\n")) != ""
    )
    ends_with_crlf = value.endswith("\r\n") & ~dialect.escapes_end(value, "\r\n")
    record = left(value, length(value) - when(ends_with_crlf, 2).otherwise(1))
    # Generators stop Spark from repeating the split and decode in each expression that uses a field.
    fields = records.select(explode(array(dialect.split(record))))
    values = (
        dialect.decode(get("col", index)).alias(name)
        for index, name in enumerate(table.columns)
    )
    return fields.select(inline(array(struct(*values))))


def _split_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each non-header record's text, including its line ending. Single-line records need no shuffle."""
    if not lines.where("continues").isEmpty():
        return materialize(_split_multiline_records(lines, dialect))
    # Safe to broadcast: one row per file is no larger than the file listing Spark holds to plan the scan.
    headers = (
        lines.where("split = 0")
        .groupBy("file")
        .agg(F.min("position").alias("position"))
        .drop("file")
    )
    data_lines = lines.join(broadcast(headers), "position", "left_anti")
    return data_lines.select(concat("value", lit("\n")).alias("value"))


def _split_multiline_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Split blocks of lines into records independently, then reassemble records that span block boundaries.

    Each block is prefixed with `opening`, a placeholder for any partial field from the previous block.
    """
    block_text = concat(
        array_join(collect_sorted_list(struct("position", "value"))["value"], "\n"),
        lit("\n"),
    )
    blocks = lines.groupBy(
        "file", "split", expr(f"position DIV {LINES_PER_BLOCK}").alias("block")
    ).agg(block_text.alias("text"), count("*").alias("n_lines"))
    blocks = materialize(blocks)
    fragment_pattern = lit(dialect.pattern(r"\G((?:FIELD,)*+FIELD\n|.+)"))
    parsed = blocks.join(
        _resolve_block_boundaries(blocks, dialect), ["file", "split", "block"]
    ).select(
        *("file", "last_line", "is_first", "opening", "ends_record"),
        regexp_extract_all(concat("opening", "text"), fragment_pattern).alias("pieces"),
    )
    exploded = (
        parsed.withColumn("n_pieces", size("pieces"))
        .select("*", posexplode("pieces"))
        .drop("pieces")
    )
    fragments = exploded.withColumns(
        {
            "value": expr("if(pos = 0, substring(col, length(opening) + 1), col)"),
            "ends_record": expr("ends_record OR pos < n_pieces - 1"),
        }
    )
    is_complete = expr("ends_record AND (pos > 0 OR opening = '' AND NOT is_first)")
    return (
        fragments.where(is_complete)
        .select("value")
        .union(_reassemble_records(fragments.where(~is_complete)))
    )


def _resolve_block_boundaries(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute each block's `opening` prefix and whether it ends on a record boundary.

    Each block is parsed once per possible start state. Its final quote state is then either independent of
    the previous block's, or inherited unchanged or inverted. A file's window holds one small row per block.
    """
    prefixes = {
        "from_inside": '"',
        "from_start": "",
        "from_bare": "x" if dialect.escape else "",
    }
    end_states = (
        dialect.ends_inside(concat(lit(prefix), "text")).alias(name)
        for name, prefix in prefixes.items()
    )
    has_line_continuation = dialect.escapes_end(col("text"), "\n").alias("runs_on")
    file_window = Window.partitionBy("file").orderBy("split", "block")

    def lag_flag(name: str) -> Column:
        return lag(name, default=False).over(file_window)

    from_outside = when(lag_flag("runs_on"), col("from_bare")).otherwise(
        col("from_start")
    )
    known_state = expr(
        "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    )
    last_known_state = coalesce(
        last(known_state, ignorenulls=True).over(file_window), lit(0)
    )
    return (
        blocks.select(
            "file", "split", "block", "n_lines", has_line_continuation, *end_states
        )
        .withColumn("from_outside", from_outside)
        .withColumn(
            "flips",
            count_if(expr("from_outside AND NOT from_inside")).over(file_window),
        )
        .withColumn("is_open", (last_known_state + col("flips")) % 2 == 1)
        .select(
            *("file", "split", "block"),
            F.sum("n_lines").over(file_window).alias("last_line"),
            (row_number().over(file_window) == 1).alias("is_first"),
            when(lag_flag("is_open"), '"')
            .when(lag_flag("runs_on"), "x")
            .otherwise("")
            .alias("opening"),
            expr("NOT (is_open OR runs_on)").alias("ends_record"),
        )
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments of each record and drop each file's header.

    An unterminated value fails the read, since it would otherwise consume all subsequent records.
    """
    file_window = Window.partitionBy("file").orderBy("last_line", "pos")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    text = array_join(
        collect_sorted_list(struct("last_line", "value"))["value"], ""
    ).alias("value")
    records = (
        fragments.withColumn("record", count_if("ends_record").over(preceding_window))
        .groupBy("file", "record")
        .agg(
            text,
            bool_or("ends_record").alias("is_closed"),
            F.max("last_line").alias("end"),
        )
    )
    first_line = col("end") - regexp_count("value", lit("\n")) + 1
    parse_error = raise_error(
        format_string("Unbalanced quote in %s, line %d", "file", first_line)
    )
    validated_value = when(col("is_closed"), col("value")).otherwise(parse_error)
    return records.where("record > 0 OR NOT is_closed").select(validated_value)


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
