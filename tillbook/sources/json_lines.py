"""Read and write document exports as JSON Lines, preserving null values and empty arrays.

An export has up to three subfolders, all readable by any JSON Lines reader:

    form=whole/   single-page documents
    form=long/    one file per multi-page document, still on a single line
    form=pages/   optional alternative to `form=long`: one line per page

A long line is never held in memory. Its fragments are serialized in parallel and streamed to the file,
delimited by tabs. JSON treats a tab as whitespace and never allows a raw one inside a string, so the reader
can split on tabs and parse the fragments in parallel. Besides closing brackets, there are three fragment types:

    head      the document up to the opening bracket of its paged array
    entries   a chunk of that array's entries
    buyer     monthly demand only: a buyer up to the opening bracket of their orders, which are the entries

Compressed exports use gzip, except in `form=long`, because gzip files are not splittable across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    ltrim,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sha2,
    size,
    split,
    split_part,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tillbook.functions.columns import null_safe_key, is_distinct_from
from tillbook.operators.batches import Batch
from tillbook.operators.frames import union_all
from tillbook.operators.ordered import Ordered
from tillbook.schemas import DEMAND_DOCUMENTS, PAGED_COLUMN, Collection
from tillbook.sources.files import Location, ManagedFolder
from tillbook.sources.scratch import materialize

_WHOLE = "form=whole"
_LONG = "form=long"
_PAGES = "form=pages"
_WRITE_OPTIONS = {"ignoreNullFields": "false"}
_READ_OPTIONS = {"mode": "FAILFAST"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_BREAK, _CLOSE = "\t", "]}"
_PART_COLUMNS = ("document", "head", "buyer", "entries")
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_documents(
    pages_df: DataFrame,
    collection: Collection,
    folder: ManagedFolder,
    *,
    page_lines: bool = False,
    with_id: bool = True,
    compress: bool = False,
) -> None:
    """Export documents to an empty folder, evaluating them once. Each month has one line per product.

    Each line must be written by a single task. `page_lines` avoids that bottleneck by writing one line per page,
    for readers that can merge pages by key. `with_id=False` omits `_id`, for stores that generate their own.
    JSON repeats the field names in every entry, so use `compress` for large exports.
    """
    fields = [name for name in collection.columns if with_id or name != "_id"]
    if page_lines and fields != collection.columns:
        raise ValueError(
            "Pages on lines of their own need their key to be merged again."
        )
    lines = array(to_json(struct(*fields), _WRITE_OPTIONS))
    if not page_lines:
        lines = when(col(PAGED_COLUMN), _serialize_parts(collection, fields)).otherwise(
            lines
        )
    form = when(col(PAGED_COLUMN), "pages").otherwise("whole").alias("form")
    writer = pages_df.select(explode(lines), form).write.options(
        **(_GZIP_OPTIONS if compress else {})
    )
    writer.mode("append").partitionBy("form").text(str(folder))

    if not page_lines and (folder / _PAGES).exists():
        _write_long_lines(
            pages_df.sparkSession.read.text(str(folder / _PAGES)),
            collection,
            str(folder / _LONG),
        )
        folder.remove_subfolder(_PAGES)


def read_documents(spark: SparkSession, collection: Collection, path: str) -> DataFrame:
    """Read an export with its declared schema to preserve decimal and date types."""
    export = Location(spark, path)
    dfs = [
        _read_json_lines(spark, collection, export / _WHOLE).withColumn(
            PAGED_COLUMN, lit(False)
        )
    ]
    if (export / _PAGES).exists():
        dfs.append(
            _read_json_lines(spark, collection, export / _PAGES).withColumn(
                PAGED_COLUMN, lit(True)
            )
        )
    if (export / _LONG).exists():
        dfs.append(_read_long_lines(spark, collection, export / _LONG))
    return union_all(dfs)


def read_branch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of `<folder>/<export id>/<collection>.json` and assign each a unique `line_id`."""
    file_path = col("_metadata.file_path")
    lines_df = spark.read.text(f"{folder}/*/*.json").select(
        monotonically_increasing_id().alias("line_id"),
        split_part(file_path, lit("/"), lit(-2)).cast("bigint").alias("export_id"),
        regexp_extract(file_path, r"([^/]+)\.json\z", 1).alias("collection"),
        col("value").alias("doc"),
    )
    return materialize(lines_df)


def _read_json_lines(
    spark: SparkSession, collection: Collection, folder: Location
) -> DataFrame:
    return (
        spark.read.schema(collection.ddl)
        .options(**_READ_OPTIONS)
        .json([str(folder)] if folder.exists() else [])
    )


def _get_document_suffix(collection: Collection) -> str:
    return _CLOSE * (2 if collection is DEMAND_DOCUMENTS else 1)


def _serialize_parts(collection: Collection, fields: list[str]) -> Column:
    """Serialize a page as lines of `_PART_COLUMNS`. Monthly demand has one per buyer, who may span pages."""

    def to_json_prefix(document: Column, suffix: str) -> Column:
        json_text = to_json(document, _WRITE_OPTIONS)
        return left(json_text, length(json_text) - len(suffix))

    def clear_array(entry: Column, array_field: str) -> Column:
        return entry.withField(array_field, F.slice(entry[array_field], 1, 0))

    def build_line(top_array: Column, buyer: Column, entries: Column) -> Column:
        key_hash = sha2(
            to_json(null_safe_key(collection.stored.key), _WRITE_OPTIONS), 256
        )
        head = to_json_prefix(
            struct(*fields[:-1], top_array.alias(collection.array)),
            _get_document_suffix(collection),
        )
        return concat_ws(
            _BREAK,
            key_hash,
            head,
            buyer,
            btrim(to_json(entries, _WRITE_OPTIONS), lit("[]")),
        )

    if collection is not DEMAND_DOCUMENTS:
        return array(
            build_line(F.slice(collection.array, 1, 0), lit(""), col(collection.array))
        )
    product = get(collection.array, 0)
    products = array(clear_array(product, "customers"))
    buyers = product["customers"]
    lines = transform(
        buyers,
        lambda b: build_line(
            products, to_json_prefix(clear_array(b, "orders"), _CLOSE), b["orders"]
        ),
    )
    return when(size(buyers) > 0, lines).otherwise(
        array(build_line(products, lit(""), buyers))
    )


def _write_long_lines(
    serialized_df: DataFrame, collection: Collection, path: str
) -> None:
    if int(serialized_df.sparkSession.conf.get(_CONCURRENT_WRITERS_KEY)):
        raise ValueError(
            f"{_CONCURRENT_WRITERS_KEY} may reorder the pages of a line. Set it to 0."
        )
    parts_df = serialized_df.select(
        *(split("value", _BREAK)[i].alias(name) for i, name in enumerate(_PART_COLUMNS))
    )
    buyer = col("buyer")
    has_entries = col("entries") != ""
    # Empty pages sort last, so a comma precedes every non-empty page except the first.
    document_window = Window.partitionBy("document").orderBy(~has_entries, buyer)
    adjacent_buyers = {
        "earlier": lag(buyer).over(document_window),
        "later": lead(buyer).over(document_window),
    }
    text = concat_ws(
        "",
        when(isnull("earlier"), concat("head", lit(_BREAK))).when(has_entries, ","),
        when(
            (buyer != "") & is_distinct_from(buyer, "earlier"),
            concat(buyer, lit(_BREAK)),
        ),
        "entries",
        when((buyer != "") & is_distinct_from(buyer, "later"), _BREAK + _CLOSE),
        when(isnull("later"), f"{_BREAK}{_get_document_suffix(collection)}\n"),
    )
    numbered_df = parts_df.withColumns(
        {"n": row_number().over(document_window), **adjacent_buyers}
    )
    fragments_df = numbered_df.sortWithinPartitions("document", "n").select(
        "document", text
    )
    fragments_df.write.partitionBy("document").text(path, lineSep=_BREAK)


def _read_long_lines(
    spark: SparkSession, collection: Collection, folder: Location
) -> DataFrame:
    """Return one page per entries fragment, or a single empty page for a document without entries."""
    raw_df = spark.read.text(str(folder), lineSep=_BREAK, recursiveFileLookup=True)
    fragments_df = raw_df.select(
        ltrim("value", lit(",")).alias("piece"),
        # The file path is longer than most fragments, so hash it to reduce the data being sorted.
        unhex(md5("_metadata.file_path")).alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
    )
    fragment = col("piece")
    is_head = fragment.endswith("[")
    has_entries = fragment.startswith("{") & fragment.endswith("}")
    entries_df = fragments_df.where(has_entries)
    if collection is DEMAND_DOCUMENTS:
        ordered_fragments = Ordered.of(
            materialize(fragments_df), ["place"], within=["file"]
        )
        entries_df = ordered_fragments.previous(
            "buyer", when(is_head, fragment)
        ).rows.where(has_entries)
        entries_df = entries_df.withColumn(
            "piece", concat("buyer", fragment, lit(_CLOSE))
        )
        is_head &= fragment.startswith(f'{{"{collection.columns[0]}"')
    heads = Batch.of(
        materialize(fragments_df.where(is_head).select("file", fragment.alias("head")))
    )
    empty_docs_df = heads.rows.join(
        fragments_df.where(has_entries).select("file").distinct(), "file", "left_anti"
    )
    page = from_json(
        concat_ws("", "head", fragment, lit(_get_document_suffix(collection))),
        collection.schema,
        _READ_OPTIONS,
    )
    # Literal flags let Spark prune the paged branch when a query selects only unpaged documents.
    paged_df = heads.join_to(entries_df, ["file"]).withColumn(PAGED_COLUMN, lit(True))
    return union_all(
        [paged_df, empty_docs_df.withColumn(PAGED_COLUMN, lit(False))]
    ).select(inline(array(page)), PAGED_COLUMN)
