"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Large results such as token ids are reported as digests, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillbook.llm.languages import fit_languages, identify_languages
from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.near_duplicates import cluster_near_duplicates
from tillbook.llm.neighbours import is_finite, nearest_neighbours
from tillbook.llm.packing import pack_documents
from tillbook.llm.repetition import COUNT_COLUMNS, LIMITS, flag_repetition
from tillbook.llm.secret_scan import RULES, TAGGED, fit_secret_tagger, scan_secrets
from tillbook.llm.sentence_pieces import load_piece_model, round_trip
from tillbook.llm.sharding import assign_shards, shard_of
from tillbook.llm.url_rules import apply_url_rules
from tillbook.operators.frames import literal_rows

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
RECORD_OVERHEAD_BYTES = 16
# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def top_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top `k` neighbours by inner product for each embedding whose id is a multiple of `query_step`.

    Components are first quantized to floor(256 x), so scores are exact integers.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    neighbours = nearest_neighbours(
        vectors.where(col("vec_id") % query_step == 0), vectors, k
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it would be `kept` by deduplication."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after growing to `n_shards + 1`."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (
            coalesce(octet_length("text"), lit(0)).cast("bigint")
            + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, n_shards).withColumn(
        "grown_shard", shard_of("doc_id", n_shards + 1)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and the decoded text."""
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TAGGED)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    flagged = flag_repetition(read_documents(spark, data_dir))
    return flagged.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", *LIMITS)


def language_predictions(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Predict each document's language, with one in `n_folds` documents `held_out` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_languages(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that duplicate an earlier line, allowing up to two edits."""
    return drop_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and by which rule. Pages matching no rule are allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(pages, rules).drop("url")
