"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last returns documents with the input
schema. Results are materialized between stages, so an executor failure recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from tillbook.llm.columns import unpack
from tillbook.llm.languages import fit_languages, filter_by_language
from tillbook.llm.line_dedup import drop_duplicate_lines, has_content
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_documents,
    get_tokenizer_path,
)
from tillbook.llm.secret_scan import fit_secret_tagger, redact_secrets
from tillbook.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages. Texts with no letters are dropped.

    If no document is labelled, there is no training data and the result is empty.
    """
    return unpack(
        filter_by_language(_pack_columns(docs), fit_languages(docs)), text=col("text")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines. A document is dropped only if the removal leaves just whitespace and punctuation."""
    deduped_df = drop_duplicate_lines(_pack_columns(docs))
    return _unpack_with_updated_text(
        deduped_df.where((col("n_removed") == 0) | has_content(col("text"))), docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. No documents are dropped."""
    return _unpack_with_updated_text(
        redact_secrets(_pack_columns(docs), fit_secret_tagger(docs)), docs
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return chunks of token IDs with their positions in 2,048-token sequences."""
    pieces_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct so output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_with_updated_text(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    length_update = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return unpack(packed_df, text=col("text"), **length_update)
