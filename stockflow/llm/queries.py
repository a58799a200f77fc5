"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Results are audit tables with one row per document, page or piece, and hashes instead of payloads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
)

from stockflow.llm.columns import text_or_empty, word_count
from stockflow.llm.exact_dedup import find_duplicate_groups
from stockflow.llm.html_extraction import extract_main_text
from stockflow.llm.language import LanguageModel, fit_language_model, identify_language
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.mixing import plan_mix
from stockflow.llm.packing import pack_pieces, tokenize_into_pieces
from stockflow.llm.quality import evaluate_quality
from stockflow.llm.sharding import write_shards
from stockflow.llm.simhash import near_duplicates
from stockflow.operators.numbering import with_global_rank
from stockflow.sources.scratch import materialize, scratch_path

NUM_SHARDS = 16
# Which id to keep in each group of exact duplicates.
DEDUP_KEEP_STRATEGY = "largest"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
# Mean weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any filesystem that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents, write them to 16 shards, and return a manifest of their contents."""
    sharded = write_shards(
        read_table(spark, data_dir), scratch_path(spark, "shards"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    grouped = near_duplicates(read_table(spark, data_dir))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language model on the labelled documents outside the holdout split."""
    return fit_language_model(docs.filter(~held_out()))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_table(spark, data_dir)
    predictions = identify_language(docs, train_language_model(docs))
    prediction_cols = ["lang_pred", "score", "bits_per_byte"]
    return predictions.select("doc_id", held_out().alias("held_out"), *prediction_cols)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences of 4,096 tokens.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences using best-fit bin packing."""
    return build_sequence_layout(read_table(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, calibrating cutoffs per language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["stratum", "severity", "worst_rule", "cutoff"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    grouped = find_duplicate_groups(read_table(spark, data_dir), DEDUP_KEEP_STRATEGY)
    return grouped.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir))
    csv_cols = {name: array_join(name, ",") for name in ("licenses", "sentences")}
    return scanned.withColumns(csv_cols)


def build_annealing_schedules(docs: DataFrame) -> DataFrame:
    """Build source weight schedules that start equal and diverge, with means of 5, 2, 1, 5, ..."""
    sources = with_global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    mean = lit(SOURCE_WEIGHTS)[(col("rank") - 1) % len(SOURCE_WEIGHTS)]
    start = min(SOURCE_WEIGHTS)
    return sources.select(
        "source", array(lit(start), 2 * mean - start).alias("schedule")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples from each document, ordered by first position."""
    docs = read_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("words"))
    )
    mix_plan = plan_mix(
        doc_sizes, build_annealing_schedules(doc_sizes), size=col("words")
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")
