"""Tests for text that is not valid UTF-8. The data is synthetic and deliberately corrupted."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from stockflow.llm.sharding import shuffle_into_shards
from stockflow.operators.frames import create_local_df
from stockflow.sources.scratch import materialize
from tests.llm.corpus import SCHEMA, generate_text

# A byte that is never valid in UTF-8, a Latin-1 letter, and a truncated multi-byte sequence.
INVALID_UTF8_BYTES = [b"\xff" * 400, b"caf\xe9", b"\xe6\x97"]
TEXT_SUFFIX = b" token=made0up0for0the0test. Released under the MIT License."
ROWS = [
    (
        n,
        generate_text(n, 40, lang).encode()
        + b" "
        + INVALID_UTF8_BYTES[n % 3]
        + TEXT_SUFFIX,
        lang,
        "web",
    )
    for n, lang in enumerate(["en", "de"] * 3)
]


@pytest.fixture(scope="module")
def broken_docs(spark):
    raw = create_local_df(spark, ROWS, SCHEMA.replace("text string", "text binary"))
    return materialize(raw.withColumn("text", col("text").cast("string")))


def test_pipeline_preserves_invalid_utf8_bytes(spark, broken_docs):
    docs = broken_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
    texts = shuffle_into_shards(docs, 2).select("doc_id", col("text").cast("binary"))
    assert sorted(texts.collect()) == [row[:2] for row in ROWS]
