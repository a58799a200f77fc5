from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "record draw cell before size count bucket first position positions shard slot row identity "
    "fingerprint label document_key tie place lang_pred score secrets words lines kept length "
    "offset ids weight schedule target copies stratum severity terms a.b"
).split()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with conflicting column names and an unhashable map column."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    tags = create_map(lit("kind"), col("lang")).alias("tags")
    return documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns, tags)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
