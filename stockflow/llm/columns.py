"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    to_json,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def sanitize_utf8(name: str = "text") -> Column:
    """Make a text column decodable in Python: null becomes empty and invalid UTF-8 becomes U+FFFD.

    Spark does not validate the strings it reads, and crawled data always contains invalid ones.
    """
    return coalesce(make_valid_utf8(col(name)), lit("")).alias(name)


def words(text: Column) -> Column:
    """Split a text into an array of its words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return size(words(text_or_empty())).cast("long")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns with a seed. Spark cannot hash maps or variants, so their JSON is hashed."""
    hashable_columns = (
        (
            to_json(quoted_col(name))
            if "map<" in data_type or "variant" in data_type
            else quoted_col(name)
        )
        for name, data_type in df.dtypes
    )
    return xxhash64(lit(seed), *hashable_columns)
