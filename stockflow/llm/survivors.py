"""Select the documents retained by deduplication, allowing for null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, struct, unhex

from stockflow.llm.columns import row_hash, text_or_empty
from stockflow.operators.ordered import top_n_per_group


def document_key() -> Column:
    """Return a non-null ``document_key`` that is equal only for rows with the same id and text."""
    composite_key = concat_ws(
        ":", col("doc_id").cast("string"), sha2(text_or_empty(), 256)
    )
    return unhex(sha2(composite_key, 256)).alias("document_key")


def select_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per ``document_key`` in ``selected_keys``.

    The texts are shuffled only once, and duplicate rows are pruned map-side before that shuffle.
    """
    tiebreaker = row_hash(docs.drop("text")).alias("tie")
    keyed = docs.select(struct("*").alias("record"), document_key(), tiebreaker)
    deduplicated = top_n_per_group(keyed, ["document_key"], ["tie"], 1, "place")
    selected = deduplicated.join(
        selected_keys.select("document_key"), "document_key", "left_semi"
    )
    return selected.select("record.*")
