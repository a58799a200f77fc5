"""Set operations on keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stockflow.operators.frames import union_all
from stockflow.operators.skew import prepare_join_side


def distinct_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the distinct key values, including nulls."""
    return df.select(*key_cols).distinct()


def union_keys(dfs: Iterable[DataFrame], key_cols: list[str]) -> DataFrame:
    """Return the distinct key values across all of the DataFrames."""
    return union_all(df.select(*key_cols) for df in dfs).distinct()


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return distinct ``child`` keys missing from ``parent``. Keys with a null are always orphans."""
    return distinct_keys(child, key_cols).join(
        prepare_join_side(parent, key_cols), key_cols, "left_anti"
    )
