"""Helpers for creating, combining and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Label = TypeVar("Label")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows(dfs: Mapping[Label, DataFrame]) -> dict[Label, int]:
    """Return the row count of each DataFrame, computed in a single query."""
    if not dfs:
        return {}
    tagged = union_all(
        df.selectExpr(f"{index} AS at") for index, df in enumerate(dfs.values())
    )
    counts = dict(tagged.groupBy("at").count().collect())
    return {label: counts.get(index, 0) for index, label in enumerate(dfs)}
