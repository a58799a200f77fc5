"""Load validation: decide which delivered lines can be loaded and record why others are rejected."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)

from stockflow.functions.rules import is_placeholder
from stockflow.operators.frames import union_all
from stockflow.operators.keys import distinct_keys
from stockflow.operators.skew import prepare_join_side, join_summary
from stockflow.schema import (
    EXTRACTS,
    FOREIGN_KEYS,
    SEEDED_TABLES,
    TableSpec,
    file_of,
    order_by_selectivity,
)
from stockflow.sources.archive import Archive
from stockflow.sources.parsing import QUARANTINE_COLUMNS, sound
from stockflow.sources.warehouse import Tables

# Fault codes for well-formed lines that violate a key constraint.
REPEATED_KEY = "repeated_key"
KEY_EXISTS = "key_exists"
UNKNOWN_PARENT = "unknown_parent"

# Values of the ``origin`` column, which records how a row entered its table.
STORED = "stored"
ADDED = "added"
REPLACED = "replaced"
BACKFILLED = "backfilled"


def validate_for_load(
    lines: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Set ``fault`` on well-formed lines that have a key conflict, and add an ``origin`` column.

    The earliest well-formed line per key is loaded, unless the key is already in ``existing_df``,
    the table's current contents. An existing placeholder is not a conflict: the line replaces it.
    """
    if spec.has_serial_key:
        return lines.withColumn("origin", lit(ADDED))

    lines = lines.withColumn("_arrival", struct("delivery_no", "line_no"))
    conflicting_keys = _find_conflicting_keys(sound(lines), spec, existing_df)
    conflict_reason = when(col("_arrival") > col("_first"), REPEATED_KEY).when(
        ~col("_replaceable"), KEY_EXISTS
    )
    validation_columns = {
        "fault": coalesce("fault", conflict_reason),
        "origin": when(col("_replaceable"), REPLACED).otherwise(ADDED),
    }
    validated_df = join_summary(lines, conflicting_keys, spec.key, "left").withColumns(
        validation_columns
    )
    return validated_df.drop("_arrival", "_first", "_replaceable")


def _find_conflicting_keys(
    lines: DataFrame, spec: TableSpec, existing_df: DataFrame | None
) -> DataFrame:
    """Return duplicate keys with their earliest line and whether an existing row is replaceable."""
    key = order_by_selectivity(spec.key)
    key_dfs = [
        lines.selectExpr(*key, "_arrival", "CAST(NULL AS BOOLEAN) AS _replaceable")
    ]
    if existing_df is not None:
        if spec.period:
            existing_df = existing_df.filter(
                col(spec.period) >= lines.agg(F.min(spec.period)).scalar()
            )
        # A delivery is much smaller than the existing table, so Spark can often avoid shuffling the table.
        matched_df = existing_df.join(
            prepare_join_side(distinct_keys(lines, key), key), key, "left_semi"
        )
        key_dfs.append(
            matched_df.select(*key, is_placeholder(spec).alias("_replaceable"))
        )
    grouped_by_key = union_all(key_dfs).groupBy(*key)
    summary_df = grouped_by_key.agg(
        F.min("_arrival").alias("_first"),
        bool_and("_replaceable").alias("_replaceable"),
        count("*").alias("_claims"),
    )
    return summary_df.filter(col("_claims") > 1).drop("_claims")


def select_loadable_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid, deduplicated rows that parsed lines would load into an empty table."""
    return sound(validate_for_load(lines, spec)).select(*spec.columns)


def find_unknown_parent_lines(
    parsed_df: DataFrame, table_name: str, tables: Tables
) -> DataFrame:
    """Return each well-formed fact line with an unknown location or movement type, once per line.

    Both dimensions are maintained manually, so a backfill cannot resolve these violations.
    """
    lines = sound(parsed_df)
    violations = []
    for constraint in FOREIGN_KEYS:
        if constraint.child == table_name and constraint.parent in SEEDED_TABLES:
            fk_columns = constraint.columns
            match_flag = constraint.name
            parent_keys = tables[constraint.parent].select(
                *fk_columns, lit(True).alias(match_flag)
            )
            lines = lines.join(parent_keys, fk_columns, "left")
            has_complete_key = size(array_compact(array(*fk_columns))) == len(
                fk_columns
            )
            violations.append(
                when(has_complete_key & col(match_flag).isNull(), ",".join(fk_columns))
            )
    validation_columns = {
        "fault": lit(UNKNOWN_PARENT),
        "column_name": coalesce(*violations),
    }
    return (
        lines.withColumns(validation_columns)
        .dropna(subset="column_name")
        .select(*QUARANTINE_COLUMNS)
    )


def with_categories(tables: Tables) -> Tables:
    """Return the tables with ``monos_categories``, read from the first delivery if missing."""
    if "monos_categories" in tables:
        return tables
    file_name = file_of("monos_categories")
    parsed_df = Archive.beside(tables, [file_name]).first().parsed(file_name)
    return ChainMap(
        {"monos_categories": select_loadable_rows(parsed_df, EXTRACTS[file_name])},
        tables,
    )
