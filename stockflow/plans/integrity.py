"""Queries that find violations of the constraints Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnan,
    length,
    lit,
    struct,
    when,
)

from stockflow.functions.calendar import is_valid_month
from stockflow.operators.frames import union_all
from stockflow.operators.skew import prepare_join_side
from stockflow.plans.admission import REPEATED_KEY, with_categories
from stockflow.schema import (
    FOREIGN_KEYS,
    TABLES,
    Field,
    ForeignKey,
    FieldKind,
    TableSpec,
    order_by_selectivity,
)
from stockflow.sources.parsing import BAD_VALUE, MISSING, TOO_LONG
from stockflow.sources.warehouse import Tables, open_tables

VIOLATION_SCHEMA = "constraint_name string, key array<string>, child_rows bigint"


def find_foreign_key_violations(
    tables: Tables,
    children: Tables | None = None,
    constraints: Iterable[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Return each orphaned foreign key with its row count, ignoring keys with a null column.

    ``children`` optionally restricts the tables and rows to check. Keys are aggregated before the
    join to the parent table, so hot keys do not cause skew.
    """
    children = tables if children is None else children
    applicable_constraints = [
        constraint for constraint in constraints if constraint.child in children
    ]
    child_dfs = {
        name: children[name]
        for name in {constraint.child for constraint in applicable_constraints}
    }

    def find_orphans(parent: str) -> DataFrame:
        key = TABLES[parent].key
        child_keys_df = union_all(
            child_dfs[constraint.child].selectExpr(
                f"'{constraint.name}' AS constraint_name",
                *(
                    f"{child_col} AS {parent_col}"
                    for child_col, parent_col in zip(
                        constraint.columns, key, strict=True
                    )
                ),
            )
            for constraint in applicable_constraints
            if constraint.parent == parent
        )
        key_counts_df = child_keys_df.dropna().groupBy("constraint_name", *key).count()
        orphans_df = key_counts_df.join(
            prepare_join_side(tables[parent], key),
            order_by_selectivity(key),
            "left_anti",
        )
        return orphans_df.select("constraint_name", array(*key).alias("key"), "count")

    parents = dict.fromkeys(constraint.parent for constraint in applicable_constraints)
    return union_all(map(find_orphans, parents)).withColumnRenamed(
        "count", "child_rows"
    )


def _constraints_referencing(parent: str) -> list[str]:
    return [
        constraint.name for constraint in FOREIGN_KEYS if constraint.parent == parent
    ]


def missing_parent_keys(violations_df: DataFrame, parent: str) -> DataFrame:
    """Return the keys missing from a parent table, once per violated constraint."""
    parent_violations_df = violations_df.filter(
        col("constraint_name").isin(_constraints_referencing(parent))
    )
    key = TABLES[parent].key
    return parent_violations_df.select(
        *(col("key")[i].alias(name) for i, name in enumerate(key))
    )


def unresolved_violations(violations_df: DataFrame, added_rows: Tables) -> DataFrame:
    """Return the violations that remain after inserting ``added_rows`` into the parent tables.

    The added rows are never broadcast: they grow with the delivery, and their array keys use over
    100 times the memory that Spark estimates.
    """
    resolved_df = union_all(
        df.select(
            explode(lit(_constraints_referencing(parent))).alias("constraint_name"),
            array(*TABLES[parent].key).alias("key"),
        )
        for parent, df in added_rows.items()
    )
    return violations_df.join(
        resolved_df.hint("merge"), ["constraint_name", "key"], "left_anti"
    )


def describe_violations(violations_df: DataFrame) -> DataFrame:
    """Format the keys of stored violations as pipe-delimited strings."""
    key_text = array_join("key", "|")
    return violations_df.select(
        "constraint_name", key_text.alias("key_text"), "child_rows"
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return every key that violates a foreign key constraint, with its child row count."""
    return describe_violations(find_foreign_key_violations(with_categories(tables)))


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the duplicate primary keys with their ``count``."""
    return df.groupBy(*spec.key).count().filter(col("count") > 1)


def _field_violation_checks(field: Field) -> Iterable[tuple[str, Column]]:
    value = col(field.name)
    if field.required:
        yield MISSING, value.isNull()
    if field.kind is FieldKind.MONTH:
        yield BAD_VALUE, ~is_valid_month(field.name)
    elif field.kind is FieldKind.NUMBER:
        yield BAD_VALUE, isnan(value - value)
    elif field.kind is FieldKind.INTEGER:
        yield BAD_VALUE, value.isNotNull() & value.try_cast("int").isNull()
    elif field.width:
        yield TOO_LONG, length(value) > field.width


def check_domains(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the typed rows violating each column's not-null, length and format rules in one pass."""
    violation_counts = [
        struct(
            lit(field.name).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(is_violated).alias("violations"),
        )
        for field in spec.fields
        for rule, is_violated in _field_violation_checks(field)
    ]
    return df.agg(array(*violation_counts).alias("counts")).select(inline("counts"))


def find_invalid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return typed rows with a duplicate key or a column rule violation, once per ``fault`` type."""
    field_errors = [
        when(is_violated, rule)
        for field in spec.fields
        for rule, is_violated in _field_violation_checks(field)
    ]
    duplicate_key_error = when(col("count") > 1, REPEATED_KEY)
    error = explode(
        array_distinct(array_compact(array(duplicate_key_error, *field_errors)))
    )
    with_counts_df = df.join(check_primary_key(df, spec), spec.key, "left")
    return with_counts_df.select(*spec.columns, error.alias("fault"))


def audit_tables(tables: Tables) -> DataFrame:
    """Validate tables that bypassed the load process against their specs.

    Returns one row per table, column and rule. The ``repeated_key`` rule has no column and counts
    the rows beyond the first for each key.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        duplicate_count = coalesce(F.sum(col("count") - 1), lit(0)).alias("violations")
        duplicates_df = check_primary_key(df, spec).agg(
            lit(REPEATED_KEY).alias("rule"), duplicate_count
        )
        violations_df = union_all([check_domains(df, spec), duplicates_df])
        return violations_df.select(lit(spec.name).alias("table_name"), "*")

    return union_all(
        audit_table(spec) for name, spec in TABLES.items() if name in tables
    )


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_foreign_keys` on the tables in ``data_dir``."""
    return check_foreign_keys(open_tables(spark, data_dir))


def run_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`audit_tables` on the tables in ``data_dir``."""
    return audit_tables(open_tables(spark, data_dir))
