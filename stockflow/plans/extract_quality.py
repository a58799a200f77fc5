"""Data quality checks on delivered extracts before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    substring,
    try_divide,
    when,
)

from stockflow.functions.rules import is_placeholder
from stockflow.functions.values import zero_if_null, sum_or_zero
from stockflow.operators.frames import create_local_df, union_all
from stockflow.operators.lookups import lookup
from stockflow.schema import (
    ARCHIVE_TABLE,
    EXTRACTS,
    MASTER_SUPPLEMENT,
    FieldKind,
    file_of,
    order_by_selectivity,
)
from stockflow.sources import parsing
from stockflow.sources.warehouse import Tables, open_tables

_APPENDED_FILES = [file_of("mcba"), file_of("sp99"), MASTER_SUPPLEMENT]
# Maps each profile metric to the field states it counts.
_PROFILED_STATES = {
    "empty_fields": [parsing.EMPTY, parsing.MISSING],
    "missing_fields": [parsing.MISSING],
    "bad_value_fields": [parsing.BAD_VALUE],
    "too_long_fields": [parsing.TOO_LONG],
}


def faulty_lines(tables: Tables) -> DataFrame:
    """Return the archived lines that cannot be loaded, with the reason and the invalid column."""
    archive_df = tables[ARCHIVE_TABLE]
    return union_all(
        parsing.rejected(parsing.parse_file(archive_df, name)) for name in EXTRACTS
    )


def profile_extract_columns(tables: Tables) -> DataFrame:
    """Count empty and invalid fields per delivered column to detect a broken export early.

    There are few distinct field state patterns, so lines are pre-aggregated by pattern before
    being expanded to one row per field.
    """
    archive_df = tables[ARCHIVE_TABLE]
    field_states_df = union_all(
        parsing.add_field_states(parsing.data_lines(archive_df, name), spec)
        for name, spec in EXTRACTS.items()
    )
    pattern_counts_df = field_states_df.groupBy(
        "delivery_no", "file_name", "states"
    ).agg(count("states").alias("lines"))
    column_positions_df = create_local_df(
        archive_df.sparkSession,
        [
            (name, position, field.name)
            for name, spec in EXTRACTS.items()
            for position, field in enumerate(spec.fields, start=1)
            if field.kind is not FieldKind.SERIAL
        ],
        "file_name string, position int, column_name string",
    )

    def count_fields(states: list[str]) -> Column:
        state_code = substring("states", col("position"), 1)
        matches = state_code.isin(
            [parsing.FIELD_STATE_CODES[state] for state in states]
        )
        return sum_or_zero(when(matches, col("lines")))

    return (
        pattern_counts_df.filter(col("lines") > 0)
        .join(column_positions_df, "file_name")
        .groupBy("delivery_no", "file_name", "column_name")
        .agg(
            F.sum("lines").alias("fields"),
            *(
                count_fields(states).alias(name)
                for name, states in _PROFILED_STATES.items()
            ),
        )
    )


def compare_deliveries(tables: Tables) -> DataFrame:
    """Compare each file with its earlier deliveries to detect truncated or re-sent files.

    Both would load without errors: a truncated snapshot erases stock, and re-sent movements are
    double-counted. ``size_ratio`` is the data line count relative to the file's previous delivery,
    and ``resent_lines`` counts the lines whose exact text appeared in any earlier delivery.
    """
    is_data = col("line_no") != parsing.HEADER_LINE_NO
    line_count = col("data_lines")
    first_delivery_no = F.min("delivery_no").over(
        Window.partitionBy("line_text", "file_name")
    )
    file_window = Window.partitionBy("file_name").orderBy("delivery_no")
    return (
        tables[ARCHIVE_TABLE]
        .filter(col("file_name").isin(*EXTRACTS))
        .groupBy("line_text", "file_name", "delivery_no")
        .agg(count_if(is_data).alias("data_lines"))
        .withColumn("resent", when(col("delivery_no") > first_delivery_no, line_count))
        .groupBy("delivery_no", "file_name")
        .agg(
            F.sum(line_count).alias("data_lines"),
            sum_or_zero("resent").alias("resent_lines"),
        )
        .select(
            "*",
            lag("delivery_no").over(file_window).alias("previous_delivery_no"),
            try_divide(line_count, lag(line_count).over(file_window)).alias(
                "size_ratio"
            ),
        )
    )


def check_primary_keys(tables: Tables) -> DataFrame:
    """Find duplicate primary keys within a file and, for appended files, against earlier rows."""
    natural_key_files = [
        name for name, spec in EXTRACTS.items() if not spec.has_serial_key
    ]
    return union_all(_find_duplicate_keys(tables, name) for name in natural_key_files)


def _find_duplicate_keys(tables: Tables, file_name: str) -> DataFrame:
    spec = EXTRACTS[file_name]
    key = order_by_selectivity(spec.key)
    valid_df = parsing.sound(parsing.parse_file(tables[ARCHIVE_TABLE], file_name))
    key_counts_df = valid_df.groupBy(*key, "delivery_no").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
    earlier_rows = lit(0).cast("long")
    if file_name in _APPENDED_FILES:
        stored_df = tables[spec.name].filter(~is_placeholder(spec))
        key_counts_df = lookup(
            key_counts_df, stored_df.withColumn("stored", lit(1)), key, "stored"
        )
        running_count = F.sum("line_count").over(
            Window.partitionBy(*key).orderBy("delivery_no")
        )
        earlier_rows = zero_if_null("stored") + running_count - col("line_count")
    return key_counts_df.select(
        "delivery_no",
        lit(file_name).alias("file_name"),
        "first_line_no",
        concat_ws("|", *spec.key).alias("key_text"),
        "line_count",
        earlier_rows.alias("earlier_rows"),
    ).filter("line_count + earlier_rows > 1")


def run_profile_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`profile_extract_columns` on the tables in ``data_dir``."""
    return profile_extract_columns(open_tables(spark, data_dir))


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_primary_keys` on the tables in ``data_dir``."""
    return check_primary_keys(open_tables(spark, data_dir))


def run_compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compare_deliveries` on the tables in ``data_dir``."""
    return compare_deliveries(open_tables(spark, data_dir))
