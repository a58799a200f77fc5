"""All-or-nothing refresh, for when a partially loaded delivery is worse than a late one."""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.load_log import close_delivery, count_table_rows
from stockflow.jobs.loading import load_delivery
from stockflow.jobs.refresh import files_to_apply, prepare_scratch_warehouse
from stockflow.operators.frames import create_local_df, union_all
from stockflow.plans import admission
from stockflow.schema import EXTRACTS, FACT_TABLES, HISTORY_TABLES
from stockflow.sources.deliveries import Delivery, read_delivery
from stockflow.sources.parsing import QUARANTINE_SCHEMA, rejected
from stockflow.sources.warehouse import Snapshot, Warehouse

_OBJECTIONS = "objections"


@dataclass(frozen=True)
class ValidationResult:
    """Counts of the lines that block a delivery from being published, by error type."""

    faulty_lines: int = 0
    key_conflicts: int = 0
    unknown_references: int = 0

    @property
    def published(self) -> bool:
        return not any(astuple(self))


def find_validation_errors(tables: Snapshot, delivery: Delivery) -> DataFrame:
    """Find malformed lines, duplicate keys and references to unknown locations or movement types."""
    error_dfs = [create_local_df(tables.spark, [], QUARANTINE_SCHEMA)]
    for file_name, lines_df in delivery.items():
        spec = EXTRACTS[file_name]
        existing_df = tables[spec.name] if spec.name in HISTORY_TABLES else None
        error_dfs.append(
            rejected(admission.validate_for_load(lines_df, spec, existing_df))
        )
        if spec.name in FACT_TABLES:
            error_dfs.append(
                admission.find_unknown_parent_lines(lines_df, spec.name, tables)
            )
    return union_all(error_dfs)


def stored_objections(tables: Snapshot) -> DataFrame:
    """Read the validation errors from the latest submission of each rejected delivery."""
    return tables.read(_OBJECTIONS, QUARANTINE_SCHEMA)


def refresh_all_or_nothing(
    spark: SparkSession, extract_dir: str, delivery_no: int, root: str
) -> ValidationResult:
    """Apply a delivery only if every line passes validation.

    Otherwise the validation errors are stored and no table changes; the corrected delivery can be
    resubmitted under the same number.
    """
    draft = Warehouse(spark, root).draft()
    if delivery_no in draft.manifest.deliveries:
        return ValidationResult()
    delivery = read_delivery(
        spark, extract_dir, delivery_no, files_to_apply(draft, delivery_no)
    )
    errors_dataset = f"{_OBJECTIONS}/{delivery_no}"
    draft.replace(errors_dataset, find_validation_errors(draft, delivery))
    result = _summarize_errors(draft.read(errors_dataset, QUARANTINE_SCHEMA))
    if result.published:
        close_delivery(draft, delivery_no, load_delivery(draft, delivery))
    else:
        draft.publish()
    return result


def _summarize_errors(errors_df: DataFrame) -> ValidationResult:
    counts = Counter(dict(errors_df.groupBy("fault").count().collect()))
    key_conflicts = counts[admission.REPEATED_KEY] + counts[admission.KEY_EXISTS]
    unknown_references = counts[admission.UNKNOWN_PARENT]
    return ValidationResult(
        counts.total() - key_conflicts - unknown_references,
        key_conflicts,
        unknown_references,
    )


def run_refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the archived deliveries in order, reporting validation results and table row counts."""
    warehouse, extract_dirs = prepare_scratch_warehouse(spark, data_dir)
    report_rows = []
    for delivery_no, extract_dir in extract_dirs.items():
        result = refresh_all_or_nothing(
            spark, extract_dir, delivery_no, warehouse.root.path
        )
        row_counts = count_table_rows(warehouse.snapshot(), ["mb51", "mb52"])
        report_rows.append(
            (delivery_no, *astuple(result), result.published, *row_counts.values())
        )
    return create_local_df(
        spark,
        report_rows,
        "delivery_no bigint, faulty_lines bigint, key_conflicts bigint, unknown_references bigint, "
        "published boolean, movement_rows bigint, stock_rows bigint",
    )
