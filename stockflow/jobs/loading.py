"""Append and overwrite loads of an extract into a staged warehouse version."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockflow.functions.rules import is_placeholder
from stockflow.functions.values import zero_if_null
from stockflow.operators.filters import max_period
from stockflow.operators.frames import union_all
from stockflow.operators.numbering import assign_ids
from stockflow.operators.skew import prepare_join_side, materialize_for_planning
from stockflow.plans.admission import REPLACED, validate_for_load
from stockflow.plans.integrity import find_invalid_rows
from stockflow.schema import (
    EXTRACTS,
    MONTHLY_TABLES,
    SNAPSHOT_TABLES,
    TABLES,
    TableSpec,
)
from stockflow.session import together
from stockflow.sources.deliveries import Delivery
from stockflow.sources.files import Folder
from stockflow.sources.parsing import (
    QUARANTINE_SCHEMA,
    rejected,
    sound,
    drop_valid_line_text,
)
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    Warehouse,
    provisional_dataset_name,
    read_folders,
)

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadResult:
    """A completed load's loaded and rejected folders, and each dataset's folders after the load."""

    table: str
    loaded: list[str]
    rejected: list[str]
    datasets: dict[str, list[str]]


class DimensionValidationError(ValueError):
    """Raised when a seed dimension has invalid rows. ``offences`` lists each with its ``fault``."""

    def __init__(self, table: str, invalid_df: DataFrame, examples: list[Row]):
        super().__init__(f"{table} was refused for rows such as {examples}")
        self.offences = invalid_df


def create_tables(warehouse: Warehouse) -> StagedVersion:
    """Create a staged version with twelve empty typed tables."""
    draft = warehouse.blank_draft()
    draft.manifest.folders.update({table: [] for table in TABLES})
    return draft


def seed_dimension(draft: StagedVersion, table: str, df: DataFrame) -> LoadResult:
    """Validate typed, manually maintained rows and overwrite the dimension table with them.

    Raises :class:`DimensionValidationError` if any row violates the table's constraints, since a
    duplicate key would duplicate every fact row joined to it.
    """
    spec = TABLES[table]
    folder = draft.write(table, df.to(spec.schema))
    invalid_df = find_invalid_rows(
        read_folders(draft.spark, [folder], spec.schema), spec
    )
    if examples := invalid_df.take(3):
        raise DimensionValidationError(table, invalid_df, examples)
    _truncate(draft, table)
    return _finalize_load(draft, table, {folder: provisional_dataset_name(table)})


def replace_load(draft: StagedVersion, table: str, lines: DataFrame) -> LoadResult:
    """Truncate a table and reload it with the extract lines that pass validation."""
    _truncate(draft, table)
    return append_load(draft, table, lines)


def append_load(draft: StagedVersion, table: str, lines: DataFrame) -> LoadResult:
    """Append an extract's valid lines to a table and quarantine the rest, in a single write.

    Existing non-placeholder rows are not modified. Movements must come from a single delivery.
    """
    spec = TABLES[table]
    existing_df = draft[table] if draft.folders(table) else None
    validated_df = drop_valid_line_text(validate_for_load(lines, spec, existing_df))
    if spec.has_serial_key:
        with_ids_df = assign_ids(
            sound(validated_df), spec.key[0], _get_max_id(draft, spec), "line_no"
        )
        validated_df = union_all([with_ids_df, rejected(validated_df)])
    is_prior_month = None
    if table in MONTHLY_TABLES:
        is_prior_month = col(spec.period) < max_period(sound(lines)).scalar()
    dataset_by_folder = _write_by_dataset(draft, spec, validated_df, is_prior_month)
    if spec.placeholder and draft.folders(provisional_dataset_name(table)):
        _drop_replaced_placeholders(draft, spec, dataset_by_folder)
    return _finalize_load(draft, table, dataset_by_folder)


def load_extract(draft: StagedVersion, file_name: str, lines: DataFrame) -> LoadResult:
    """Load an extract file, overwriting snapshot tables and appending to all others."""
    table = EXTRACTS[file_name].name
    return (replace_load if table in SNAPSHOT_TABLES else append_load)(
        draft, table, lines
    )


def load_delivery(draft: StagedVersion, delivery: Delivery) -> list[LoadResult]:
    """Load all files of a delivery concurrently. Each file must target a different table."""
    if len({EXTRACTS[name].name for name in delivery}) < len(delivery):
        raise ValueError(f"two of {sorted(delivery)} feed the same table")
    load_tasks = [
        partial(load_extract, draft, name, lines) for name, lines in delivery.items()
    ]
    return together(draft.spark, *load_tasks)


def quarantined_lines(tables: Snapshot) -> DataFrame:
    """Return all quarantined lines with their rejection reasons."""
    return tables.read(QUARANTINE, QUARANTINE_SCHEMA)


def _get_target_datasets(table: str) -> dict[str, str]:
    """Map each row category to its target dataset."""
    return {
        "earlier": table,
        "real": table,
        "placeholder": provisional_dataset_name(table),
        "rejected": f"{QUARANTINE}/{table}",
    }


def _truncate(draft: StagedVersion, table: str) -> None:
    draft.manifest.folders.update({table: [], provisional_dataset_name(table): []})
    if table not in SNAPSHOT_TABLES:
        # Incremental jobs assume non-snapshot tables never lose keys, so reset their progress.
        draft.manifest.seen.clear()


def _get_max_id(draft: StagedVersion, spec: TableSpec) -> Column:
    """Return the table's maximum id, or 0 if it is empty.

    Ids increase monotonically and empty loads add no folder, so only the latest folder is read.
    """
    latest_df = read_folders(draft.spark, draft.folders(spec.name)[-1:], spec.schema)
    return zero_if_null(latest_df.agg(F.max(spec.key[0])).scalar())


def _write_by_dataset(
    draft: StagedVersion,
    spec: TableSpec,
    lines: DataFrame,
    is_prior_month: Column | None = None,
) -> dict[str, str]:
    """Write regular, placeholder and rejected rows to separate partitions.

    History tables are sorted by date so that readers can skip months they do not need. Rows
    matching ``is_prior_month`` (before the load's latest month) get their own partition, which
    current-period reports never read. Returns a mapping from each new folder to its dataset.
    """
    category = (
        when(col("fault").isNotNull(), "rejected")
        .when(is_placeholder(spec), "placeholder")
        .when(lit(False) if is_prior_month is None else is_prior_month, "earlier")
        .otherwise("real")
    )
    target = Folder(draft.spark, draft.new_folder(spec.name))
    sort_cols = ["sort", spec.period] if spec.period else ["sort"]
    sorted_df = lines.withColumn("sort", category).sortWithinPartitions(*sort_cols)
    sorted_df.write.parquet(target.path, partitionBy="sort")
    return {
        f"{target.path}/sort={name}": dataset
        for name, dataset in _get_target_datasets(spec.name).items()
        if target.exists(f"sort={name}")
    }


def _get_table_folders(dataset_by_folder: dict[str, str]) -> list[str]:
    return [
        folder
        for folder, dataset in dataset_by_folder.items()
        if not dataset.startswith(QUARANTINE)
    ]


def _drop_replaced_placeholders(
    draft: StagedVersion, spec: TableSpec, dataset_by_folder: dict[str, str]
) -> None:
    """Rewrite the provisional dataset without the placeholders that this load replaced.

    Any non-placeholder rows in it are moved permanently to the main dataset.
    """
    provisional_dataset = provisional_dataset_name(spec.name)
    existing_df = draft.with_lineage(provisional_dataset)
    incoming_df = read_folders(
        draft.spark, _get_table_folders(dataset_by_folder), existing_df.schema
    )
    replaced_keys_df = materialize_for_planning(
        incoming_df.filter(col("origin") == REPLACED).select(*spec.key)
    )
    if replaced_keys_df.isEmpty():
        return
    retained_df = existing_df.join(
        prepare_join_side(replaced_keys_df, spec.key), spec.key, "left_anti"
    )
    rewritten_folders = _write_by_dataset(
        draft, spec, retained_df.selectExpr("*", "string(NULL) AS fault")
    )
    draft.manifest.folders[provisional_dataset] = []
    _register_folders(draft, rewritten_folders)


def _register_folders(draft: StagedVersion, dataset_by_folder: dict[str, str]) -> None:
    for folder, dataset in dataset_by_folder.items():
        draft.manifest.folders.setdefault(dataset, []).append(folder)


def _finalize_load(
    draft: StagedVersion, table: str, dataset_by_folder: dict[str, str]
) -> LoadResult:
    _register_folders(draft, dataset_by_folder)
    loaded_folders = _get_table_folders(dataset_by_folder)
    quarantine_folders = [
        folder for folder in dataset_by_folder if folder not in loaded_folders
    ]
    folders = draft.manifest.folders
    datasets = {
        name: list(folders.setdefault(name, []))
        for name in _get_target_datasets(table).values()
    }
    return LoadResult(table, loaded_folders, quarantine_folders, datasets)
