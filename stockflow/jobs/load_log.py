"""Delivery finalization and the audit log of row counts per delivery and table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockflow.jobs.loading import LoadResult
from stockflow.jobs.repair import backfill_dimensions, record_violations
from stockflow.operators.frames import count_rows, create_local_df, union_all
from stockflow.schema import MONTHLY_TABLES, TABLES
from stockflow.session import together
from stockflow.sources.warehouse import StagedVersion, Snapshot, read_folders

_LOAD_LOG = "load_log"
_MEASURES = ["loaded", "rejected", "backfilled", "final"]
_LOAD_LOG_SCHEMA = (
    "delivery_no bigint, table_name string, rows_loaded bigint, lines_rejected bigint, "
    "rows_backfilled bigint, rows_final bigint"
)


def count_table_rows(
    tables: Snapshot, table_names: Iterable[str] = TABLES
) -> dict[str, int]:
    """Return the row count of each of the given tables."""
    return count_rows({name: tables[name] for name in table_names})


def close_delivery(
    draft: StagedVersion, delivery_no: int, loads: Sequence[LoadResult]
) -> Snapshot:
    """Backfill dimensions, log the delivery and publish all its staged changes atomically."""
    pre_backfill_folders = {
        folder for table in TABLES for folder in draft.folders(table)
    }
    backfill_result, _ = together(
        draft.spark,
        lambda: backfill_dimensions(draft, delivery_no),
        lambda: _get_folder_row_counts(draft, pre_backfill_folders),
    )
    together(
        draft.spark,
        lambda: record_violations(draft, backfill_result),
        lambda: _log_delivery(draft, delivery_no, loads, pre_backfill_folders),
    )
    draft.mark_delivered(delivery_no, [load.table for load in loads])
    return draft.publish()


def _log_delivery(
    draft: StagedVersion,
    delivery_no: int,
    loads: Iterable[LoadResult],
    pre_backfill_folders: set[str],
) -> None:
    folders = {(table, "final"): set(draft.folders(table)) for table in TABLES}
    folders |= {
        (table, "backfilled"): folders[table, "final"] - pre_backfill_folders
        for table in TABLES
    }
    for load in loads:
        folders[load.table, "loaded"] = set(load.loaded)
        folders[load.table, "rejected"] = set(load.rejected)
    row_counts = _get_folder_row_counts(draft, set().union(*folders.values()))

    def sum_row_counts(table: str, measure: str) -> int:
        return sum(row_counts[folder] for folder in folders.get((table, measure), ()))

    entries = [
        (delivery_no, table, *(sum_row_counts(table, name) for name in _MEASURES))
        for table in TABLES
    ]
    draft.append(
        _LOAD_LOG, create_local_df(draft.spark, entries, _LOAD_LOG_SCHEMA).coalesce(1)
    )


def _get_folder_row_counts(draft: StagedVersion, folders: set[str]) -> dict[str, int]:
    """Return row counts per folder. Folders are immutable, so counts are cached in the manifest."""
    manifest = draft.manifest
    uncached_folders = sorted(folders - set(draft.manifest.row_counts))
    monthly_folders = {
        folder for table in MONTHLY_TABLES for folder in draft.folders(table)
    }
    row_counts = manifest.row_counts | dict.fromkeys(uncached_folders, 0)
    latest_months = manifest.newest_month | dict.fromkeys(uncached_folders, "")
    for folder, row_count, month in _compute_folder_stats(
        draft, uncached_folders, monthly_folders
    ):
        row_counts[folder], latest_months[folder] = row_count, month or ""
    manifest.row_counts = {folder: row_counts[folder] for folder in sorted(folders)}
    manifest.newest_month = {
        folder: latest_months[folder]
        for folder in sorted(monthly_folders & set(latest_months))
    }
    return manifest.row_counts


def _compute_folder_stats(
    draft: StagedVersion, folders: Sequence[str], monthly_folders: set[str]
) -> list[tuple[str, int, str | None]]:
    """Return ``(folder, row count, latest month)`` for each non-empty folder.

    The month is None outside ``monthly_folders``. Each scan uses megabytes of driver memory, so
    warehouse-managed folders are batched into two scans and identified by their unique path suffix.
    External (adopted) tables can have any layout, so each is scanned separately.
    """
    table_roots = tuple(f"{draft.root.path}/{table}/" for table in TABLES)
    managed_paths = {
        "/".join(path.split("/")[-2:]): path
        for path in folders
        if path.startswith(table_roots)
    }
    external_paths = {
        str(i): path
        for i, path in enumerate(folders)
        if not path.startswith(table_roots)
    }

    def scan_with_tag(tag_expr: str, paths: list[str]) -> DataFrame:
        month_expr = (
            "month_of_stock" if monthly_folders.issuperset(paths) else "string(NULL)"
        )
        df = read_folders(draft.spark, paths, "month_of_stock string")
        return df.selectExpr(f"{tag_expr} AS tag", f"{month_expr} AS month")

    path_suffix_expr = (
        "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
    )
    path_groups = (
        set(managed_paths.values()) & monthly_folders,
        set(managed_paths.values()) - monthly_folders,
    )
    scans = [
        scan_with_tag(path_suffix_expr, sorted(paths)) for paths in path_groups if paths
    ]
    scans += [scan_with_tag(f"'{tag}'", [path]) for tag, path in external_paths.items()]
    if not scans:
        return []
    stats_df = union_all(scans).groupBy("tag").agg(count("*"), F.max("month"))
    path_by_tag = managed_paths | external_paths
    return [
        (path_by_tag[tag], row_count, month)
        for tag, row_count, month in stats_df.collect()
    ]


def load_log(tables: Snapshot) -> DataFrame:
    """Return the loaded, rejected, backfilled and final row counts per delivery and table."""
    return tables.read(_LOAD_LOG, _LOAD_LOG_SCHEMA)
