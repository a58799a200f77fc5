"""Apply a new delivery: append to three history tables and overwrite four snapshot tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.jobs.load_log import close_delivery, load_log, count_table_rows
from stockflow.jobs.loading import LoadResult, load_delivery, load_extract
from stockflow.jobs.repair import (
    complete_scratch_warehouse,
    report_and_backfill_materials,
)
from stockflow.jobs.worklist import read_worklist
from stockflow.operators.frames import create_local_df, union_all
from stockflow.schema import (
    EXTRACTS,
    HISTORY_TABLES,
    MATERIAL_CHILD_TABLES,
    SNAPSHOT_TABLES,
    file_of,
)
from stockflow.session import run_in_parallel, release_driver_memory, together
from stockflow.sources.archive import Archive
from stockflow.sources.deliveries import (
    Delivery,
    fingerprint,
    list_present_extracts,
    read_extract,
)
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    Warehouse,
    open_tables,
    create_scratch_warehouse,
)

_log = logging.getLogger(__name__)

REFRESHED_FILES = [file_of(table) for table in (*HISTORY_TABLES, *SNAPSHOT_TABLES)]


class UnreadableSnapshotError(ValueError):
    """A snapshot has data lines but none is valid, so loading it would empty its table."""


def refresh(
    spark: SparkSession,
    extract_dir: str,
    delivery_no: int,
    root: str,
    guard_snapshots: bool = False,
    staged: Delivery | None = None,
) -> Snapshot:
    """Apply the delivery in ``extract_dir`` to the warehouse at ``root``, exactly once.

    Invalid lines are quarantined and the rest are loaded. The result is published atomically.
    After a crash, call this again: completed tables are not reloaded. A delivery number that has
    already been applied is a no-op. With ``guard_snapshots``, a snapshot with only invalid lines
    raises :class:`UnreadableSnapshotError`; the delivery can then be corrected and resubmitted.
    ``staged`` may hold extracts of this delivery that have already been read.
    """
    warehouse = Warehouse(spark, root)
    draft = warehouse.draft()
    if delivery_no in draft.manifest.deliveries:
        _log.info("delivery %d has been applied before; nothing to do", delivery_no)
        return warehouse.snapshot()
    file_names = files_to_apply(draft, delivery_no)
    results = load_with_checkpoints(
        draft, extract_dir, delivery_no, file_names, staged=staged
    )
    fully_rejected = (
        result.table for result in results if result.rejected and not result.loaded
    )
    if guard_snapshots and (
        unreadable := sorted(set(fully_rejected).intersection(SNAPSHOT_TABLES))
    ):
        raise UnreadableSnapshotError(
            f"no sound line in {', '.join(map(file_of, unreadable))}"
        )
    release_driver_memory(spark)
    published = close_delivery(draft, delivery_no, results)
    release_driver_memory(spark)
    return published


def refresh_deliveries(
    spark: SparkSession, extract_dirs: Mapping[int, str], root: str
) -> Snapshot:
    """Apply pending deliveries in order, prefetching the next while the current one is applied."""
    warehouse = Warehouse(spark, root)
    pending = sorted(set(extract_dirs) - set(warehouse.snapshot().manifest.deliveries))

    def prefetch(delivery_no: int | None) -> Delivery:
        if delivery_no is None:
            return {}
        file_names = list_present_extracts(
            spark, extract_dirs[delivery_no], REFRESHED_FILES
        )
        return run_in_parallel(
            spark,
            partial(_stage_extract, spark, extract_dirs[delivery_no], delivery_no),
            file_names,
        )

    staged: Delivery = {}
    for delivery_no, next_delivery_no in pairwise([*pending, None]):
        apply_delivery = partial(
            refresh, spark, extract_dirs[delivery_no], delivery_no, root, staged=staged
        )
        _, staged = together(spark, apply_delivery, partial(prefetch, next_delivery_no))
    return warehouse.snapshot()


def _stage_extract(
    spark: SparkSession, extract_dir: str, delivery_no: int, name: str
) -> DataFrame:
    # A valid line can only be rejected because of its key, and movements have no natural key.
    has_natural_key = not EXTRACTS[name].has_serial_key
    return read_extract(
        spark, extract_dir, delivery_no, name, text_if_sound=has_natural_key
    )


def files_to_apply(tables: Snapshot, delivery_no: int) -> list[str]:
    """List the files to load: a late delivery appends history but overwrites no newer snapshot."""
    latest_by_table = tables.manifest.newest_delivery
    replaceable = [
        table
        for table in SNAPSHOT_TABLES
        if latest_by_table.get(table, delivery_no) <= delivery_no
    ]
    return [file_of(table) for table in (*HISTORY_TABLES, *replaceable)]


def load_with_checkpoints(
    draft: StagedVersion,
    extract_dir: str,
    delivery_no: int,
    file_names: Sequence[str] = REFRESHED_FILES,
    kind: str = "delivery",
    staged: Delivery | None = None,
) -> list[LoadResult]:
    """Load extracts in parallel, writing a checkpoint for each so that a retry can skip it.

    A checkpoint is valid only for the same warehouse version, delivery, load kind and fingerprint.
    """
    spark, root = draft.spark, draft.root
    checkpoint_dir = f"_receipts/v{draft.manifest.version}-{kind}{delivery_no}"

    def load_or_resume(name: str) -> LoadResult:
        checkpoint_path = (
            f"{checkpoint_dir}/{name}-{fingerprint(spark, extract_dir, name)}.json"
        )
        if root.exists(checkpoint_path):
            _log.info("%s was loaded by an earlier attempt", name)
            result = LoadResult(**root.read_json(checkpoint_path))
            draft.manifest.folders.update(result.datasets)
        else:
            lines_df = (staged or {}).get(name) or _stage_extract(
                spark, extract_dir, delivery_no, name
            )
            result = load_extract(draft, name, lines_df)
            root.create_json(checkpoint_path, asdict(result))
        return result

    results = run_in_parallel(
        spark, load_or_resume, list_present_extracts(spark, extract_dir, file_names)
    )
    return list(results.values())


def prepare_scratch_warehouse(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = REFRESHED_FILES
) -> tuple[Warehouse, dict[int, str]]:
    """Create a scratch warehouse from ``data_dir`` and restore its deliveries as CSV folders."""
    tables = open_tables(spark, data_dir)
    archive = Archive.beside(tables, file_names)
    create_warehouse = partial(complete_scratch_warehouse, tables)
    warehouse, extract_dirs = together(spark, create_warehouse, archive.restore)
    return warehouse, extract_dirs


def run_periodic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the archived deliveries in order and return the load log per delivery and table."""
    warehouse, extract_dirs = prepare_scratch_warehouse(spark, data_dir)
    return load_log(refresh_deliveries(spark, extract_dirs, warehouse.root.path))


def run_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return the row counts visible to readers at each stage.

    The last delivery is interrupted once its movements are written (``stopped``), rerun from its
    checkpoint (``resumed``) and then submitted a second time (``replayed``).
    """
    warehouse, extract_dirs = prepare_scratch_warehouse(spark, data_dir)
    deliveries = list(extract_dirs.items())
    root = warehouse.root.path
    row_counts = []

    def record_row_counts(stage: str) -> None:
        row_counts.extend(
            (stage, *table_count)
            for table_count in count_table_rows(warehouse.snapshot()).items()
        )

    for delivery_no, extract_dir in deliveries[:-1]:
        refresh(spark, extract_dir, delivery_no, root)
    for delivery_no, extract_dir in deliveries[-1:]:
        load_with_checkpoints(
            warehouse.draft(), extract_dir, delivery_no, [file_of("mb51")]
        )
        record_row_counts("stopped")
        refresh(spark, extract_dir, delivery_no, root)
        record_row_counts("resumed")
        refresh(spark, extract_dir, delivery_no, root)
        record_row_counts("replayed")
    return create_local_df(
        spark, row_counts, "stage string, table_name string, row_count bigint"
    )


def run_worklist_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown material once, with the delivery that first put it on the worklist."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    worklists = [create_local_df(spark, [], "material_id string, delivery_no bigint")]
    archive = Archive.beside(
        tables, [file_of(table) for table in MATERIAL_CHILD_TABLES]
    )
    for delivery_no, delivery in archive.deliveries().items():
        draft = warehouse.draft()
        load_delivery(draft, delivery)
        report_and_backfill_materials(draft, delivery_no)
        worklist_df = read_worklist(draft.publish(), delivery_no)
        worklists.append(worklist_df.withColumn("delivery_no", lit(delivery_no)))
    return union_all(worklists)
