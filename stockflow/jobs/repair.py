"""Repair referential integrity by backfilling dimensions with placeholder rows for orphan keys.

Backfills are insert-only and idempotent, and each returns the rows it inserted. Processing is
incremental: cost scales with the history appended since the last repair, not the full history.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockflow.jobs.loading import replace_load, seed_dimension
from stockflow.jobs.worklist import export_worklist
from stockflow.operators.frames import count_rows, create_local_df, union_all
from stockflow.operators.keys import find_orphan_keys
from stockflow.plans import integrity
from stockflow.plans.admission import BACKFILLED
from stockflow.plans.views import missing_materials
from stockflow.schema import (
    DEFAULT_CATEGORY,
    FOREIGN_KEYS,
    SEEDED_TABLES,
    TABLES,
    ForeignKey,
    file_of,
)
from stockflow.session import run_in_parallel, together
from stockflow.sources.archive import Archive
from stockflow.sources.scratch import materialize, scratch_path
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    Tables,
    Warehouse,
    open_tables,
    provisional_dataset_name,
    create_scratch_warehouse,
)

VIOLATIONS = "violations"

Backfill = Callable[[StagedVersion], DataFrame]

_JOB = "repair"
_APPEND_ONLY_CHILD_TABLES = ["mb51", "mcba"]
# Not a declared constraint, but a material that appears only in planning needs a master record too.
_PLANNING_MATERIAL_FK = ForeignKey("zmrp", "zmm001", ["material_id"])


@dataclass(frozen=True)
class RepairResult:
    """The foreign key violations that a repair ``found``, and the rows it ``added`` by table."""

    found: DataFrame
    added: dict[str, DataFrame]


def exclude_repaired_history(tables: Snapshot) -> Tables:
    """Return the tables without the history rows that an earlier repair has processed."""
    return ChainMap(
        {table: tables.unseen(table, _JOB) for table in _APPEND_ONLY_CHILD_TABLES},
        tables,
    )


def insert_missing(
    draft: StagedVersion, table: str, candidates_df: DataFrame, **fill_values: object
) -> DataFrame:
    """Insert a row per missing candidate key, using ``fill_values`` and null for other columns."""
    return _insert_placeholders(
        draft,
        table,
        find_orphan_keys(candidates_df, draft[table], TABLES[table].key),
        **fill_values,
    )


def _insert_placeholders(
    draft: StagedVersion, table: str, missing_keys_df: DataFrame, **fill_values: object
) -> DataFrame:
    spec = TABLES[table]
    values = {name: col(name) for name in spec.key} | fill_values
    columns = [
        lit(values.get(f.name)).cast(f.data_type).alias(f.name) for f in spec.fields
    ]
    origin = lit(BACKFILLED).alias("origin")
    return draft.append(
        provisional_dataset_name(table), missing_keys_df.select(*columns, origin)
    )


def backfill_materials(
    draft: StagedVersion, missing: DataFrame | None = None
) -> DataFrame:
    """Insert a placeholder master record for every material that is referenced but unknown."""
    if missing is None:
        missing = missing_materials(exclude_repaired_history(draft))
    return _insert_placeholders(
        draft, "zmm001", missing.dropna(), **TABLES["zmm001"].placeholder
    )


def backfill_similarity_groups(
    draft: StagedVersion, materials: DataFrame | None = None
) -> DataFrame:
    """Assign each ungrouped material its own group. ``materials`` defaults to the master."""
    materials = draft["zmm001"] if materials is None else materials
    return insert_missing(draft, "picps", materials, pic_number=col("material_id"))


def backfill_categories(
    draft: StagedVersion, materials: DataFrame | None = None
) -> DataFrame:
    """Assign the default category where none exists. ``materials`` defaults to the master."""
    materials = draft["zmm001"] if materials is None else materials
    return insert_missing(
        draft, "monos_categories", materials, monos_category=DEFAULT_CATEGORY
    )


def backfill_valuations(draft: StagedVersion) -> DataFrame:
    """Insert an empty plant valuation for each missing key that the stock history references."""
    return insert_missing(draft, "sp99", exclude_repaired_history(draft)["mcba"])


def backfill_planning(draft: StagedVersion) -> DataFrame:
    """Insert an empty planning row for every stocked warehouse and material that has none."""
    return insert_missing(draft, "zmrp", draft["mb52"])


def backfill_from_master(
    draft: StagedVersion, materials: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Backfill similarity groups and categories. ``materials`` defaults to the master."""
    backfills = {
        "picps": backfill_similarity_groups,
        "monos_categories": backfill_categories,
    }
    return run_in_parallel(
        draft.spark, lambda table: backfills[table](draft, materials), backfills
    )


def report_and_backfill_materials(
    draft: StagedVersion,
    delivery_no: int | None = None,
    missing: DataFrame | None = None,
) -> DataFrame:
    """Export the worklist before backfilling, since placeholders hide which materials are missing.

    Between deliveries, the last worklist stays current unless more materials are missing.
    """
    if missing is None:
        missing = materialize(
            missing_materials(exclude_repaired_history(draft)).dropna()
        )
    if delivery_no is not None or not missing.isEmpty():
        export_worklist(draft, missing, delivery_no)
    return backfill_materials(draft, missing)


def backfill_dimensions(
    draft: StagedVersion, delivery_no: int | None = None
) -> RepairResult:
    """Check all foreign keys, export the worklist and backfill five tables.

    The check also identifies the missing materials, valuations and planning rows, so the fact
    tables are scanned once. Those parent tables are checked and backfilled in parallel.
    """
    initial_snapshot, added = draft.freeze(), {}

    def check_foreign_keys(*parent_tables: str) -> DataFrame:
        constraints = [
            fk
            for fk in (*FOREIGN_KEYS, _PLANNING_MATERIAL_FK)
            if fk.parent in parent_tables
        ]
        return materialize(_find_violations(initial_snapshot, constraints))

    def repair_materials() -> DataFrame:
        violations_df = check_foreign_keys("zmm001")
        missing_df = violations_df.select(col("key")[0].alias("material_id"))
        materials = initial_snapshot["zmm001"].select("material_id").union(missing_df)
        added["zmm001"], added_from_master = together(
            draft.spark,
            lambda: report_and_backfill_materials(
                draft, delivery_no, missing_df.distinct()
            ),
            lambda: backfill_from_master(draft, materials),
        )
        added.update(added_from_master)
        return violations_df.filter(
            col("constraint_name") != _PLANNING_MATERIAL_FK.name
        )

    def repair_table(table: str) -> DataFrame:
        violations_df = check_foreign_keys(table)
        added[table] = _insert_placeholders(
            draft, table, integrity.missing_parent_keys(violations_df, table)
        )
        return violations_df

    other_tables = set(TABLES) - {"zmm001", "sp99", "zmrp"}
    tasks = (
        repair_materials,
        partial(repair_table, "sp99"),
        partial(repair_table, "zmrp"),
        partial(check_foreign_keys, *other_tables),
    )
    return RepairResult(
        union_all(together(draft.spark, *tasks)), dict(sorted(added.items()))
    )


def _find_violations(tables: Snapshot, constraints: list[ForeignKey]) -> DataFrame:
    """Find foreign key violations, scanning only the new rows of history tables.

    Their parent tables never lose keys, so earlier results remain valid.
    """
    violations_df = integrity.find_foreign_key_violations(
        tables, exclude_repaired_history(tables), constraints
    )
    history_fk_names = [
        fk.name
        for fk in constraints
        if fk.child in _APPEND_ONLY_CHILD_TABLES and fk.parent in SEEDED_TABLES
    ]
    # Earlier repairs leave no violations against backfilled parents, so none need carrying over.
    if not (history_fk_names and tables.has_seen(_JOB)):
        return violations_df
    previous_df = read_violations(tables).filter(
        col("constraint_name").isin(history_fk_names)
    )
    grouped = violations_df.unionByName(previous_df).groupBy("constraint_name", "key")
    return grouped.agg(F.sum("child_rows").alias("child_rows"))


def record_violations(draft: StagedVersion, result: RepairResult) -> None:
    """Recheck the foreign keys after the backfills and store the remaining violations.

    Backfills only insert rows, so a violation either existed before or comes from a new row.
    """
    new_violations_df = integrity.find_foreign_key_violations(
        draft, children=result.added
    )
    draft.replace(
        VIOLATIONS,
        integrity.unresolved_violations(result.found, result.added).union(
            new_violations_df
        ),
    )
    draft.mark_seen(_APPEND_ONLY_CHILD_TABLES, _JOB)


def repair_integrity(draft: StagedVersion) -> RepairResult:
    """Backfill the dimensions and record the violations that remain."""
    result = backfill_dimensions(draft)
    record_violations(draft, result)
    return result


def repair_warehouse(
    spark: SparkSession, root: str, dimensions: Tables | None = None
) -> Snapshot:
    """Replace any manually maintained ``dimensions``, then repair the warehouse between deliveries."""
    draft = Warehouse(spark, root).draft()
    for table, df in (dimensions or {}).items():
        seed_dimension(draft, table, df)
    repair_integrity(draft)
    return draft.publish()


def read_violations(tables: Snapshot) -> DataFrame:
    """Read the foreign key violations that the last repair could not resolve."""
    return tables.read(VIOLATIONS, integrity.VIOLATION_SCHEMA)


def adopt_tables(tables: Snapshot, root: str) -> Warehouse:
    """Create a warehouse from existing tables; absent categories come from the first delivery."""
    warehouse = Warehouse(tables.spark, root)
    draft = warehouse.draft_from(tables)
    if "monos_categories" not in tables:
        file_name = file_of("monos_categories")
        lines_df = Archive.beside(tables, [file_name]).first().parsed(file_name)
        replace_load(draft, "monos_categories", lines_df)
    draft.publish()
    return warehouse


def complete_scratch_warehouse(tables: Snapshot) -> Warehouse:
    """Create a scratch warehouse with all twelve tables."""
    return adopt_tables(tables, scratch_path(tables.spark, "warehouse"))


def _run_backfills(warehouse: Warehouse, table: str, *backfills: Backfill) -> DataFrame:
    draft = warehouse.draft()
    for backfill in backfills:
        backfill(draft)
    is_backfilled = col("origin").eqNullSafe(BACKFILLED).alias("added")
    return (
        draft.publish()
        .with_lineage(table)
        .select(*TABLES[table].columns, is_backfilled)
    )


def run_backfill_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the material master, with placeholders flagged as ``added``."""
    return _run_backfills(
        create_scratch_warehouse(open_tables(spark, data_dir)),
        "zmm001",
        backfill_materials,
    )


def run_backfill_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the material master, then backfill and return the similarity groups."""
    warehouse = create_scratch_warehouse(open_tables(spark, data_dir))
    return _run_backfills(
        warehouse, "picps", backfill_materials, backfill_similarity_groups
    )


def run_backfill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the material master, then backfill and return the categories."""
    warehouse = complete_scratch_warehouse(open_tables(spark, data_dir))
    return _run_backfills(
        warehouse, "monos_categories", backfill_materials, backfill_categories
    )


def run_backfill_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the plant valuations."""
    return _run_backfills(
        create_scratch_warehouse(open_tables(spark, data_dir)),
        "sp99",
        backfill_valuations,
    )


def run_backfill_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the planning settings."""
    return _run_backfills(
        create_scratch_warehouse(open_tables(spark, data_dir)),
        "zmrp",
        backfill_planning,
    )


def run_repair_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per foreign key, violating rows before and after the repair and parent rows added."""
    draft = complete_scratch_warehouse(open_tables(spark, data_dir)).draft()
    result = repair_integrity(draft)
    added_counts = count_rows(result.added)
    violations_by_stage = {
        "violations_before": result.found,
        "violations_after": read_violations(draft.publish()),
    }
    parent_rows_added = [
        (fk.name, added_counts.get(fk.parent, 0)) for fk in FOREIGN_KEYS
    ]
    report_df = create_local_df(
        spark, parent_rows_added, "constraint_name string, parent_rows_added bigint"
    )
    for stage, violations_df in violations_by_stage.items():
        totals_df = violations_df.groupBy("constraint_name").agg(
            F.sum("child_rows").alias(stage)
        )
        report_df = report_df.join(totals_df, "constraint_name", "left")
    return report_df.fillna(0).select(
        "constraint_name", *violations_by_stage, "parent_rows_added"
    )
