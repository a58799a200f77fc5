"""Track stock row versions (SCD Type 2) that overwriting each snapshot would otherwise lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stockflow.functions.values import zero_if_null
from stockflow.plans.admission import select_loadable_rows
from stockflow.schema import STOCK_KEY, STOCK_STATES, TABLES, file_of
from stockflow.sources.archive import Archive
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    open_tables,
    create_scratch_warehouse,
)

_VERSIONS = "stock_versions"
# A merge reads only the latest version per key, open or closed. Older versions are append-only.
_NEWEST = f"{_VERSIONS}/newest"
_OLDER = f"{_VERSIONS}/older"
_SCHEMA = (
    "plant_id string, warehouse_id string, material_id string, version_no int, "
    "unrestricted double, blocked double, in_transfer double, in_transit double, "
    "from_delivery_no bigint, to_delivery_no bigint"
)


def merge_stock_snapshot(
    draft: StagedVersion, snapshot_df: DataFrame, delivery_no: int | None
) -> None:
    """Close the versions of changed or deleted rows and open versions for new or changed rows.

    ``delivery_no`` may be ``None`` for the first snapshot only.
    """
    delivery_no_col = lit(delivery_no).cast("long")
    latest_df = draft.read(_NEWEST, _SCHEMA)
    incoming_df = snapshot_df.select(*STOCK_KEY, struct(*STOCK_STATES).alias("counted"))
    has_version = col("version_no").isNotNull()
    current_stock = when(
        has_version & col("to_delivery_no").isNull(), struct(*STOCK_STATES)
    )
    is_changed = ~current_stock.eqNullSafe(col("counted"))
    change_columns = {
        "to_delivery_no": coalesce("to_delivery_no", when(is_changed, delivery_no_col)),
        "starts": is_changed & col("counted").isNotNull(),
    }
    merged_df = materialize(
        latest_df.join(incoming_df, STOCK_KEY, "full").withColumns(change_columns)
    )

    new_versions_df = merged_df.filter("starts").select(
        *STOCK_KEY,
        (zero_if_null("version_no") + 1).alias("version_no"),
        "counted.*",
        delivery_no_col.alias("from_delivery_no"),
        lit(None).cast("long").alias("to_delivery_no"),
    )
    draft.append(
        _OLDER, merged_df.filter(has_version & col("starts")).select(*latest_df.columns)
    )
    draft.replace(
        _NEWEST,
        merged_df.filter("NOT starts")
        .select(*latest_df.columns)
        .unionByName(new_versions_df),
    )


def stock_versions(tables: Snapshot) -> DataFrame:
    """Read every version of every stock row, with the deliveries that opened and closed it."""
    return tables.read(_VERSIONS, _SCHEMA)


def run_stock_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored stock, then each archived snapshot in order, and return all versions."""
    tables = open_tables(spark, data_dir)
    file_name = file_of("mb52")
    snapshots: dict[int | None, DataFrame] = {None: tables["mb52"]}
    for number, delivery in Archive.beside(tables, [file_name]).deliveries().items():
        if file_name in delivery:
            snapshots[number] = select_loadable_rows(
                delivery[file_name], TABLES["mb52"]
            )
    warehouse = create_scratch_warehouse(tables)
    for delivery_no, snapshot_df in snapshots.items():
        draft = warehouse.draft()
        merge_stock_snapshot(draft, snapshot_df, delivery_no)
        draft.publish()
    return stock_versions(warehouse.snapshot())
