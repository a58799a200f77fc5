"""Expose a warehouse's tables and views to SQL clients and keep them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from stockflow.operators.frames import union_all
from stockflow.plans.views import VIEWS, publish_views
from stockflow.schema import TABLES
from stockflow.sources.warehouse import Manifest, Snapshot, Warehouse, open_tables


def open_warehouse(spark: SparkSession, root: str) -> Snapshot:
    """Register the tables and views of a warehouse, or of a plain folder, as temporary views.

    No table is read until it is queried. The views are re-registered whenever a job in this process
    publishes to the warehouse. To see what another process has published, call this again.
    """
    tables = open_tables(spark, root)
    _register_views(spark, root, tables.manifest)
    return tables


def _register_views(spark: SparkSession, root: str, manifest: Manifest) -> None:
    tables = Snapshot(spark, manifest)
    publish_views(tables)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    Warehouse(spark, root).follow(_register_views)


def describe_columns(spark: SparkSession) -> DataFrame:
    """Return the SQL schema and row and null counts for the twelve tables and nine views."""

    def describe(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {name}")
        column_stats = [
            f"named_struct('column_name', '{column}', 'column_position', {position}, "
            f"'data_type', '{data_type}', 'row_count', count(*), "
            f"'null_values', count(*) - count({column}))"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").select(
            lit(name).alias("object_name"),
            lit("view" if name in VIEWS else "table").alias("object_kind"),
            inline("columns"),
        )

    return union_all(map(describe, [*TABLES, *VIEWS]))
