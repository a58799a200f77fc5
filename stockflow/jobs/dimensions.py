"""Updates to the two manually maintained dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockflow.jobs.loading import seed_dimension
from stockflow.plans.integrity import find_foreign_key_violations
from stockflow.schema import FOREIGN_KEYS, SEEDED_TABLES
from stockflow.sources.warehouse import Snapshot, Tables, Warehouse


def replace_dimension(table: str, df: DataFrame, root: str) -> Snapshot:
    """Overwrite a manually maintained dimension in the warehouse at ``root`` with ``df``.

    Raises :class:`DimensionValidationError`, leaving the warehouse unchanged, if a key is
    duplicated or incomplete or a value is too long.
    """
    if table not in SEEDED_TABLES:
        raise ValueError(
            f"{table} is not kept by hand; those are {', '.join(SEEDED_TABLES)}"
        )
    draft = Warehouse(df.sparkSession, root).draft()
    seed_dimension(draft, table, df)
    return draft.publish()


def unknown_references(tables: Tables, dimension: str) -> DataFrame:
    """Return foreign keys missing from the dimension, per constraint and with their fact rows."""
    constraints = [fk for fk in FOREIGN_KEYS if fk.parent == dimension]
    return find_foreign_key_violations(tables, constraints=constraints)
