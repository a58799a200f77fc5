"""The warehouse: immutable Parquet folders tracked by a versioned manifest.

A job writes new folders to a :class:`StagedVersion` and publishes the next manifest. Commits are
therefore atomic, and appends never rewrite existing data. A single writer is assumed. Nothing is
ever deleted, so every earlier version stays readable.

A dataset named ``a/b`` is a section of ``a``: it can be overwritten independently and is included
when reading ``a``.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockflow.operators.frames import create_local_df
from stockflow.schema import ARCHIVE_SCHEMA, ARCHIVE_TABLE, TABLES
from stockflow.sources.files import Folder, unique_name
from stockflow.sources.scratch import scratch_path

_log = logging.getLogger(__name__)

# Report input: a :class:`Snapshot`, or any mapping of table names to DataFrames.
Tables = Mapping[str, DataFrame]

# Stored alongside a table's own columns; null for imported or seeded rows.
LINEAGE_FIELDS = [
    StructField("delivery_no", LongType()),
    StructField("line_no", LongType()),
    StructField("origin", StringType()),
]

_VERSIONS_DIR = "_versions"
SCHEMAS = {name: spec.schema for name, spec in TABLES.items()} | {
    ARCHIVE_TABLE: ARCHIVE_SCHEMA
}


def provisional_dataset_name(table: str) -> str:
    """Return the name of the table's dataset that may contain replaceable placeholder rows."""
    spec = TABLES.get(table)
    return f"{table}/provisional" if spec and spec.placeholder else table


@dataclass
class Manifest:
    """Metadata for one version: dataset folders, applied deliveries and folders processed per job.

    ``newest_delivery`` is the highest delivery number loaded into each table. ``row_counts`` caches
    the row count of each folder to avoid recounting history. ``newest_month`` records the latest
    month in each folder of the monthly history tables, so that old folders can be pruned.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    deliveries: list[int] = field(default_factory=list)
    newest_delivery: dict[str, int] = field(default_factory=dict)
    seen: dict[str, list[str]] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    newest_month: dict[str, str] = field(default_factory=dict)


# Called with the subscribed session, the warehouse root and the newly published manifest.
PublishListener = Callable[[SparkSession, str, Manifest], None]
_publish_listeners: WeakKeyDictionary[SparkSession, tuple[str, PublishListener]] = (
    WeakKeyDictionary()
)


class Snapshot(Tables):
    """A mapping of table names to DataFrames as of one version."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest
        self._opened: dict[tuple, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"there is no table {table}; found {sorted(self)}")
        return self.read(table, SCHEMAS[table])

    def __contains__(self, dataset: object) -> bool:
        return bool(self._sections(dataset))

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _sections(self, dataset: object) -> list[str]:
        names = list(self.manifest.folders)
        return [
            name for name in names if name == dataset or name.startswith(f"{dataset}/")
        ]

    def folders(self, dataset: str) -> list[str]:
        """Return a dataset's folders, in write order within each section."""
        return [
            path
            for name in self._sections(dataset)
            for path in self.manifest.folders[name]
        ]

    def read(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read a dataset, returning an empty DataFrame if it was never written."""
        return self._open(self.folders(dataset), schema)

    def _open(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the folders, reusing the DataFrame because listing a large table's files is slow."""
        cache_key = (schema, *folders)
        if cache_key not in self._opened:
            self._opened[cache_key] = read_folders(self.spark, folders, schema)
        return self._opened[cache_key]

    def recent(self, table: str, as_of: str) -> DataFrame:
        """Read a monthly table, pruning folders that end before table ``as_of``'s latest month."""
        max_months = self.manifest.newest_month
        cutoff_month = max(
            (max_months.get(path, "") for path in self.folders(as_of)), default=""
        )
        folders = [
            path
            for path in self.folders(table)
            if max_months.get(path, cutoff_month) >= cutoff_month
        ]
        return self._open(folders, SCHEMAS[table]) if table in self else self[table]

    def with_lineage(self, dataset: str) -> DataFrame:
        """Read a table or section with its lineage columns: delivery, line and change type."""
        return self.read(
            dataset,
            StructType([*TABLES[_get_table_name(dataset)].schema, *LINEAGE_FIELDS]),
        )

    def has_seen(self, job: str) -> bool:
        """Return whether ``job`` has valid incremental state for the rows it has processed."""
        return job in self.manifest.seen

    def unseen(self, table: str, job: str) -> DataFrame:
        """Return the rows appended to a table since ``job`` last marked it as processed."""
        processed_folders = set(self.manifest.seen.get(job, []))
        new_folders = [
            path for path in self.folders(table) if path not in processed_folders
        ]
        return self._open(new_folders, SCHEMAS[table])


class StagedVersion(Snapshot):
    """The next version of a warehouse, visible only to its writer until it is published."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: Manifest):
        super().__init__(spark, manifest)
        self.root = root

    def new_folder(self, dataset: str) -> str:
        return f"{self.root.path}/{dataset}/{unique_name(f'v{self.manifest.version}')}"

    def write(
        self, dataset: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Write rows to a new folder and return its path, without adding it to the manifest."""
        folder = self.new_folder(dataset)
        df.write.parquet(folder, partitionBy=partition_by)
        return folder

    def append(self, dataset: str, df: DataFrame) -> DataFrame:
        """Append rows to a dataset and return them, read back from storage."""
        folder = self.write(dataset, df)
        self.manifest.folders.setdefault(dataset, []).append(folder)
        return read_folders(self.spark, [folder], df.schema)

    def replace(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset, including all its sections, with the given rows."""
        cleared_sections = {section: [] for section in self._sections(dataset)}
        self.manifest.folders.update(
            cleared_sections | {dataset: [self.write(dataset, df)]}
        )

    def mark_seen(self, tables: Sequence[str], job: str) -> None:
        """Record that ``job`` has processed all rows currently in the tables."""
        self.manifest.seen[job] = [
            path for table in tables for path in self.folders(table)
        ]

    def mark_delivered(self, delivery_no: int, tables: Sequence[str]) -> None:
        """Record that a delivery has been applied to the given tables."""
        self.manifest.deliveries.append(delivery_no)
        latest_by_table = self.manifest.newest_delivery
        latest_by_table.update(
            {
                table: max(delivery_no, latest_by_table.get(table, delivery_no))
                for table in tables
            }
        )

    def freeze(self) -> Snapshot:
        """Return a snapshot of the staged version that is unaffected by later changes."""
        return Snapshot(self.spark, copy.deepcopy(self.manifest))

    def publish(self) -> Snapshot:
        """Commit this version. Raises ``FileExistsError`` if another writer committed first."""
        self.root.create_json(
            _manifest_name(self.manifest.version), asdict(self.manifest)
        )
        _log.info("published version %d of %s", self.manifest.version, self.root.path)
        for session, (root, listener) in list(_publish_listeners.items()):
            if (
                root == self.root.path
                and session.sparkContext is self.spark.sparkContext
            ):
                listener(session, root, copy.deepcopy(self.manifest))
        return self.freeze()


class Warehouse:
    """A versioned set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def latest_version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        manifest_files = [
            name for name in self.root.names(_VERSIONS_DIR) if name.endswith(".json")
        ]
        return max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        version = version or self.latest_version()
        if not self.root.exists(_manifest_name(version)):
            raise FileNotFoundError(
                f"no published warehouse version {version} in {self.root.path}"
            )
        return Snapshot(
            self.spark, Manifest(**self.root.read_json(_manifest_name(version)))
        )

    def follow(self, listener: PublishListener) -> None:
        """Subscribe to versions published by this process. Limited to one warehouse per session."""
        _publish_listeners[self.spark] = (self.root.path, listener)

    def draft(self) -> StagedVersion:
        """Stage a new version based on the current one."""
        manifest = self.snapshot().manifest
        manifest.version += 1
        return StagedVersion(self.spark, self.root, manifest)

    def blank_draft(self) -> StagedVersion:
        """Stage an empty version, ignoring the current contents of the warehouse."""
        return StagedVersion(self.spark, self.root, Manifest(self.latest_version() + 1))

    def draft_from(self, tables: Snapshot) -> StagedVersion:
        """Stage a shallow clone of external tables, referencing their files without copying."""
        staged = self.blank_draft()
        for dataset, folders in tables.manifest.folders.items():
            if _get_table_name(dataset) in TABLES:
                staged.manifest.folders[dataset] = list(folders)
        return staged


def remove_publish_listener(spark: SparkSession) -> None:
    """Remove the session's listener registered by :meth:`Warehouse.follow`."""
    _publish_listeners.pop(spark, None)


def _get_table_name(dataset: str) -> str:
    return dataset.split("/")[0]


def _manifest_name(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders, returning an empty DataFrame if none are given."""
    if not folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in an unversioned data directory."""
    return f"{data_dir}/{table}.parquet"


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open a warehouse, or an unversioned directory of ``<table>.parquet`` files or folders."""
    warehouse = Warehouse(spark, data_dir)
    root = warehouse.root
    if root.exists(_VERSIONS_DIR):
        return warehouse.snapshot()
    if not root.exists():
        raise FileNotFoundError(root.path)
    existing_tables = [
        table for table in SCHEMAS if root.exists(table_path(".", table))
    ]
    folders = {
        provisional_dataset_name(table): [table_path(root.path, table)]
        for table in existing_tables
    }
    return Snapshot(spark, Manifest(folders=folders))


def create_scratch_warehouse(tables: Snapshot) -> Warehouse:
    """Create a temporary warehouse from the given tables, which are never modified."""
    warehouse = Warehouse(tables.spark, scratch_path(tables.spark, "warehouse"))
    warehouse.draft_from(tables).publish()
    return warehouse
