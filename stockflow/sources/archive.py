"""The archive of past deliveries: a table with one row per line of every delivered file."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, collect_set, when

from stockflow.operators.frames import create_local_df
from stockflow.schema import ARCHIVE_SCHEMA, ARCHIVE_TABLE, EXTRACTS
from stockflow.session import run_in_parallel
from stockflow.sources.deliveries import Delivery
from stockflow.sources.files import Folder
from stockflow.sources.parsing import coerce_types, data_lines
from stockflow.sources.scratch import materialize, scratch_path
from stockflow.sources.warehouse import Tables


class Archive:
    """The archived deliveries, filtered to the files that a job needs."""

    def __init__(self, lines: DataFrame, file_names: Collection[str] = EXTRACTS):
        self.lines = lines
        self.file_names = list(file_names)

    @classmethod
    def beside(cls, tables: Tables, file_names: Collection[str] = EXTRACTS) -> Archive:
        """Open the archive stored alongside the given tables."""
        return cls(tables[ARCHIVE_TABLE], file_names)

    @cached_property
    def contents(self) -> dict[int, list[str]]:
        """The selected file names present in each delivery, by delivery number in arrival order."""
        selected_file = when(col("file_name").isin(self.file_names), col("file_name"))
        delivery_rows = (
            self.lines.groupBy("delivery_no").agg(collect_set(selected_file)).collect()
        )
        return {
            delivery_no: sorted(names) for delivery_no, names in sorted(delivery_rows)
        }

    def first(self) -> Archive:
        """Return an archive of only the earliest delivery."""
        return self._only(list(self.contents)[:1])

    def newest(self) -> Archive:
        """Return an archive of only the latest delivery that contains any selected file."""
        return self._only(
            [delivery_no for delivery_no, names in self.contents.items() if names][-1:]
        )

    def _only(self, delivery_nos: list[int]) -> Archive:
        subset = Archive(
            self.lines.filter(col("delivery_no").isin(delivery_nos)), self.file_names
        )
        subset.contents = {
            delivery_no: self.contents[delivery_no] for delivery_no in delivery_nos
        }
        return subset

    def parsed(self, file_name: str) -> DataFrame:
        """Parse, validate and materialize the lines of one file across all deliveries."""
        # A file's lines are clustered in the archive, so rebalance to parallelize the parsing.
        lines_df = data_lines(self.lines, file_name).hint("rebalance")
        return materialize(coerce_types(lines_df, EXTRACTS[file_name]))

    def deliveries(self) -> dict[int, Delivery]:
        """Return the parsed deliveries by delivery number, preserving the archived line numbers."""
        parsed_dfs = run_in_parallel(
            self.lines.sparkSession, self.parsed, self.file_names
        )
        return {
            delivery_no: {
                name: parsed_dfs[name].filter(col("delivery_no") == delivery_no)
                for name in names
            }
            for delivery_no, names in self.contents.items()
        }

    def restore(self) -> dict[int, str]:
        """Write the deliveries to scratch folders as CSV extracts and return the folder paths."""
        spark = self.lines.sparkSession
        header_rows = [
            (delivery_no, name, None, ",".join(EXTRACTS[name].columns))
            for delivery_no, names in self.contents.items()
            for name in names
        ]
        output_dir = Folder(spark, scratch_path(spark, "extracts"))
        (
            data_lines(self.lines, *self.file_names)
            .unionByName(create_local_df(spark, header_rows, ARCHIVE_SCHEMA))
            .orderBy("delivery_no", "file_name", asc_nulls_first("line_no"))
            .drop("line_no")
            .write.partitionBy("delivery_no", "file_name")
            .text(output_dir.path, lineSep="\n")
        )
        folders = {
            delivery_no: f"delivery_no={delivery_no}" for delivery_no in self.contents
        }
        for delivery_no, folder in folders.items():
            output_dir.make(folder)
            for name in self.contents[delivery_no]:
                output_dir.rename(f"{folder}/file_name={name}", f"{folder}/{name}")
        return {
            delivery_no: f"{output_dir.path}/{folder}"
            for delivery_no, folder in folders.items()
        }
