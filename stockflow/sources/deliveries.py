"""Readers for a delivery: a folder of UTF-8 CSV extracts, one per table.

An extract is either a single file or a folder of numbered part files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.operators.frames import create_local_df, union_all
from stockflow.operators.numbering import assign_row_numbers
from stockflow.schema import ARCHIVE_SCHEMA, EXTRACTS
from stockflow.session import run_in_parallel, together
from stockflow.sources.files import Folder
from stockflow.sources.parsing import coerce_types, data_lines, drop_valid_line_text
from stockflow.sources.scratch import materialize

# The parsed and validated lines of each file in a delivery, keyed by file name.
Delivery = dict[str, DataFrame]


def list_present_extracts(
    spark: SparkSession, folder: str, file_names: Iterable[str]
) -> list[str]:
    """Return the given file names that exist in the folder, matched case-sensitively."""
    delivery_dir = Folder(spark, folder)
    if not delivery_dir.exists():
        raise FileNotFoundError(delivery_dir.path)
    entries = set(delivery_dir.names())
    return [name for name in file_names if name in entries]


def fingerprint(spark: SparkSession, folder: str, file_name: str) -> str:
    """Return a hash of the extract's file metadata, which changes whenever it is replaced."""
    return hashlib.sha256(
        repr(Folder(spark, folder).files(file_name)).encode()
    ).hexdigest()[:16]


def read_delivery(
    spark: SparkSession, folder: str, delivery_no: int, file_names: Iterable[str]
) -> Delivery:
    """Read the given extracts in parallel, skipping any that are missing."""
    present_files = list_present_extracts(spark, folder, file_names)
    return run_in_parallel(
        spark,
        lambda name: read_extract(spark, folder, delivery_no, name),
        present_files,
    )


def read_extract(
    spark: SparkSession,
    folder: str,
    delivery_no: int,
    file_name: str,
    text_if_sound: bool = True,
) -> DataFrame:
    """Read an extract's numbered data lines, validated and cast according to its table spec.

    The file is split into lines before fields, so it can be read in parallel and an unclosed quote
    cannot affect subsequent lines. If ``text_if_sound`` is false, only invalid lines keep their
    ``line_text``, which halves the size of the staged copy.
    """
    parsed_df = coerce_types(
        _read_lines_with_position(spark, folder, file_name), EXTRACTS[file_name]
    )
    if not text_if_sound:
        parsed_df = drop_valid_line_text(parsed_df)
    return data_lines(_add_line_numbers(parsed_df, delivery_no, file_name), file_name)


def read_lines(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Read the raw extract lines in ``folders``, keyed by delivery number, as archive rows."""
    extract_readers = [
        partial(
            _add_line_numbers,
            _read_lines_with_position(spark, folder, file_name),
            delivery_no,
            file_name,
        )
        for delivery_no, folder in folders.items()
        for file_name in list_present_extracts(spark, folder, EXTRACTS)
    ]
    return union_all(
        [create_local_df(spark, [], ARCHIVE_SCHEMA), *together(spark, *extract_readers)]
    )


def _read_lines_with_position(
    spark: SparkSession, folder: str, file_name: str
) -> DataFrame:
    """Read each line with its input split and its position within that split."""
    return spark.read.text(f"{folder}/{file_name}", lineSep="\n").selectExpr(
        "value AS line_text",
        "length(_metadata.file_name) AS _name_length",
        "_metadata.file_name AS _part",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _row",
    )


def _add_line_numbers(placed: DataFrame, delivery_no: int, file_name: str) -> DataFrame:
    # Sort by file name length first, so that part 9 comes before part 10.
    split_key = ["_name_length", "_part", "_split_start"]
    source_cols = {
        "delivery_no": lit(delivery_no).cast("long"),
        "file_name": lit(file_name),
    }
    return assign_row_numbers(
        materialize(placed), split_key, "_row", "line_no"
    ).withColumns(source_cols)
