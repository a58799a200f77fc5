"""Builders for small test tables and extracts. All data, including corrupt lines, is synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow.operators.frames import create_local_df
from stockflow.schema import (
    ARCHIVE_TABLE,
    EXTRACTS,
    TABLES,
    Field,
    FieldKind,
    TableSpec,
)

_ARCHIVE_ARROW_SCHEMA = pa.schema(
    {
        "delivery_no": "int64",
        "file_name": "string",
        "line_no": "int64",
        "line_text": "string",
    }
)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def table(spark: SparkSession, name: str, columns: str = "", *rows: tuple) -> DataFrame:
    """Build a table from a subset of columns; location defaults to P001 W001, the rest to null."""
    defaults = {"plant_id": "P001", "warehouse_id": "W001"}
    records = [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]
    spec = TABLES[name]
    return create_local_df(
        spark, [[r.get(c) for c in spec.columns] for r in records], spec.schema
    )


def tables(spark: SparkSession, **table_data: tuple) -> dict[str, DataFrame]:
    """Build all twelve tables, each empty unless its columns and rows are provided."""
    return {name: table(spark, name, *table_data.get(name, ())) for name in TABLES}


def write_extracts(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write a delivery folder in which each file has a header followed by the given lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(f"{line}\n" for line in ["header", *lines]).encode()
        )
    return str(folder)


def write_tables(folder: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write the archive and all tables as Parquet, except the categories, which ship as a file."""
    schemas = {name: to_arrow_schema(spec.schema) for name, spec in TABLES.items()}
    del schemas["monos_categories"]
    for name, schema in (schemas | {ARCHIVE_TABLE: _ARCHIVE_ARROW_SCHEMA}).items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


_WORDS = "Bolt bolt nut steel Ø8 ø8 ÉCROU écrou left M6 耐熱 seal, pump".split()
_COLUMN_VALUES = {
    "plant_id": ["P001"] * 4 + ["P002", "P003", "P9  "],
    "warehouse_id": ["W001"] * 4 + ["W002", "USTK", "W3  "],
    "material_id": ["F1"] * 14
    + "f1 F10 F2 4 04 40 41 42 6É 61 62 63 9Z 91 92 Z|1 😀".split(),
    "movement_type": "101 101 101 102 201 202 261 262 561 999 777".split(),
    "month_of_stock": [
        f"{year}-{month:02d}" for year in (2019, 2020) for month in range(1, 13)
    ][9:]
    + ["2019-13", "12.2019"],
    "reservation_id": [str(number * 7) for number in range(1, 60)],
    "reservation_item_id": list(range(1, 13)),
    "maintenance_order": [f"D{number}" for number in range(150)] + [None] * 300,
    "purchase_requisition": [f"D{number}" for number in range(200)] + [None] * 900,
    "pic_number": ["G1", "G1", "G2", "F2"],
    "currency": ["EUR", "EUR", "PLN", "USD", "XXX"],
    "from_currency": ["EUR", "PLN", "USD"],
    "exchange_rate": [1.0, 0.25, 2.0],
    "country_code": ["PT", "PT", "PT", "PL"],
    "material_group": ["tools", "parts", "0000000"],
    "is_used_in_reservations": [True, True, False],
}
_ROW_COUNTS = {
    "mb51": 900,
    "mcba": 900,
    "sp99": 400,
    "zmb25": 500,
    "mb52": 160,
    "zmrp": 40,
}


def _random_value(rng: random.Random, field: Field) -> object:
    if not field.required and rng.random() < 0.1:
        return None
    if field.name in _COLUMN_VALUES:
        return rng.choice(_COLUMN_VALUES[field.name])
    if field.name == "material_description":
        return rng.choice([" ", "  "]).join(rng.sample(_WORDS, rng.randint(4, 11)))
    return {
        FieldKind.NUMBER: rng.choice(
            [0.0, 0.25, 1.0, 1.0, 4.0, 4.0, 9.5, 120.0, -1.0, -4.0]
        ),
        FieldKind.FLAG: rng.random() < 0.15,
        FieldKind.DATE: day("2017-11-20")
        + datetime.timedelta(days=45 * rng.randint(0, 26)),
    }.get(field.kind, rng.choice(["AA", "BB"]))


def _row(rng: random.Random, spec: TableSpec) -> dict:
    row = {field.name: _random_value(rng, field) for field in spec.fields}
    return (
        row | dict(spec.placeholder) if spec.placeholder and rng.random() < 0.2 else row
    )


def _format_csv_field(rng: random.Random, value: object) -> str:
    if rng.random() < 0.015:
        return rng.choice(
            ['"open', "a,b", "NaN", "31/02/2021", "x" * 101, "", "  ", '"a"b', "1\r"]
        )
    if isinstance(value, datetime.date):
        return value.strftime(
            rng.choice(["%d/%m/%Y", "%d.%m.%Y", "%d-%m-%Y", "%Y-%m-%d"])
        )
    text = (
        "" if value is None else str(int(value) if isinstance(value, bool) else value)
    )
    if isinstance(value, str):
        text = rng.choice([text, text, text.lower(), f"{text} "])
    return f'"{text}"' if "," in text or rng.random() < 0.1 else text


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, orphan keys, one hot material and four dirty deliveries.

    Some files are missing or header-only, some have no header, and line numbers have gaps.
    """
    rng = random.Random(seed)
    table_rows = {}
    for name, spec in TABLES.items():
        rows = (_row(rng, spec) for _ in range(_ROW_COUNTS.get(name, 30)))
        table_rows[name] = list(
            {repr([row[c] for c in spec.key]): row for row in rows}.values()
        )
    ids = rng.sample(range(1, 5000), _ROW_COUNTS["mb51"])
    table_rows["mb51"] = [
        _row(rng, TABLES["mb51"]) | {"movement_id": number} for number in ids
    ]

    missing_files = {(2, "zmrp.csv"), (5, "mb51.csv"), (9, "mb52.csv"), (9, "zfi.csv")}
    header_only = {(3, "mb52.csv"), (5, "mcba.csv")}
    lines = [(2, "MB51.csv", 2, "a file with another name does not count")]
    for delivery_no in (2, 3, 5, 9):
        for name, spec in EXTRACTS.items():
            if (delivery_no, name) in header_only:
                lines.append((delivery_no, name, 1, "header"))
            elif (delivery_no, name) not in missing_files:
                for line_no in rng.sample(range(1, 50), 30):
                    text = ",".join(
                        _format_csv_field(rng, value)
                        for value in _row(rng, spec).values()
                    )
                    lines.append((delivery_no, name, line_no, text))
    archive = [
        dict(zip(_ARCHIVE_ARROW_SCHEMA.names, line, strict=True)) for line in lines
    ]
    return table_rows | {ARCHIVE_TABLE: archive}
