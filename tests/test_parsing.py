"""Test CSV parsing and validation. The malformed lines used here are synthetic."""

import csv
import io
import random

import pytest

from stockflow.operators.frames import create_local_df
from stockflow.schema import ARCHIVE_SCHEMA, TABLES, Field, FieldKind, TableSpec
from stockflow.sources.archive import Archive
from stockflow.sources.deliveries import read_delivery, read_extract
from stockflow.sources.parsing import coerce_types
from tests.building import day, write_extracts
from tests.comparing import assert_rows_equal

CASES = {
    Field("x", FieldKind.NUMBER): {
        "accepted": {
            "1.": 1.0,
            ".5": 0.5,
            "-2E+2": -200.0,
            '"+3"': 3.0,
            "1e-999": 0.0,
            "": None,
        },
        "bad_value": [
            *['"1,5"', "NaN", "Infinity", "1d", "1e999", ".", "0x1", "١"],
            *[" 1", "1 ", "1\r"],
        ],
    },
    Field("x", FieldKind.INTEGER, required=True): {
        "accepted": {"+7": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5},
        "bad_value": ["2147483648", "1.0", "1e2", "9" * 30, " "],
        "missing": ["", '""'],
    },
    Field("x", FieldKind.FLAG): {
        "accepted": {"1": True, "0": False, '""': None},
        "bad_value": ["yes", "true", "2", "01", "1 "],
    },
    Field("x", FieldKind.DATE): {
        "accepted": {
            "3/2/2021": day("2021-02-03"),
            "29.02.2020": day("2020-02-29"),
            "1-12-0001": day("0001-12-01"),
            "1582-10-10": day("1582-10-10"),
        },
        "bad_value": [
            "29/02/1900",
            "1/13/2021",
            "1/2-2021",
            "1/2/21",
            "2021-2-3",
            "1/1/0000",
        ],
    },
    Field("x", FieldKind.MONTH, 7, required=True): {
        "accepted": {"2021-01": "2021-01", "12.2020  ": "2020-12"},
        "bad_value": ["2021-13", "1.2021", "2021-01-01", "00.2021"],
        "missing": ["  "],
    },
    Field("x", FieldKind.CODE, 4, required=True, default="USTK"): {
        "accepted": {
            "w1": "W1  ",
            "abcd   ": "ABCD",
            " éß": " éß ",
            "  ": "USTK",
            "😀" * 4: "😀" * 4,
        },
        "too_long": ["abcde", " abcd", "abcd\t"],
    },
    Field("x", FieldKind.TEXT, 8): {
        "accepted": {
            '"a ""b"", c"': 'a "b", c',
            'x"y\\': 'x"y\\',
            "NULL": "NULL",
            " ": " ",
        },
        "too_long": ["12345678 "],
        "shape": ['"open', '"a"b', '"a" ', '"""', "a,b"],
    },
}


def parse(spark, spec, lines):
    return coerce_types(
        create_local_df(spark, [(line,) for line in lines], "line_text string"), spec
    )


@pytest.mark.parametrize("field", CASES, ids=lambda field: field.kind.value)
def test_accepted_and_rejected_field_formats(spark, field):
    spec = TableSpec("t", [], [Field("first", FieldKind.TEXT), field])
    cases = dict(CASES[field])
    accepted = {f",{text}": value for text, value in cases.pop("accepted").items()}
    rejected = {f",{text}": fault for fault, texts in cases.items() for text in texts}
    rows = parse(spark, spec, [*accepted, *rejected]).collect()
    assert {row.line_text: row.x for row in rows if not row.fault} == accepted
    assert {row.line_text: row.fault for row in rows if row.fault} == rejected


def test_reports_leftmost_invalid_field_and_ignores_movement_id(spark):
    lines = [
        "junk,P001,,f1,,,,,1,",
        ",,,,x,,,,,",
        ",P001,,F1,x,,,,,",
        "",
        ",P001,,F1,x",
    ]
    assert_rows_equal(
        parse(spark, TABLES["mb51"], lines).select("fault", "column_name"),
        [
            (None, None),
            ("missing", "plant_id"),
            ("bad_value", "quantity"),
            *[("shape", None)] * 2,
        ],
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a,"\\ é', k=rng.randint(1, 6))) for _ in "xyz"]
        for _ in range(300)
    ]
    rows.append(['"a",' * 50_000, "b", "c"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    spec = TableSpec("t", [], [Field(name, FieldKind.TEXT) for name in "xyz"])
    assert_rows_equal(
        parse(spark, spec, buffer.getvalue().splitlines()).select(*"xyz"), rows
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, setting, tmp_path):
    lines = [f"G,M{number}" if number % 50 else "" for number in range(2, 3000)]
    folder = write_extracts(tmp_path, {"picps.csv": lines})
    setting("spark.sql.files.maxPartitionBytes", "2000")
    extract = read_extract(spark, folder, 4, "picps.csv")
    assert_rows_equal(extract.select("line_no", "line_text"), enumerate(lines, start=2))


def test_read_delivery_requires_exact_file_names(spark, tmp_path):
    folder = write_extracts(tmp_path, {"zfi.csv": [], "MB52.csv": [], "notes.txt": []})
    assert list(read_delivery(spark, folder, 1, ["zfi.csv", "mb52.csv"])) == ["zfi.csv"]
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, f"{folder}/mistyped", 1, ["zfi.csv"])


def test_restored_file_preserves_line_order_without_header(spark):
    texts = ['G,"unclosed', "﻿G,A\r", "", "G,B"]
    lines = [(1, "picps.csv", 10 * index + 5, text) for index, text in enumerate(texts)]
    folder = Archive(create_local_df(spark, reversed(lines), ARCHIVE_SCHEMA)).restore()[
        1
    ]
    extract = read_extract(spark, folder, 1, "picps.csv")
    assert_rows_equal(extract.select("line_no", "line_text"), enumerate(texts, start=2))
