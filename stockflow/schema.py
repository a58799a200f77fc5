"""Schemas of the twelve warehouse tables: fields, primary keys, placeholders and foreign keys."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOCATION_KEY = ["plant_id", "warehouse_id"]
STOCK_KEY = ["plant_id", "warehouse_id", "material_id"]
PLANNING_KEY = ["warehouse_id", "material_id"]
VALUATION_KEY = ["plant_id", "material_id", "month_of_stock"]
RESERVATION_KEY = ["reservation_id", "reservation_item_id"]
STOCK_STATES = ["unrestricted", "blocked", "in_transfer", "in_transit"]

# Default values for data that the source system did not supply.
DEFAULT_WAREHOUSE = "USTK"
UNKNOWN_GROUP = "0000000"
UNKNOWN_TYPE = "0000"
UNKNOWN_DATE = datetime.date(1900, 1, 1)
DEFAULT_CATEGORY = "NOT MONO"


def order_by_selectivity(key: Sequence[str]) -> list[str]:
    """Move ``material_id`` first, as Spark sorts fastest on a high-cardinality leading column."""
    return sorted(key, key=lambda name: name != "material_id")


class FieldKind(str, Enum):
    """How a CSV field is cleaned, validated and cast."""

    CODE = "code"  # right-trimmed, a-z upper-cased, blank-padded to its width
    IDENTIFIER = "identifier"  # like a code, but not padded
    TEXT = "text"  # left unchanged
    MONTH = "month"  # a code normalized to yyyy-MM
    NUMBER = "number"
    INTEGER = "integer"
    FLAG = "flag"
    DATE = "date"
    SERIAL = (
        "serial"  # surrogate key assigned on load; the value in the file is ignored
    )


_SPARK_TYPES = {
    FieldKind.NUMBER: DoubleType(),
    FieldKind.INTEGER: LongType(),
    FieldKind.SERIAL: LongType(),
    FieldKind.FLAG: BooleanType(),
    FieldKind.DATE: DateType(),
}


@dataclass(frozen=True)
class Field:
    """A table column, mapped by position to a field of the table's CSV extract."""

    name: str
    kind: FieldKind
    width: int | None = None
    required: bool = False
    default: str | None = None

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES.get(self.kind, StringType())


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``placeholder`` holds the values that identify a placeholder row, which a real row may replace.
    ``period`` names the date or month column of a history table.
    """

    name: str
    key: list[str]
    fields: list[Field]
    placeholder: Mapping[str, object] | None = None
    period: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def has_serial_key(self) -> bool:
        return any(field.kind is FieldKind.SERIAL for field in self.fields)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``columns`` of the child table match the primary key of a parent row."""

    child: str
    parent: str
    columns: list[str]

    @property
    def name(self) -> str:
        return f"fk_{self.child}_{self.parent}"


def _fields_of_kind(kind: FieldKind, *names: str) -> list[Field]:
    return [Field(name, kind) for name in names]


_PLANT = Field("plant_id", FieldKind.CODE, 4, required=True)
_MATERIAL = Field("material_id", FieldKind.IDENTIFIER, 20, required=True)
_MONTH = Field("month_of_stock", FieldKind.MONTH, 7, required=True)
_WAREHOUSE = Field("warehouse_id", FieldKind.CODE, 4, required=True)
_DEFAULTED_WAREHOUSE = Field(
    "warehouse_id", FieldKind.CODE, 4, required=True, default=DEFAULT_WAREHOUSE
)
_OPTIONAL_WAREHOUSE = Field(
    "warehouse_id", FieldKind.CODE, 4, default=DEFAULT_WAREHOUSE
)

# Schemas of the source system's extracts, with the fields in file order.
_SPECS = [
    TableSpec(
        "zfi",
        key=["from_currency"],
        fields=[
            Field("from_currency", FieldKind.CODE, 3, required=True),
            Field("to_currency", FieldKind.CODE, 3),
            Field("valid_date", FieldKind.DATE),
            Field("exchange_rate", FieldKind.NUMBER),
        ],
    ),
    TableSpec(
        "locations",
        key=LOCATION_KEY,
        fields=[
            _PLANT,
            _WAREHOUSE,
            Field("warehouse_location", FieldKind.TEXT, 30),
            Field("warehouse_name", FieldKind.TEXT, 20),
            Field("plant_name", FieldKind.TEXT, 20),
            Field("country_code", FieldKind.CODE, 2),
            Field("country", FieldKind.TEXT, 15),
            Field("continent", FieldKind.TEXT, 15),
            Field("currency", FieldKind.CODE, 3),
            Field("project", FieldKind.TEXT, 15),
        ],
    ),
    TableSpec(
        "movement_types",
        key=["movement_type"],
        fields=[
            Field("movement_type", FieldKind.CODE, 3, required=True),
            Field("is_used_in_reservations", FieldKind.FLAG),
            Field("movement_type_group", FieldKind.TEXT, 20),
        ],
    ),
    TableSpec(
        "picps",
        key=["material_id"],
        fields=[
            Field("pic_number", FieldKind.IDENTIFIER, 40, required=True),
            _MATERIAL,
        ],
    ),
    TableSpec(
        "monos_categories",
        key=["material_id"],
        fields=[_MATERIAL, Field("monos_category", FieldKind.TEXT, 100, required=True)],
    ),
    TableSpec(
        "zmm001",
        key=["material_id"],
        fields=[
            _MATERIAL,
            Field("material_description", FieldKind.TEXT),
            Field("material_group", FieldKind.TEXT, 15, required=True),
            Field("material_group_description", FieldKind.TEXT),
            Field("unit", FieldKind.TEXT, 10),
            Field("material_type", FieldKind.CODE, 4, required=True),
            Field("created_date", FieldKind.DATE, required=True),
            Field("last_change_date", FieldKind.DATE, required=True),
        ],
        placeholder={
            "material_group": UNKNOWN_GROUP,
            "material_type": UNKNOWN_TYPE,
            "created_date": UNKNOWN_DATE,
            "last_change_date": UNKNOWN_DATE,
        },
    ),
    TableSpec(
        "sp99",
        key=VALUATION_KEY,
        fields=[
            _MATERIAL,
            Field("quantity", FieldKind.NUMBER),
            Field("unit", FieldKind.TEXT, 20),
            Field("total_euro_value", FieldKind.NUMBER),
            Field("currency", FieldKind.CODE, 3),
            _PLANT,
            _MONTH,
        ],
        placeholder=dict.fromkeys(["quantity", "unit", "total_euro_value", "currency"]),
        period="month_of_stock",
    ),
    TableSpec(
        "mb52",
        key=STOCK_KEY,
        fields=[
            _PLANT,
            _DEFAULTED_WAREHOUSE,
            _MATERIAL,
            *_fields_of_kind(FieldKind.NUMBER, *STOCK_STATES),
        ],
    ),
    TableSpec(
        "mb51",
        key=["movement_id"],
        fields=[
            Field("movement_id", FieldKind.SERIAL, required=True),
            _PLANT,
            _OPTIONAL_WAREHOUSE,
            _MATERIAL,
            Field("quantity", FieldKind.NUMBER),
            Field("movement_type", FieldKind.CODE, 3),
            *_fields_of_kind(FieldKind.DATE, "entry_date", "requisition_date"),
            Field("movement_value", FieldKind.NUMBER, required=True),
            Field("reservation_id", FieldKind.IDENTIFIER, 15),
        ],
        period="entry_date",
    ),
    TableSpec(
        "mcba",
        key=["plant_id", "material_id", "warehouse_id", "month_of_stock"],
        fields=[
            _PLANT,
            _MATERIAL,
            _DEFAULTED_WAREHOUSE,
            Field("mrp_type", FieldKind.CODE, 2),
            _MONTH,
            *_fields_of_kind(
                FieldKind.NUMBER,
                "issued_quantity",
                "received_quantity",
                "stock_quantity",
            ),
            *_fields_of_kind(
                FieldKind.NUMBER, "stock_value", "received_value", "issued_value"
            ),
        ],
        period="month_of_stock",
    ),
    TableSpec(
        "zmrp",
        key=PLANNING_KEY,
        fields=[
            _WAREHOUSE,
            Field("mrp_priority", FieldKind.TEXT, 6),
            *_fields_of_kind(FieldKind.NUMBER, "proposed_quantity", "average_price"),
            _MATERIAL,
            Field("mrp_type", FieldKind.CODE, 2),
        ],
    ),
    TableSpec(
        "zmb25",
        key=RESERVATION_KEY,
        fields=[
            _PLANT,
            _OPTIONAL_WAREHOUSE,
            Field("reservation_id", FieldKind.IDENTIFIER, 10, required=True),
            Field("reservation_item_id", FieldKind.INTEGER, required=True),
            Field("material_id", FieldKind.IDENTIFIER, 20),
            *_fields_of_kind(
                FieldKind.NUMBER, "required_quantity", "remaining_quantity"
            ),
            Field("purchase_requisition", FieldKind.TEXT, 15),
            Field("maintenance_order", FieldKind.TEXT, 15),
            Field("destination_cost_centre", FieldKind.TEXT, 10),
            Field("movement_type", FieldKind.CODE, 3),
            *_fields_of_kind(FieldKind.FLAG, "is_deleted", "is_final_issue"),
            *_fields_of_kind(
                FieldKind.DATE, "required_date", "delivery_date", "creation_date"
            ),
        ],
    ),
]

TABLES = {spec.name: spec for spec in _SPECS}

SEEDED_TABLES = ["locations", "movement_types"]
HISTORY_TABLES = ["mb51", "mcba", "sp99"]
MONTHLY_TABLES = ["mcba", "sp99"]
SNAPSHOT_TABLES = ["mb52", "zmrp", "zfi", "zmb25"]
FACT_TABLES = ["mb51", "mb52", "mcba", "zmb25"]
MATERIAL_CHILD_TABLES = [*FACT_TABLES, "zmrp"]
EXTRACTED_TABLES = [name for name in TABLES if name not in SEEDED_TABLES]

FOREIGN_KEYS = [
    ForeignKey("mb51", "movement_types", ["movement_type"]),
    *(ForeignKey(fact, "locations", LOCATION_KEY) for fact in FACT_TABLES),
    ForeignKey("locations", "zfi", ["currency"]),
    *(ForeignKey(fact, "zmm001", ["material_id"]) for fact in FACT_TABLES),
    ForeignKey("zmm001", "picps", ["material_id"]),
    ForeignKey("zmm001", "monos_categories", ["material_id"]),
    ForeignKey("mcba", "sp99", VALUATION_KEY),
    ForeignKey("mb52", "zmrp", PLANNING_KEY),
]


def file_of(table: str) -> str:
    """Return the file name of a table's regular extract."""
    return f"{table}.csv"


MASTER_SUPPLEMENT = "ZMM001-Extra.csv"

# Maps each file name that a delivery may contain to its table spec.
EXTRACTS = {file_of(name): TABLES[name] for name in EXTRACTED_TABLES}
EXTRACTS[MASTER_SUPPLEMENT] = TABLES["zmm001"]

# The archive of delivered files: one row per raw line.
ARCHIVE_TABLE = "extract_lines"
ARCHIVE_SCHEMA = (
    "delivery_no bigint, file_name string, line_no bigint, line_text string"
)
