"""Declared schemas of the input tables. All timestamps are in the store's local time."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StructType

from tillcast.functions.numbers import MONEY, QUANTITY

_OPERATION_KEY_COLUMNS = {
    "operation_id": "bigint",
    "store_id": "bigint",
    "source": "string",
}
_ROW_KEY_COLUMNS = {"row_id": "bigint", "store_id": "bigint"}

_ITEM_COLUMNS = {
    "business_date": "date",
    "sold_at": "timestamp_ntz",
    "group_id": "int",
    "quantity": QUANTITY.type,
    "line_total": MONEY.type,
    "cancelled": "boolean",
    "transferred": "boolean",
}
_DISCOUNT_COLUMNS = {
    "business_date": "date",
    "received_at": "timestamp_ntz",
    "name": "string",
    "amount": MONEY.type,
    "cancelled": "boolean",
}
_HEADER_COLUMNS = {
    "opened_at": "timestamp_ntz",
    "subtotal": MONEY.type,
    "cancelled": "boolean",
}
_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "store_id": "bigint",
    "table_name": "string",
    "row_id": "bigint",
    "version": "bigint",
    "deleted": "boolean",
    "changed_at": "timestamp_ntz",
}

COLUMNS: dict[str, dict[str, str]] = {
    "pos_operations": {
        **_OPERATION_KEY_COLUMNS,
        "business_date": "date",
        "op_type": "string",
        "cancelled": "boolean",
    },
    "pos_sales": {
        **_OPERATION_KEY_COLUMNS,
        "sale_mode_id": "bigint",
        "party_size": "int",
        "closed": "boolean",
        "closed_at": "timestamp_ntz",
    },
    "pos_payments": {
        **_OPERATION_KEY_COLUMNS,
        "amount": MONEY.type,
        "cancelled": "boolean",
    },
    "pos_tabs": {
        "tab_id": "bigint",
        "store_id": "bigint",
        "status": "string",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
    },
    "pos_items": {**_ROW_KEY_COLUMNS, **_ITEM_COLUMNS},
    "pos_discounts": {**_ROW_KEY_COLUMNS, **_DISCOUNT_COLUMNS},
    "pos_headers": {**_ROW_KEY_COLUMNS, **_HEADER_COLUMNS},
    "pos_changes": {
        **_CHANGE_COLUMNS,
        **_ITEM_COLUMNS,
        **_DISCOUNT_COLUMNS,
        **_HEADER_COLUMNS,
        "reason": "string",
    },
    "sale_modes": {"sale_mode_id": "bigint", "name": "string"},
    "holidays": {"day_text": "string", "title": "string"},
    "refresh_requests": {
        "store_id": "bigint",
        "as_of": "timestamp_ntz",
        "cause": "string",
    },
    "occupancy_samples": {
        "store_id": "bigint",
        "ts": "timestamp_ntz",
        "open_tabs": "bigint",
    },
}

# The tables that describe a POS operation, and their join key.
OPERATION_TABLES = ("pos_operations", "pos_sales", "pos_payments")
OPERATION_KEY = ["store_id", "source", "operation_id"]

# The tables whose rows belong to a store.
STORE_TABLES = (
    *OPERATION_TABLES,
    "pos_tabs",
    "pos_items",
    "pos_discounts",
    "pos_headers",
)

# The tables ingested from the POS systems.
PULLED_TABLES = (*STORE_TABLES, "pos_changes", "sale_modes")

# ID and timestamp columns that may be missing from a snapshot-only POS source.
ID_AND_TIME_COLUMNS = {
    "pos_sales": ("closed_at",),
    "pos_tabs": ("tab_id", "opened_at", "closed_at"),
    "pos_items": ("row_id", "sold_at"),
    "pos_discounts": ("row_id",),
    "pos_headers": ("row_id",),
}

# Ingestion metadata added to each row: its partition date, whether its source lacks timestamps, and the time of the
# pull that first saw it, which is null for rows that already existed at the source's initial pull.
METADATA_COLUMNS = {"day": "date", "untimed": "boolean", "first_seen": "timestamp_ntz"}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def table_path(base_dir: str, table: str) -> str:
    """Return a table's path under `base_dir`, which may be a single file or a directory."""
    return f"{base_dir}/{table}.parquet"


def ddl(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[table].items())


def lacks_timestamps(table: str, columns: Collection[str]) -> bool:
    """Return whether `columns` omits an optional timestamp column, which indicates a snapshot-only POS source."""
    return any(
        COLUMNS[table][column] == "timestamp_ntz"
        for column in {*ID_AND_TIME_COLUMNS.get(table, ())} - {*columns}
    )


def check_schema(
    table: str, actual_schema: StructType, optional_columns: Collection[str] = ()
) -> None:
    """Raise `SchemaMismatch` listing any missing required columns and type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"{column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, expected_type in COLUMNS[table].items()
        if actual_types.get(
            column, expected_type if column in optional_columns else None
        )
        != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
