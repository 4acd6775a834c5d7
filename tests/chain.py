"""Test table helpers and a dirty data generator for a store chain. All rows and names are synthetic."""

from __future__ import annotations

import io
import random
import textwrap
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.schemas import COLUMNS, ddl, table_path

Rows = dict[str, list[dict]]

_ARROW_TYPES_BY_SQL_TYPE = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(18,3)": pa.decimal128(18, 3),
}

# Covers the days around the base date, several Saturdays, a month boundary and New York's DST gap (02:00 to 03:00).
DAYS = [
    *(date(2016, 12, 31) + timedelta(days=n) for n in range(5)),
    *(date(2017, 1, 21) + timedelta(weeks=n) for n in range(4)),
    *(date(2017, 2, 18) + timedelta(days=n) for n in range(19)),
    date(2017, 3, 12),
]

# Business rule boundaries. Rows and requests are generated at these times and one microsecond before or after.
_BOUNDARY_TIMES = "00:00 02:30 11:00 11:30:59 12:00 12:30:59 13:00 14:00 17:00 17:30 17:30:59 18:00 18:58:59 19:00 23:59".split()
_PARTNER_NAMES = [
    "ACME TV",
    "acme tv  ",
    "ACME TV\t",
    " ACME TV",
    "ÁCME TV",
    "Acme guest",
]
_DISCOUNT_NAMES = [*_PARTNER_NAMES, "STAFF", "staff ", "", 'a "note"\n' * 300 + "acme"]
MALFORMED_HOLIDAYS = ["31-02-17", "1-3-17", " 01-03-17", "01-03-17\n", "", None]
_HOLIDAYS = [
    "02-03-17",
    "02-03-17",
    "03-03-17",
    "21-02-17",
    "25-02-17",
    *MALFORMED_HOLIDAYS,
]


def write_tables(data_dir: Path, rows_by_table: Rows) -> str:
    """Write every input table as Parquet and return the directory. Tables with no rows given are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), _schema(table)),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def csv_to_df(spark: SparkSession, table: str, csv_text: str) -> DataFrame:
    """Create a DataFrame from CSV text with a header. Empty fields and missing columns become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(parse_csv_rows(table, csv_text), _schema(table)),
        ddl(table),
    )


def parse_csv_rows(table: str, csv_text: str) -> list[dict]:
    """Parse CSV text into rows using the table's schema. `store_id` defaults to 1."""
    options = csv.ConvertOptions(column_types=_schema(table), strings_can_be_null=True)
    rows = csv.read_csv(
        io.BytesIO(textwrap.dedent(csv_text).strip().encode() + b"\n"),
        convert_options=options,
    )
    return [{"store_id": 1, **row} for row in rows.to_pylist()]


def _schema(table: str) -> pa.Schema:
    return pa.schema(
        {
            name: _ARROW_TYPES_BY_SQL_TYPE[sql_type]
            for name, sql_type in COLUMNS[table].items()
        }
    )


class DirtyDataGenerator:
    """Generates tables with nulls, duplicates, ties, negative amounts and timestamps outside the business date."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> Rows:
        fact_generators = {
            "pos_items": self._item,
            "pos_discounts": self._discount,
            "pos_headers": self._header,
        }
        rows = {
            table: self._with_copies(
                [
                    {"row_id": n, "store_id": self._store(), **generate_row()}
                    for n in range(1200)
                ]
            )
            for table, generate_row in fact_generators.items()
        }
        rows["pos_changes"] = self._with_copies(
            [self._change(n, rows, fact_generators) for n in range(500)]
        )
        rows["pos_tabs"] = [self._tab(n) for n in range(600)]
        rows["refresh_requests"] = self._with_copies(
            [
                {
                    "store_id": self._pick(1, 1, 1, 2, 3, 99),
                    "as_of": self._instant(self._day()),
                }
                for _ in range(300)
            ]
        )
        rows["occupancy_samples"] = self._with_copies(
            [self._sample() for _ in range(900)]
        )
        modes = enumerate(["café", None, "tab", "Tab "], start=1)
        rows["sale_modes"] = [
            {"sale_mode_id": mode_id, "name": name} for mode_id, name in modes
        ]
        rows["holidays"] = [{"day_text": text} for text in _HOLIDAYS]
        return rows | self._operations()

    def _pick(self, *values):
        return self._random.choice(values)

    def _spoil(self, **values) -> dict:
        return {
            name: None if self._random.random() < 0.05 else value
            for name, value in values.items()
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10)
        self._random.shuffle(rows)
        return rows

    def _store(self) -> int:
        return self._pick(*[1] * 12, *[2] * 4, 3)

    def _day(self) -> date:
        return self._pick(*DAYS)

    def _flag(self) -> bool:
        return self._random.random() < 0.1

    def _money(self) -> Decimal:
        return Decimal(
            self._random.randint(-200, 2000) * self._pick(0, 1, 50, 50, 100, 100, 100)
        ).scaleb(-4)

    def _instant(self, day: date) -> datetime:
        if self._random.random() < 0.5:
            boundary = datetime.combine(
                day, time.fromisoformat(self._pick(*_BOUNDARY_TIMES))
            )
            return boundary + timedelta(microseconds=self._pick(-1, 0, 0, 1))
        return datetime.combine(day, time(11)) + timedelta(
            milliseconds=self._random.randrange(8 * 3600 * 1000)
        )

    def _stamp(self, day: date) -> datetime:
        return self._instant(day + timedelta(days=self._pick(*[0] * 12, -1, 1, 3)))

    def _item(self) -> dict:
        day = self._day()
        return self._spoil(
            business_date=day,
            sold_at=self._stamp(day),
            group_id=self._pick(12, 12, 12, 9, 4, 11, 7),
            quantity=Decimal(self._random.randint(-1500, 3000)).scaleb(-3),
            line_total=self._money(),
            cancelled=self._flag(),
            transferred=self._flag(),
        )

    def _discount(self) -> dict:
        day = self._day()
        return self._spoil(
            business_date=day,
            received_at=self._stamp(day),
            name=self._pick(*_DISCOUNT_NAMES),
            amount=self._money(),
            cancelled=self._flag(),
        )

    def _header(self) -> dict:
        return self._spoil(
            opened_at=self._instant(self._day()),
            subtotal=self._money(),
            cancelled=self._flag(),
        )

    def _tab(self, tab_id: int) -> dict:
        day, store_id = self._day(), self._store()
        state = self._spoil(
            status=(
                self._pick("open", "closed", "closed", "blocked", "Open")
                if store_id == 1
                else "closed"
            ),
            opened_at=self._instant(day),
            closed_at=self._stamp(day),
        )
        return {"tab_id": tab_id, "store_id": store_id, **state}

    def _sample(self) -> dict:
        ts = self._instant(self._pick(*DAYS[-6:]))
        return {
            "store_id": self._store(),
            "ts": ts,
            **self._spoil(open_tabs=self._pick(0, 0, 1, 2, 3, 5, 8, -1, 900)),
        }

    def _change(self, change_id: int, rows: Rows, fact_generators: dict) -> dict:
        table = self._pick(*fact_generators)
        target = self._pick(
            *rows[table][:60],
            {"store_id": 4, "row_id": 5000},
            {"store_id": 1, "row_id": 5001},
        )
        deleted = self._random.random() < 0.2
        return {
            "change_id": change_id,
            "store_id": target["store_id"],
            "table_name": self._pick(*[table] * 20, "pos_tabs"),
            "row_id": target["row_id"],
            "version": self._pick(1, 2, 3),
            "deleted": deleted,
            "changed_at": self._instant(self._day()),
            **({} if deleted else fact_generators[table]()),
        }

    def _operations(self) -> Rows:
        operations, sales, payments = [], [], []
        keys = {
            (self._store(), self._pick("live", "archive"), self._random.randrange(700))
            for _ in range(1200)
        }
        for store_id, source, operation_id in sorted(keys):
            key = {"store_id": store_id, "source": source, "operation_id": operation_id}
            day = self._day()
            if not self._flag():
                op_type = self._pick(*["sale"] * 10, "refund", "Sale")
                operations.append(
                    key
                    | self._spoil(
                        business_date=day, op_type=op_type, cancelled=self._flag()
                    )
                )
            if not self._flag():
                mode_id = self._pick(1, 2, 3, 3, 3, 4, 4, 99)
                party_size = self._pick(0, 1, 1, 2, 7, -1)
                closed = not self._flag()
                closed_at = self._stamp(day)
                sales.append(
                    key
                    | self._spoil(
                        sale_mode_id=mode_id,
                        party_size=party_size,
                        closed=closed,
                        closed_at=closed_at,
                    )
                )
            for _ in range(self._pick(0, 1, 1, 1, 2, 3)):
                payments += [
                    key | self._spoil(amount=self._money(), cancelled=self._flag())
                ] * self._pick(1, 1, 2)
        return {
            "pos_operations": operations,
            "pos_sales": sales,
            "pos_payments": payments,
        }
