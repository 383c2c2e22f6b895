"""Helpers for building small test warehouses from inline rows."""

import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wayfolk.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
RECENT_TIMESTAMP = datetime(2023, 2, 1, 12)

_session_ids = count(1)


def make_arrow_table(name, rows):
    """Build an Arrow table from row dicts. Omitted columns are null, and decimals may be given as strings."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {
            column: (
                Decimal(value)
                if column in decimal_columns and value is not None
                else value
            )
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_warehouse(folder, **tables):
    """Write all warehouse tables as Parquet. Tables that are not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def session(user_id, **columns):
    """Build a row for a recent browsing session, with ``columns`` overriding the defaults."""
    return {
        "session_id": next(_session_ids),
        "user_id": user_id,
        "session_start": RECENT_TIMESTAMP,
        "session_end": RECENT_TIMESTAMP + timedelta(minutes=5),
        "load_date": date(2023, 2, 1),
    } | columns


def make_active_user_sessions(user_id, sessions=8, **columns):
    """Build session rows for a user, by default enough to meet the activity threshold."""
    return [session(user_id, **columns) for _ in range(sessions)]


class IncrementalWarehouse:
    """A copy of a warehouse in which one table starts empty and is loaded one file at a time."""

    def __init__(self, source, folder, table):
        self.data = str(folder / "inbox")
        self.output = str(folder / "out")
        self.rows = pq.read_table(Path(source) / f"{table}.parquet")
        self._table = table
        self._files = Path(self.data) / f"{table}.parquet"
        self._files.mkdir(parents=True)
        for static_table in TABLE_SCHEMAS.keys() - {table}:
            shutil.copyfile(
                Path(source) / f"{static_table}.parquet",
                Path(self.data) / f"{static_table}.parquet",
            )

    def deliver(self, batch):
        table = (
            make_arrow_table(self._table, batch) if isinstance(batch, list) else batch
        )
        pq.write_table(
            table, self._files / f"{len(list(self._files.iterdir()))}.parquet"
        )

    def shuffled_parts(self, num_parts):
        permutation = np.random.default_rng(0).permutation(self.rows.num_rows)
        return [
            self.rows.take(indices)
            for indices in np.array_split(permutation, num_parts)
        ]
