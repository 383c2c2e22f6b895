"""Test that database dumps are imported into the warehouse losslessly."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, rows, snapshot_mtimes
from tests.warehouses import make_arrow_table, session
from wayfolk.sources import Warehouse
from wayfolk.sources.dumps import import_dumps
from wayfolk.sources.schemas import TABLE_SCHEMAS
from wayfolk.sources.warehouse import SchemaMismatchError

TODAY = date(2023, 9, 1)


def write_csv_dump(table, path):
    """Write an Arrow table in PostgreSQL's COPY CSV format."""

    def format_field(value):
        if isinstance(value, bool):
            return "t" if value else "f"
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"{}"'.format(value.replace('"', '""'))
        return "" if value is None else str(value)

    lines = [table.column_names, *(row.values() for row in table.to_pylist())]
    path.write_text(
        "".join(",".join(map(format_field, line)) + "\n" for line in lines),
        encoding="utf-8",
        newline="",
    )


def test_all_tables_round_trip_through_dumps(spark, awkward_dir, tmp_path):
    source_tables = {
        name: pq.read_table(Path(awkward_dir) / f"{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    for name, table in source_tables.items():
        write_csv_dump(table.select(table.column_names[::-1]), tmp_path / f"{name}.csv")
    assert import_dumps(
        spark, str(tmp_path), str(tmp_path / "warehouse"), TODAY
    ) == list(TABLE_SCHEMAS)
    for name, table in source_tables.items():
        assert_tables_equal(
            Warehouse(spark, str(tmp_path / "warehouse")).read(name), table
        )


def test_sessions_import_adds_load_date_and_rejects_reimport(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    sessions = make_arrow_table("sessions", [session(1)])
    write_csv_dump(
        sessions.rename_columns({"load_date": "undeclared"}), tmp_path / "sessions.csv"
    )
    assert (
        import_dumps(spark, str(tmp_path), warehouse_dir, TODAY)
        == Warehouse(spark, warehouse_dir).names()
        == ["sessions"]
    )
    assert rows(
        Warehouse(spark, warehouse_dir).sessions.select("user_id", "load_date")
    ) == [(1, TODAY)]

    initial_mtimes = snapshot_mtimes(warehouse_dir)
    write_csv_dump(make_arrow_table("users", [{"user_id": 1}]), tmp_path / "users.csv")
    with pytest.raises(FileExistsError, match="already holds sessions"):
        import_dumps(spark, str(tmp_path), warehouse_dir, TODAY)
    assert snapshot_mtimes(warehouse_dir) == initial_mtimes


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        # These dumps are intentionally malformed.
        ("user_id\n1\n", SchemaMismatchError, "lacks cluster"),
        (
            "user_id,cluster\n1,first\n",
            Exception,
            "tribe_labels.cluster is no int: first",
        ),
    ],
)
def test_malformed_dump_raises_descriptive_error(spark, tmp_path, text, error, message):
    (tmp_path / "tribe_labels.csv").write_text(text)
    with pytest.raises(error, match=message):
        import_dumps(spark, str(tmp_path), str(tmp_path / "warehouse"), TODAY)
