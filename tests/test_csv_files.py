"""Test lossless CSV round trips and interoperability with other tools."""

import csv
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward_tables import TEXTS
from tests.warehouses import ARROW_TYPES
from wayfolk.sources.csv_files import create_csv_writer, replace_nan_with_null, read_csv
from wayfolk.sources.schemas import to_ddl

SCHEMA = {
    "id": "bigint",
    "text": "string",
    "amount": "double",
    "moment": "timestamp_ntz",
    "day": "date",
    "flag": "boolean",
    "last_text": "string",
}

text = st.none() | st.text() | st.text(' ",\\\r\n\t\0#x\ufeff\x85\u2028', max_size=6)
record_strategy = st.tuples(
    text,
    st.none() | st.floats(allow_nan=False),
    st.none() | st.datetimes(),
    st.none() | st.dates(),
    st.none() | st.booleans(),
    text,
)


def records_to_table(records):
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMA.items()])
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA, (n, *values))) for n, values in enumerate(records)], schema
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(records=st.lists(record_strategy, min_size=30, max_size=40))
@example(
    records=[
        (value, 0.1, datetime(2023, 3, 12, 2, 30, 0, 1), date(1, 1, 1), None, value)
        for value in TEXTS
    ]
)
def test_round_trip(spark, tmp_path_factory, records):
    csv_dir = str(tmp_path_factory.mktemp("csv") / "files")
    table = records_to_table(records)
    create_csv_writer(spark.createDataFrame(table, to_ddl(SCHEMA))).save(csv_dir)
    assert (
        read_csv(spark, csv_dir, SCHEMA).toArrow().sort_by("id").to_pylist()
        == table.to_pylist()
    )


def test_special_character_combinations_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('x ,"\\\r\n\0', repeat=length)
    ]
    table = records_to_table(
        [(value, None, None, None, None, value) for value in values]
    )
    create_csv_writer(spark.createDataFrame(table, to_ddl(SCHEMA))).save(
        str(tmp_path / "files")
    )
    assert (
        read_csv(spark, str(tmp_path / "files"), SCHEMA)
        .toArrow()
        .sort_by("id")
        .to_pylist()
        == table.to_pylist()
    )


def test_output_is_readable_by_stdlib_csv_reader(spark, tmp_path):
    table = records_to_table([(value, None, None, None, None, None) for value in TEXTS])
    create_csv_writer(spark.createDataFrame(table, to_ddl(SCHEMA)).coalesce(1)).save(
        str(tmp_path / "files")
    )
    (part_file,) = (tmp_path / "files").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == list(SCHEMA)
    assert [fields[1] for fields in records] == [value or "" for value in TEXTS]


def test_reads_external_csv_with_nan_and_capitalised_booleans(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "amount,flag,moment\nNaN,True,2023-01-04 10:00:00\n,FALSE,\n1.5,,\n"
    )
    df = read_csv(
        spark,
        str(tmp_path),
        {"amount": "double", "flag": "boolean", "moment": "timestamp_ntz"},
    )
    assert replace_nan_with_null(df).toArrow().to_pydict() == {
        "amount": [None, None, 1.5],
        "flag": [True, False, None],
        "moment": [datetime(2023, 1, 4, 10), None, None],
    }


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,many\n"])
def test_read_fails_on_header_mismatch_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()
