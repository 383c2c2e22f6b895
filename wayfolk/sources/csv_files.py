"""CSV readers and writers for lossless round trips.

Spark's defaults trim spaces, escape with backslashes, truncate timestamps to milliseconds and read an
empty string as null. These options write RFC 4180 files instead, with null as an empty field and
the empty string as ``""``, and read back exactly what was written.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wayfolk.sources.schemas import Schema, to_ddl

# Multiline CSV files are not splittable, so file size determines the size of a read task.
ROWS_PER_FILE = 500_000

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Spark reads any field equal to this value as null, so use a sentinel that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
}


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV part files, each with a header and no index column."""
    return df.write.format("csv").options(**_CSV_DIALECT_OPTIONS, **_CSV_WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with an explicit schema.

    The read fails if a header doesn't match the schema or a value can't be parsed as its declared type.
    """
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_DIALECT_OPTIONS, **_CSV_READ_OPTIONS)
        .csv(path)
    )


def read_csv_as_text(
    spark: SparkSession,
    path: str | list[str],
    line_breaks_in_fields: bool = True,
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV files with all columns as strings, taking column names from the header.

    With ``line_breaks_in_fields=False``, Spark can split a large file across tasks.
    """
    line_options = {"multiLine": line_breaks_in_fields, "lineSep": line_end}
    return spark.read.options(
        **(_CSV_DIALECT_OPTIONS | _CSV_READ_OPTIONS | line_options)
    ).csv(path)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns.

    Other tools write NaN for missing numbers, and it would propagate through sums.
    """
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name
            for name, data_type in df.dtypes
        )
    )
