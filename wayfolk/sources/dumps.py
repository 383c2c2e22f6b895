"""Bootstrap a warehouse from CSV dumps of the booking site's database.

Dumps use PostgreSQL's ``COPY ... TO ... CSV HEADER`` format: a header, an empty field for null, ``""``
for the empty string, and ``t`` and ``f`` for booleans. Columns are matched by name; undeclared ones are ignored.
"""

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfolk.sources import files
from wayfolk.sources.csv_files import replace_nan_with_null, read_csv_as_text
from wayfolk.sources.schemas import TABLE_SCHEMAS, Schema
from wayfolk.sources.warehouse import SchemaMismatchError, Warehouse

# These tables have no free-text columns, so their dumps can be split at any line break.
_SINGLE_LINE_TABLES = ("sessions", "tribe_labels", "perk_grants", "trial_members")


def import_dumps(
    spark: SparkSession, dump_dir: str, data_dir: str, load_date: date
) -> list[str]:
    """Import each ``<table>.csv`` file or directory as a warehouse table and return the table names.

    Sessions without a ``load_date`` column use the given date. Existing tables are never
    overwritten: if a target table exists, the import fails before writing anything.
    """
    warehouse = Warehouse(spark, data_dir)
    paths = {name: f"{str(dump_dir).rstrip('/')}/{name}.csv" for name in TABLE_SCHEMAS}
    dumps = {
        name: read_dump(spark, path, name, load_date)
        for name, path in paths.items()
        if files.glob(spark, path)
    }
    if existing_tables := [name for name in warehouse.names() if name in dumps]:
        raise FileExistsError(
            f"{warehouse.folder} already holds {', '.join(existing_tables)}"
        )
    for name, df in dumps.items():
        df.write.parquet(warehouse.path(name))
    return list(dumps)


def read_dump(spark: SparkSession, path: str, table: str, load_date: date) -> DataFrame:
    """Read a table's dump and cast it to the declared schema. The read fails if a value can't be cast."""
    raw_df = read_csv_as_text(
        spark, path, line_breaks_in_fields=table not in _SINGLE_LINE_TABLES
    )
    if "load_date" not in raw_df.columns:
        raw_df = raw_df.withColumn("load_date", lit(load_date.isoformat()))
    return _cast_to_schema(raw_df, TABLE_SCHEMAS[table], path, f"{table}.")


def read_csv_by_header(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the columns of ``schema`` by name from CSV files that may differ in column order and line endings."""
    paths_by_header = defaultdict(list)
    for file in files.list_data_files(spark, path).collect():
        paths_by_header[files.read_first_line(spark, file.path)].append(file.path)
    if not paths_by_header:
        raise FileNotFoundError(f"There are no files in {path}")
    dfs = (
        _cast_to_schema(
            read_csv_as_text(
                spark, paths, line_end="\r\n" if header.endswith("\r") else "\n"
            ),
            schema,
            paths[0],
        )
        for header, paths in paths_by_header.items()
    )
    return replace_nan_with_null(reduce(DataFrame.union, dfs))


def _cast_to_schema(
    raw_df: DataFrame, schema: Schema, path: str, error_prefix: str = ""
) -> DataFrame:
    if missing_columns := [column for column in schema if column not in raw_df.columns]:
        raise SchemaMismatchError(f"{path} lacks {', '.join(missing_columns)}")
    return raw_df.selectExpr(
        *(
            _build_cast_expr(error_prefix, column, data_type)
            for column, data_type in schema.items()
        )
    )


def _build_cast_expr(error_prefix: str, column: str, data_type: str) -> str:
    error_expr = (
        f"raise_error(concat('{error_prefix}{column} is no {data_type}: ', {column}))"
    )
    is_missing = f"coalesce(lower({column}), '') IN ('', 'nan')"
    return f"coalesce(try_cast({column} AS {data_type}), if({is_missing}, NULL, {error_expr})) AS {column}"
