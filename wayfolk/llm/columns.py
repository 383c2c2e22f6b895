"""Column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but only correct for pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    """Count tokens delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key. Hashing ``content_cols`` distinguishes rows with a null or duplicate ``doc_id``."""
    return concat_ws(":", xxhash64(*content_cols), col("doc_id"))


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``new_cols``, which replace any fields of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    original_cols = (col("row")[name].alias(name) for name in names)
    return df.select(
        *original_cols, *(value.alias(name) for name, value in new_cols.items())
    )
