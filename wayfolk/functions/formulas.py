"""Helpers for building columns from SQL expressions, plus common arithmetic expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def to_named_columns(formulas: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(f"{sql} AS {name}") for name, sql in formulas.items()]


def with_formulas(frame: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expressions. Each expression may reference the columns defined before it."""
    return frame.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in formulas.items())
    )


def with_columns_no_pushdown(
    frame: DataFrame, formulas: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    Catalyst pushes a filter through a projection by inlining the projection's expressions, which
    re-evaluates them at every reference. Filters on a generator's output are not pushed down.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in formulas.items())
    return frame.selectExpr("*", f"inline(array(struct({fields})))")


def double(value: float) -> str:
    """Return a SQL DOUBLE literal that round-trips exactly. The value must be finite."""
    return f"({float(value)!r}D)"


def divide_or_null(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null for a zero denominator."""
    return f"try_divide(double({numerator}), double({denominator}))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 for a null input or a zero denominator."""
    return f"coalesce({divide_or_null(numerator, denominator)}, 0D)"


def matching_labels(rules: Mapping[str, str]) -> str:
    """Return an array of the labels whose condition is true, in rule order."""
    return "array_compact(array({}))".format(
        ", ".join(
            f"if({condition}, '{label}', NULL)" for label, condition in rules.items()
        )
    )


def cast_decimals_to_double(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to double so that amounts from stored tables have the same type as in other results."""
    return frame.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in frame.dtypes
        )
    )
