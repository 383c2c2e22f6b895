"""SQL expressions for dates and TIMESTAMP_NTZ values. All are independent of the session time zone."""

from datetime import date

DAYS_PER_YEAR = 365.25


def day(value: date) -> str:
    """Return a SQL DATE literal."""
    return f"DATE '{value.isoformat()}'"


def midnight_literal(value: date) -> str:
    """Return a TIMESTAMP_NTZ literal for the start of the given day."""
    return f"TIMESTAMP_NTZ '{value.isoformat()} 00:00:00'"


def expand_date_range(
    date_range: tuple[date, date], margin_days: int
) -> tuple[date, date]:
    """Extend a date range by ``margin_days`` at each end, clamped to ``date.min`` and ``date.max``."""
    start = date_range[0].toordinal() - margin_days
    end = date_range[1].toordinal() + margin_days
    return date.fromordinal(max(start, 1)), date.fromordinal(
        min(end, date.max.toordinal())
    )


def days_since(date_expr: str, as_of: date | str) -> str:
    """Return the days from ``date_expr`` to ``as_of`` (a date or a column), negative if ``date_expr`` is later."""
    return f"datediff({day(as_of) if isinstance(as_of, date) else as_of}, {date_expr})"


def age_in_years(birthdate: str, as_of: date | str) -> str:
    """Return the age at ``as_of`` in whole 365.25-day years, negative for a future birthdate."""
    return f"int(floor({days_since(birthdate, as_of)} / {DAYS_PER_YEAR}D))"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"bigint({end} - {start})"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MM')"


def is_in_month(timestamp: str, month: str) -> str:
    """Test whether a timestamp is in ``month`` (yyyy-MM), using a range condition to allow predicate pushdown."""
    start = midnight_literal(date.fromisoformat(f"{month}-01"))
    return f"({timestamp} >= {start} AND {timestamp} < {start} + INTERVAL 1 MONTH)"


def month_label(timestamp: str) -> str:
    """Format a date or timestamp as yyyy-MM."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"
