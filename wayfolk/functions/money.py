"""Monetary amounts represented as whole cents in double columns.

Sums of whole numbers are exact and order-independent up to 2 ** 53 cents (about 90 trillion dollars).
Beyond that, doubles lose precision rather than overflowing like integers. High-precision decimals
would also be exact, but make every aggregation several times slower.
"""


def to_hundredths(value: str) -> str:
    """Scale a two-decimal value to a whole number, such as dollars to cents or a discount to a percentage."""
    return f"rint(double({value}) * 100D)"


def cents_to_dollars(cents: str) -> str:
    """Convert cents to dollars, preserving nulls. Adding zero normalizes -0.0 to 0.0."""
    return f"(({cents}) / 100D + 0D)"


def total_dollars(cents: str) -> str:
    """Convert a sum of cents to dollars, returning 0 for a null (empty) sum."""
    return f"coalesce({cents_to_dollars(cents)}, 0D)"
