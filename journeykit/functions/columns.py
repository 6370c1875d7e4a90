"""General column helpers, mainly for division that handles zero denominators and rounds ties exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_expressions(*expressions: str) -> list[Column]:
    """Parse SQL expressions into columns. Long lists are more readable as SQL and much faster to send to the JVM."""
    return [F.expr(expression) for expression in expressions]


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return ratio(as_column(numerator) * 100.0, denominator)


def ratio_complement(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``1 - numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(1.0 - F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts rounded half up to two decimal places, or null if the denominator is 0.

    Rounding uses integer arithmetic because a double cannot exactly represent ties such as 201 / 200 = 1.005.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        F.call_function("div", numerator * 200 + denominator, denominator * 2) / 100,
    )
