"""Small general-purpose column expressions."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, coalesce, col, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def int_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact for large numbers."""
    return call_function("div", as_column(dividend), lit(divisor))


def ceil_fraction(total: ColumnOrName, fraction: float) -> Column:
    """Compute ``ceil(total * fraction)`` with integer arithmetic to avoid floating-point error."""
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    return int_divide(
        as_column(total).cast("long") * numerator + (denominator - 1), denominator
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Inside a higher-order function's lambda, Spark would otherwise evaluate it once per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
