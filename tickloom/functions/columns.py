"""Helpers that accept either a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
