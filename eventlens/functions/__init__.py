"""Column expressions shared by the operators. All of them run in generated JVM code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition
