"""Scalar and aggregate Spark SQL expression strings for ``selectExpr``, ``where`` and ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg``, which unlike ``selectExpr`` does not accept strings."""
    return [F.expr(expression) for expression in expressions]


def to_named_columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
