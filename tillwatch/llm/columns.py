"""Helpers for passing a caller's columns through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = str | Column
KeepColumns = Sequence[ColumnOrName]


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(to_column(text).cast("binary"), F.lit(b""))


def pack_columns(df: DataFrame, keep: KeepColumns, **inputs: Column) -> DataFrame:
    """Select the ``keep`` columns as a struct named ``kept``, followed by the named ``inputs``."""
    if not keep:
        raise ValueError("keep at least one column that tells the rows apart")
    return df.select(
        F.struct(*keep).alias("kept"),
        *(col.alias(name) for name, col in inputs.items())
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``kept`` struct and append the other columns, which take precedence on a name collision."""
    result_cols = [name for name in df.columns if name != "kept"]
    passthrough_cols = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("kept")[name].alias(name) for name in passthrough_cols), *result_cols
    )
