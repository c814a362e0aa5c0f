"""Helpers to write, read and compare test tables independently of the library's own readers."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillwatch.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST_SHEETS,
    CORE_TABLES,
    TERMINAL_SHEETS,
    TRANSACTION_FILES,
    Table,
)

INPUT_TABLES = (
    *CORE_TABLES,
    *(d.source for d in BANK_DIMENSIONS),
    TRANSACTION_FILES,
    TERMINAL_SHEETS,
    BLACKLIST_SHEETS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
}

parse_ts = datetime.fromisoformat


def write_parquet(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def read_tables(folder: str) -> dict[str, list[tuple]]:
    arrow_tables = {
        table.name: pq.read_table(f"{folder}/{table.name}.parquet")
        for table in INPUT_TABLES
    }
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in arrow_tables.items()
    }


def query_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = to_multiset(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    columns, rows = query_duckdb(folder, sql)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
