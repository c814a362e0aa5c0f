"""Read the bank's operational client, account and card tables from daily snapshots or over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillwatch.functions import to_named_columns
from tillwatch.functions.dates import literal
from tillwatch.schemas import Dimension
from tillwatch.sources.tables import Tables


class OperationalSource(Protocol):
    def days(self, dimension: Dimension) -> list[date]:
        """Return the sorted dates for which the table's end-of-day state is available."""

    def changes(self, dimension: Dimension, day: date, since: datetime) -> DataFrame:
        """Return the rows changed strictly after ``since``, in the staging table's schema."""

    def keys(self, dimension: Dimension, day: date) -> DataFrame:
        """Return all keys in the table. This is the only way to detect hard deletes."""


def _changed_after(watermark: str) -> str:
    """Build the incremental extract predicate, avoiding ``coalesce`` so the database can use its indexes."""
    return f"update_dt > {watermark} OR (update_dt IS NULL AND create_dt > {watermark})"


class Snapshots:
    """A source backed by full end-of-day table snapshots, identified by ``snapshot_dt``."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._days: dict[str, list[date]] = {}

    def rows(self, dimension: Dimension, day: date | None = None) -> DataFrame:
        """Read the snapshot for ``day``, or all snapshots if omitted, using the warehouse column names."""
        df = self._tables.read(dimension.source).toDF(*dimension.staging.columns)
        return df if day is None else df.filter(f"snapshot_dt = {literal(day)}")

    def days(self, dimension: Dimension) -> list[date]:
        if dimension.name not in self._days:
            date_rows = self.rows(dimension).select("snapshot_dt").distinct().collect()
            self._days[dimension.name] = sorted(row.snapshot_dt for row in date_rows)
        return self._days[dimension.name]

    def changes(self, dimension: Dimension, day: date, since: datetime) -> DataFrame:
        return self.rows(dimension, day).filter(_changed_after(literal(since)))

    def keys(self, dimension: Dimension, day: date) -> DataFrame:
        return self.rows(dimension, day).select(dimension.key)


@dataclass(frozen=True)
class JdbcSource:
    """A source that reads the live tables over JDBC and treats them as the end-of-day state for ``as_of``.

    ``options`` are passed to Spark's JDBC reader: ``url``, plus ``user``, ``password`` or ``driver`` as
    needed. They are never printed. ``tables`` overrides the default table name (``clients``,
    ``accounts`` or ``cards``) per dimension; None skips a dimension that is missing from the database.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    as_of: date
    tables: Mapping[str, str | None] = field(default_factory=dict)
    connections: int = 8

    def days(self, dimension: Dimension) -> list[date]:
        return [self.as_of] if self.tables.get(dimension.name, dimension.name) else []

    def changes(self, dimension: Dimension, day: date, since: datetime) -> DataFrame:
        columns = [name for name in dimension.source.columns if name != "snapshot_dt"]
        changes_df = self._select(
            dimension, columns, _changed_after(f"{{ts '{since.isoformat(' ')}'}}")
        )
        dated_df = changes_df.withColumns(to_named_columns(snapshot_dt=literal(day)))
        return dimension.source.conform(dated_df).toDF(*dimension.staging.columns)

    def keys(self, dimension: Dimension, day: date) -> DataFrame:
        key_column = next(iter(dimension.source.columns))
        return self._select(dimension, [key_column], "1 = 1").toDF(dimension.key)

    def _reader(self, query: str, string_columns: list[str]) -> DataFrameReader:
        """Build a JDBC reader. Reading ``string_columns`` as strings avoids JVM time zone shifts in timestamps."""
        options = {"fetchsize": "10000", **self.options, "dbtable": f"({query}) q"}
        if string_columns:
            options["customSchema"] = ", ".join(
                f"{name} string" for name in string_columns
            )
        return self.spark.read.format("jdbc").options(**options)

    def _select(
        self, dimension: Dimension, columns: list[str], predicate: str
    ) -> DataFrame:
        """Run a partitioned JDBC read with ``predicate`` pushed down to the database.

        The read is partitioned on ``create_dt``, which is immutable, so a concurrent update
        cannot move a row between partitions and cause it to be missed.
        """
        from_clause = (
            f"FROM {self.tables.get(dimension.name, dimension.name)} WHERE {predicate}"
        )
        bounds_query = (
            f"SELECT MIN(create_dt) AS earliest, MAX(create_dt) AS latest {from_clause}"
        )
        [(lower_bound, upper_bound)] = (
            self._reader(bounds_query, ["earliest", "latest"]).load().collect()
        )
        timestamp_columns = [
            name for name in columns if name in ("create_dt", "update_dt")
        ]
        reader = self._reader(
            f"SELECT {', '.join(columns)}, create_dt AS split_at {from_clause}",
            timestamp_columns,
        )
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn="split_at",
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load().select(*columns).toDF(*columns)
