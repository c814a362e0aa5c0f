"""Open a job's input tables from a warehouse or a directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import Table
from tillwatch.warehouse.store import Partitions, Warehouse, is_warehouse


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a Parquet file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]

    def layout(self, table: Table) -> dict[str, None]:
        return dict.fromkeys(self.paths(table))

    def read(self, table: Table, parts: Partitions = None) -> DataFrame:
        """Read the full table. ``parts`` is ignored because the table is not partitioned."""
        return self.spark.read.schema(table.ddl).parquet(*self.paths(table))


Tables = TableFolder | Warehouse


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open ``data_dir`` at its latest published state if it is a warehouse, otherwise as a ``TableFolder``."""
    root = str(data_dir).rstrip("/")
    return (
        Warehouse(spark, root)
        if is_warehouse(spark, root)
        else TableFolder(spark, root)
    )
