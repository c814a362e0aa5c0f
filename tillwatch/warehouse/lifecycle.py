"""Warehouse lifecycle operations: create, attach existing tables, reset, compact and count rows."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import (
    ARCHIVES,
    CORE_TABLES,
    DELIVERED_TRANSACTIONS,
    IS_OPEN,
    WAREHOUSE_TABLES,
    WATERMARKS,
    Table,
)
from tillwatch.session import union_all
from tillwatch.sources.tables import Tables
from tillwatch.warehouse.store import Warehouse
from tillwatch.warehouse.watermarks import (
    Watermarks,
    derive_watermarks,
    read_watermarks,
    save_watermarks,
    get_initial_watermarks,
    get_source_names,
)


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create empty tables and seed the watermarks. An existing warehouse is left unchanged."""
    warehouse = Warehouse(spark, root)
    if not _is_initialized(warehouse):
        warehouse.create(*WAREHOUSE_TABLES)
        _mark_initialized(warehouse, get_initial_watermarks())
    return warehouse


def take_over(
    spark: SparkSession,
    root: str,
    existing: Tables,
    tables: Collection[Table] = CORE_TABLES,
) -> Warehouse:
    """Bootstrap a warehouse from ``existing`` fact and history tables.

    The data is attached in place and never copied or modified. If ``existing`` is a warehouse, its partitions,
    archives, watermarks and merge progress carry over; for plain tables, watermarks are derived from the data.
    A warehouse that already exists at ``root`` is left unchanged.
    """
    warehouse = Warehouse(spark, root)
    if _is_initialized(warehouse):
        return warehouse
    warehouse.create(*WAREHOUSE_TABLES)
    if isinstance(existing, Warehouse) and _is_initialized(existing):
        table_names = {table.name for table in tables}
        sources = get_source_names(tables)
        tables = [
            *tables,
            *(
                archive
                for live, archive in ARCHIVES.items()
                if live.name in table_names and existing.holds(archive)
            ),
        ]
        watermarks = get_initial_watermarks() | {
            source: watermark
            for source, watermark in read_watermarks(existing).items()
            if source in sources
        }
        warehouse.progress = {
            key: value
            for key, value in existing.progress.items()
            if key.split("/")[0] in sources
        }
    else:
        watermarks = derive_watermarks(existing, tables)
    for table in tables:
        for path, partition in existing.layout(table).items():
            warehouse.attach(table, path, partition)
    _mark_initialized(warehouse, watermarks)
    return warehouse


def reset_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Atomically drop and recreate the daily job's tables and reset the watermarks."""
    warehouse = Warehouse(spark, root)
    warehouse.drop(*WAREHOUSE_TABLES)
    warehouse.progress.clear()
    warehouse.create(*WAREHOUSE_TABLES)
    _mark_initialized(warehouse, get_initial_watermarks())
    return warehouse


def compact_transactions(spark: SparkSession, root: str) -> Warehouse:
    """Compact the transactions into one folder per day without changing any rows.

    Each load adds a small folder to every partition that receives late data, and attached data may not
    be partitioned at all. Partitions already stored in a single folder are skipped.
    """
    warehouse = Warehouse(spark, root)
    fact_table = DELIVERED_TRANSACTIONS
    days = (
        warehouse.parts(fact_table)
        if warehouse.has_attached(fact_table)
        else warehouse.scattered_parts(fact_table)
    )
    if warehouse.paths(fact_table, days):
        warehouse.replace(fact_table, warehouse.read(fact_table, days), days)
        warehouse.publish()
    return warehouse


def _is_initialized(warehouse: Warehouse) -> bool:
    return warehouse.holds(WATERMARKS) and bool(warehouse.paths(WATERMARKS))


def _mark_initialized(warehouse: Warehouse, watermarks: Watermarks) -> None:
    save_watermarks(warehouse, watermarks)
    warehouse.publish()


def get_row_counts(source: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, plus ``open_versions`` for history tables."""

    def count_rows(table: Table) -> DataFrame:
        is_history = "effective_to_dt" in table.columns
        open_versions = f"count_if({IS_OPEN})" if is_history else "CAST(NULL AS BIGINT)"
        return source.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(1) AS row_count",
            f"{open_versions} AS open_versions",
        )

    return union_all(map(count_rows, tables))
