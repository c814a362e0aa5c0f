"""Data retention: keep the live tables small by archiving rows that later reports do not need."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of, literal
from tillwatch.operators.joins import join_lookup
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import (
    ARCHIVES,
    DELIVERED_TRANSACTIONS,
    DIMENSIONS,
    TRANSACTIONS,
    Dimension,
    Table,
)
from tillwatch.session import run_in_parallel, materialize, union_all
from tillwatch.warehouse.store import Warehouse


def archive_before(warehouse: Warehouse, cut_off: date) -> None:
    """Archive transactions dated before ``cut_off`` and dimension versions that ended before it, in one commit.

    The latest version of each key stays live so that the key is still known. Duplicate rows are removed
    and watermarks are unchanged. Reports for days after the cut-off are unaffected, and archived ids are
    not reloaded if they are redelivered.
    """
    warehouse.create(*ARCHIVES.values())
    dimension_steps = (
        partial(_archive_versions, warehouse, dimension, cut_off)
        for dimension in DIMENSIONS
    )
    run_in_parallel(
        warehouse.spark,
        partial(_archive_transactions, warehouse, cut_off),
        *dimension_steps,
    )
    warehouse.publish()


def _archive_transactions(warehouse: Warehouse, cut_off: date) -> None:
    """Archive transactions before ``cut_off``. If the table is partitioned by day, later partitions are not read."""
    fact_table = DELIVERED_TRANSACTIONS
    is_expired = f"{day_of('trans_date')} < {literal(cut_off)}"
    partitions = [
        day for day in warehouse.parts(fact_table) if day < cut_off.isoformat()
    ]
    if warehouse.paths(fact_table, partitions):
        transactions = warehouse.read(fact_table, partitions)
        warehouse.append(
            ARCHIVES[fact_table], transactions.filter(is_expired).distinct()
        )
        warehouse.replace(
            fact_table, transactions.filter(f"NOT {is_expired}").distinct(), partitions
        )


def _archive_versions(
    warehouse: Warehouse, dimension: Dimension, cut_off: date
) -> None:
    history = warehouse.read(dimension.history)
    latest = history.groupBy(dimension.key).agg(
        *to_columns("max(effective_from_dt) AS latest")
    )
    is_expired = (
        f"effective_to_dt < {literal(cut_off)} AND effective_from_dt < latest AS is_old"
    )
    versions = materialize(
        join_lookup(history.distinct(), latest, dimension.key, "left").selectExpr(
            "*", is_expired
        )
    )
    warehouse.append(ARCHIVES[dimension.history], versions.filter("is_old"))
    warehouse.replace(dimension.history, versions.filter("is_old IS NOT TRUE"))


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = date(2024, 2, 15),
) -> DataFrame:
    """Archive expired transactions and dimension versions, then summarise the live and archive tables."""
    warehouse = Workspace(spark, data_dir, work_dir).continuing(
        TRANSACTIONS, *(d.history for d in DIMENSIONS)
    )
    archive_before(warehouse, cut_off)

    def summarise_table(name: str, tier: str, table: Table) -> DataFrame:
        key = next(iter(table.columns))
        time_col = "trans_date" if name == TRANSACTIONS.name else "effective_from_dt"
        return warehouse.read(table).selectExpr(
            f"'{name}' AS table_name",
            f"'{tier}' AS place",
            "count(1) AS row_count",
            f"count(DISTINCT {key}) AS key_count",
            f"min({time_col}) AS earliest",
            f"max({time_col}) AS latest",
        )

    return union_all(
        summarise_table(live_table.name, tier, table)
        for live_table, archive_table in ARCHIVES.items()
        for tier, table in (("LIVE", live_table), ("ARCHIVE", archive_table))
    )
