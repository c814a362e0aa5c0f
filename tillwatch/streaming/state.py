"""Streaming state stored in warehouse tables partitioned by day.

Transactions can arrive days late and must still be counted, so no watermark could safely evict them from
Spark's state store. State in a table costs only storage, and each batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.dates import day_of
from tillwatch.operators.joins import held_keys
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.schemas import Table
from tillwatch.warehouse.store import Warehouse


def day_partitioned_table(name: str, timestamp_col: str, /, **columns: str) -> Table:
    return Table(name, columns, part_by=day_of(timestamp_col), gather=True)


def append_new_transactions(
    warehouse: Warehouse, table: Table, df: DataFrame, profile: TrafficProfile
) -> DataFrame:
    """Deduplicate ``df``, append the transactions not already in ``table`` and return the inserted rows.

    Duplicates are exact copies, including the timestamp, so only the days in the batch's ``profile`` are scanned.
    """
    existing_ids = held_keys(
        warehouse.read(table, profile.days),
        profile.operations,
        "trans_id",
        profile.row_count,
    )
    new_rows = profile.sortable(df.select(*table.columns)).join(
        existing_ids, "trans_id", "left_anti"
    )
    return warehouse.append_distinct(table, new_rows, "trans_id", profile.row_count)
