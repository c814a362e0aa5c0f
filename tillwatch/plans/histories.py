"""Jobs that load, repair and query the four SCD Type 2 history tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import CHANGE_TIME, literal
from tillwatch.operators.enrichment import card_timeline, get_portfolio_as_of
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.versions import (
    to_open_versions,
    build_change_log,
    compact,
    rebuild_end_dates,
)
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINAL_SHEETS,
    TERMINALS,
    Dimension,
    Table,
)
from tillwatch.session import materialize
from tillwatch.sources.landing import TERMINAL_FEED
from tillwatch.sources.operational import Snapshots
from tillwatch.sources.tables import open_tables
from tillwatch.warehouse.dimensions import (
    load_dimension,
    load_terminals,
    stored_versions,
    unmerged_days,
)
from tillwatch.warehouse.watermarks import read_watermarks, save_watermarks


def _load_history(workspace: Workspace, dimension: Dimension) -> DataFrame:
    """Merge pending snapshots in date order, publishing the history and watermark together after each."""
    warehouse = workspace.continuing(dimension.history)
    source = Snapshots(workspace.tables)
    watermarks = read_watermarks(warehouse)
    for day in unmerged_days(warehouse, dimension, source):
        load_dimension(warehouse, dimension, source, day, watermarks)
        save_watermarks(warehouse, watermarks)
        warehouse.publish()
    return stored_versions(warehouse, dimension)


def client_history_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge client changes and soft deletes into the SCD2 history and return it."""
    return _load_history(Workspace(spark, data_dir, work_dir), CLIENTS)


def account_history_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge contract changes, owner changes and soft deletes into the SCD2 history and return it."""
    return _load_history(Workspace(spark, data_dir, work_dir), ACCOUNTS)


def card_history_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge new cards, reassigned cards and soft deletes into the SCD2 history and return it."""
    return _load_history(Workspace(spark, data_dir, work_dir), CARDS)


def terminal_history_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each day's full terminal snapshot into the SCD2 history and return it."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.continuing(TERMINALS.history)
    for day, snapshot_df in TERMINAL_FEED.rows_by_day(
        workspace.tables.read(TERMINAL_SHEETS)
    ).items():
        load_terminals(warehouse, snapshot_df, day)
        warehouse.publish()
    return stored_versions(warehouse, TERMINALS)


def _with_audit_columns(table: Table, **audit_columns: str) -> Table:
    """Return a copy of the table definition with audit columns added. Other readers do not see them."""
    return replace(table, columns={**table.columns, **audit_columns})


def account_late_change_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving account changes at or before the watermark, which daily loads miss.

    Writes the corrected history and returns all versions of the affected accounts, with ``added``
    set on the new ones. If an account has several changes with the same timestamp, the one from
    the latest snapshot is kept.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.continuing(ACCOUNTS.history)
    history_df = warehouse.read(ACCOUNTS.history)
    key = ACCOUNTS.key
    watermark = read_watermarks(warehouse)[ACCOUNTS.name]

    rank_expr = f"row_number() OVER (PARTITION BY {key}, effective_from_dt ORDER BY snapshot_dt DESC)"
    version_keys = [key, "effective_from_dt"]
    late_changes_df = (
        Snapshots(workspace.tables)
        .rows(ACCOUNTS)
        .withColumns(to_named_columns(effective_from_dt=CHANGE_TIME))
        .filter(f"effective_from_dt <= {literal(watermark)}")
        .join(history_df.select(*version_keys).distinct(), version_keys, "left_anti")
        .withColumns(to_named_columns(rank=rank_expr))
        .filter("rank = 1")
    )
    new_df = materialize(to_open_versions(late_changes_df, ACCOUNTS))
    affected_keys_df = new_df.select(key).distinct()
    old_df = join_lookup(history_df, affected_keys_df, key, "left_semi").distinct()
    merged_df = rebuild_end_dates(
        old_df.selectExpr("*", "false AS added").unionByName(
            new_df.selectExpr("*", "true AS added")
        ),
        key,
    )

    warehouse.replace(
        ACCOUNTS.history, join_lookup(history_df, affected_keys_df, key, "left_anti")
    )
    appended_df = warehouse.append(
        _with_audit_columns(ACCOUNTS.history, added="boolean"), merged_df
    )
    warehouse.publish()
    return appended_df


def card_history_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the card history and rebuild its end dates, then write and return it.

    Afterwards every card has one open version and no overlapping validity intervals.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    versions_df = workspace.tables.read(CARDS.history).distinct()
    repaired_df = rebuild_end_dates(
        versions_df.selectExpr("*", "effective_to_dt AS old_effective_to_dt"), CARDS.key
    )
    return workspace.publish(
        _with_audit_columns(
            CARDS.history, old_effective_to_dt="date", repaired="boolean"
        ),
        repaired_df.selectExpr(
            "*", "effective_to_dt <> old_effective_to_dt AS repaired"
        ),
    )


def client_history_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge adjacent client versions with identical attributes, then write and return the history."""
    workspace = Workspace(spark, data_dir, work_dir)
    compacted_df = compact(workspace.tables.read(CLIENTS.history), CLIENTS)
    return workspace.publish(
        _with_audit_columns(CLIENTS.history, versions="bigint"), compacted_df
    )


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client attribute change, with its timestamp and old and new values."""
    return build_change_log(open_tables(spark, data_dir).read(CLIENTS.history), CLIENTS)


def card_portfolio_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 15)
) -> DataFrame:
    """Return the card portfolio, with accounts and cardholders, as of ``day``."""
    return get_portfolio_as_of(open_tables(spark, data_dir).read, day).select(
        "card_num",
        "card_since",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "phone",
    )


def card_owner_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's ownership intervals, merging consecutive days with the same account and client."""
    ownership_df = card_timeline(
        open_tables(spark, data_dir).read, ["account_num", "client_id"]
    ).filter("client_id IS NOT NULL")
    # Gaps and islands: a card's intervals never overlap, so across contiguous intervals the end date
    # and the cumulative day count grow by the same amount. Their difference identifies the island.
    owner_keys = ["card_num", "account_num", "client_id"]
    cumulative_days_expr = f"sum(datediff(to_day, from_day) + 1) OVER (PARTITION BY {', '.join(owner_keys)} ORDER BY from_day)"
    return (
        ownership_df.selectExpr(
            *owner_keys,
            "from_day",
            "to_day",
            f"unix_date(to_day) - {cumulative_days_expr} AS run",
        )
        .groupBy(*owner_keys, "run")
        .agg(*to_columns("min(from_day) AS from_day", "max(to_day) AS to_day"))
        .select("card_num", "from_day", "to_day", "account_num", "client_id")
    )
