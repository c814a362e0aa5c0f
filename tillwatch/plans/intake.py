"""File ingestion jobs: discover, validate, stage, load and archive landing zone files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of
from tillwatch.functions.money import total
from tillwatch.plans.workspace import Locations, Workspace
from tillwatch.schemas import (
    BLACKLIST,
    REJECTED_LINES,
    TERMINALS,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from tillwatch.session import run_in_parallel, create_small_df, union_all
from tillwatch.sources.landing import (
    ARCHIVE_SUFFIX,
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Delivery,
    Feed,
    Landing,
)
from tillwatch.sources.sheets import read_sheets, validate_sheets
from tillwatch.sources.tables import open_tables
from tillwatch.sources.transaction_files import (
    IS_DATA_LINE,
    parse_and_validate_lines,
    invalid_lines,
    read_lines,
)
from tillwatch.warehouse.dimensions import stage_terminals
from tillwatch.warehouse.facts import (
    load_blacklist,
    load_transactions,
    stage_transactions,
)
from tillwatch.warehouse.store import Warehouse
from tillwatch.warehouse.watermarks import read_watermarks, save_watermarks


def _read_raw(spark: SparkSession, feed: Feed, deliveries: list[Delivery]) -> DataFrame:
    if feed is TRANSACTION_FEED:
        return read_lines(spark, deliveries).filter(IS_DATA_LINE)
    return read_sheets(spark, feed, deliveries)


def _get_readable_deliveries(
    spark: SparkSession, landing: Landing, feed: Feed, locations: Locations
) -> list[Delivery]:
    pending = landing.pending(feed)
    return (
        pending
        if feed is TRANSACTION_FEED
        else validate_sheets(spark, landing, pending, locations.quarantine)
    )


def _read_pending_rows(space: Workspace, feed: Feed) -> DataFrame:
    return _read_raw(
        space.spark,
        feed,
        _get_readable_deliveries(
            space.spark, space.landing(feed), feed, space.locations
        ),
    )


def describe_landing(spark: SparkSession, landing: Landing) -> DataFrame:
    """List all landing zone files, with the business date and processing order of the pending ones."""
    deliveries = [delivery for feed in FEEDS for delivery in landing.deliveries(feed)]
    run_numbers = {
        day: n
        for n, day in enumerate(
            sorted({file.business_date for file in deliveries} - {None}), 1
        )
    }
    files_df = create_small_df(
        spark,
        (
            (
                file.feed.kind,
                file.file_name,
                file.business_date,
                run_numbers.get(file.business_date),
            )
            for file in deliveries
        ),
        "kind string, file_name string, business_date date, run_no int",
    )
    completeness_df = files_df.groupBy("business_date").agg(
        *to_columns(f"count(DISTINCT kind) = {len(FEEDS)} AS day_complete")
    )
    return files_df.join(completeness_df, "business_date", "left").selectExpr(
        "kind",
        "file_name",
        "business_date IS NOT NULL AS pending",
        "business_date",
        "run_no",
        "day_complete",
    )


def landing_discovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List landing zone files with their pending status, processing order and daily completeness."""
    return describe_landing(spark, Workspace(spark, data_dir, work_dir).landing(*FEEDS))


def file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per pending transaction file for reconciliation with the sender.

    ``run_date`` is the latest valid transaction date in the file, regardless of the file name.
    """
    raw_df = open_tables(spark, data_dir).read(TRANSACTION_FILES)
    is_valid = "reason IS NULL"
    totals_df = (
        parse_and_validate_lines(raw_df)
        .groupBy("file_name")
        .agg(
            *to_columns(
                f"count_if({is_valid}) AS valid_lines",
                "count(reason) AS invalid_lines",
                f"count(DISTINCT IF({is_valid}, trans_id, NULL)) AS distinct_ids",
                f"count_if({is_valid} AND {day_of('trans_date')} < business_date) AS late_lines",
                f"{total(where=is_valid)} AS total_amt",
                f"max(IF({is_valid}, {day_of('trans_date')}, NULL)) AS run_date",
            )
        )
    )
    files_df = TRANSACTION_FEED.pending_rows(raw_df.select("file_name").distinct())
    return (
        files_df.join(totals_df, "file_name", "left")
        .fillna(0)
        .selectExpr("*", "run_date - 1 AS prev_date")
    )


def transactions_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the pending transaction files into the typed staging table and return it."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.store()
    staged_df = stage_transactions(
        warehouse, _read_pending_rows(workspace, TRANSACTION_FEED)
    )
    warehouse.publish()
    return staged_df.drop("file_name", "line")


def transactions_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected transaction lines, each with its first validation error."""
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.publish(
        REJECTED_LINES, invalid_lines(workspace.tables.read(TRANSACTION_FILES))
    )


def terminals_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the pending terminal sheets and return one row per business date and terminal."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.store()
    staged_df = stage_terminals(warehouse, _read_pending_rows(workspace, TERMINAL_FEED))
    warehouse.publish()
    return staged_df.select("business_date", TERMINALS.key, *TERMINALS.attributes)


def _load_fact(
    space: Workspace, feed: Feed, fact_table: Table, load_fn: Callable[..., DataFrame]
) -> DataFrame:
    raw_df, warehouse = run_in_parallel(
        space.spark,
        partial(_read_pending_rows, space, feed),
        partial(space.continuing, fact_table),
    )
    watermarks = read_watermarks(warehouse)
    appended_df = load_fn(warehouse, raw_df, watermarks)
    save_watermarks(warehouse, watermarks)
    warehouse.publish()
    return appended_df


def transactions_fact_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new transactions to the fact table, deduplicated by ID, and return the appended rows."""
    return _load_fact(
        Workspace(spark, data_dir, work_dir),
        TRANSACTION_FEED,
        TRANSACTIONS,
        load_transactions,
    )


def blacklist_fact_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append and return the entries in the month-to-date blacklist sheets that are newer than the watermark."""
    return _load_fact(
        Workspace(spark, data_dir, work_dir), BLACKLIST_FEED, BLACKLIST, load_blacklist
    )


def store_and_archive(spark: SparkSession, locations: Locations) -> int:
    """Load all pending files into the raw tables, archive them and return the file count.

    Raw tables are partitioned by file name, so if a run stops between writing and archiving a file,
    the retry overwrites its partition. ``restore_feed`` can rebuild the files from the raw rows.
    """
    landing = Landing(spark, locations.landing)
    pending_by_feed = {
        feed: files
        for feed in FEEDS
        if (files := _get_readable_deliveries(spark, landing, feed, locations))
    }
    if not pending_by_feed:
        return 0
    warehouse = Warehouse(spark, locations.warehouse)
    warehouse.create(*(feed.raw for feed in FEEDS))

    def write_raw_rows(feed: Feed) -> None:
        warehouse.replace_parts(feed.raw, _read_raw(spark, feed, pending_by_feed[feed]))

    run_in_parallel(spark, *(partial(write_raw_rows, feed) for feed in pending_by_feed))
    warehouse.publish()
    for files in pending_by_feed.values():
        landing.archive(files, locations.archive)
    return sum(map(len, pending_by_feed.values()))


def landing_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load and archive files until none are pending; return each file's location and stored row count."""
    workspace = Workspace(spark, data_dir, work_dir)
    landing = workspace.landing(*FEEDS)
    archive = Landing(spark, workspace.locations.archive)
    while store_and_archive(spark, workspace.locations):
        pass

    file_locations = []
    for feed in FEEDS:
        for name in (delivery.file_name for delivery in landing.deliveries(feed)):
            file_locations.append((feed.kind, name, "landing", name))
        for name in (delivery.file_name for delivery in archive.deliveries(feed)):
            file_locations.append(
                (feed.kind, name.removesuffix(ARCHIVE_SUFFIX), "archive", name)
            )
    files_df = create_small_df(
        spark,
        file_locations,
        "kind string, file_name string, folder string, final_name string",
    )
    warehouse = workspace.store()
    raw_df = union_all(
        warehouse.read(f.raw).selectExpr(f"'{f.kind}' AS kind", "file_name")
        for f in FEEDS
    )
    row_counts_df = raw_df.groupBy("kind", "file_name").agg(
        *to_columns("count(1) AS rows_stored")
    )
    return files_df.join(row_counts_df, ["kind", "file_name"], "left").fillna(
        0, "rows_stored"
    )
