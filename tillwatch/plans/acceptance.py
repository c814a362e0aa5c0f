"""Validate pending files before loading so that a bad delivery cannot corrupt the warehouse."""

import logging
from datetime import date
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of
from tillwatch.plans.workspace import Locations, Workspace
from tillwatch.schemas import DELIVERY_VERDICTS, IS_OPEN, OPEN_PART, TERMINALS
from tillwatch.session import run_in_parallel, materialize, create_small_df
from tillwatch.sources.landing import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Delivery,
    Landing,
)
from tillwatch.sources.sheets import (
    listed_terminals,
    read_sheets,
    sheet_fault,
    get_valid_blacklist_entries,
)
from tillwatch.sources.transaction_files import read_lines, valid_lines
from tillwatch.warehouse.store import Warehouse

log = logging.getLogger(__name__)

MAX_LOST_SHARE = 0.05
ACCEPTED = "ACCEPTED"


class _ValidationResult(NamedTuple):
    valid_rows: int
    content_date: date | None
    lost_keys: int | None
    verdict: str


def validate_deliveries(
    spark: SparkSession, locations: Locations, max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Store and return a validation result for each pending file, and quarantine the rejected files.

    A transaction file or terminal snapshot with no valid rows is ``EMPTY``. A file whose content conflicts
    with the date in its name is ``MISDATED``. A snapshot missing more than ``max_lost_share`` of the
    previously known terminals is ``TRUNCATED``. A sheet that cannot be fully read has no valid rows.
    """
    landing = Landing(spark, locations.landing)
    warehouse = Warehouse(spark, locations.warehouse)
    transaction_results, terminal_results, blacklist_results = run_in_parallel(
        spark,
        partial(_validate_transactions, spark, landing.pending(TRANSACTION_FEED)),
        partial(
            _validate_terminals,
            warehouse,
            landing.pending(TERMINAL_FEED),
            Fraction(str(max_lost_share)),
        ),
        lambda: {
            sheet: _validate_blacklist(spark, sheet)
            for sheet in landing.pending(BLACKLIST_FEED)
        },
    )
    results = transaction_results | terminal_results | blacklist_results
    rows = [
        (file.feed.kind, file.file_name, file.business_date, *result)
        for file, result in results.items()
    ]
    warehouse.create(DELIVERY_VERDICTS)
    warehouse.replace_parts(
        DELIVERY_VERDICTS, create_small_df(spark, rows, DELIVERY_VERDICTS.ddl)
    )
    warehouse.publish()
    for file, result in results.items():
        if result.verdict != ACCEPTED:
            log.error(
                "%s is %s and is moved to %s",
                file.file_name,
                result.verdict.lower(),
                locations.quarantine,
            )
            landing.set_aside([file], locations.quarantine)
    return warehouse.read(DELIVERY_VERDICTS, [file.file_name for file in results])


def _validate_transactions(
    spark: SparkSession, files: list[Delivery]
) -> dict[Delivery, _ValidationResult]:
    by_file = valid_lines(read_lines(spark, files)).groupBy(
        "file_name", "business_date"
    )
    results_by_name = {
        name: _ValidationResult(
            row_count,
            max_date,
            None,
            ACCEPTED if max_date == business_date else "MISDATED",
        )
        for name, business_date, row_count, max_date in by_file.agg(
            *to_columns("count(1)", day_of("max(trans_date)"))
        ).collect()
    }
    return {
        file: results_by_name.get(
            file.file_name, _ValidationResult(0, None, None, "EMPTY")
        )
        for file in files
    }


def _validate_blacklist(spark: SparkSession, sheet: Delivery) -> _ValidationResult:
    """Check that no entry postdates the sheet. An empty blacklist is valid because the list resets each month."""
    [(row_count, max_date)] = (
        get_valid_blacklist_entries(_read_sheet_or_empty(spark, sheet))
        .selectExpr("count(1)", "max(entry_dt)")
        .collect()
    )
    return _ValidationResult(
        row_count,
        max_date,
        None,
        "MISDATED" if max_date and max_date > sheet.business_date else ACCEPTED,
    )


def _validate_terminals(
    warehouse: Warehouse, sheets: list[Delivery], max_lost_share: Fraction
) -> dict[Delivery, _ValidationResult]:
    """Compare each terminal snapshot with the last accepted one, or with the history until one is accepted."""
    active_terminals = warehouse.read(TERMINALS.history, [OPEN_PART]).filter(
        f"{IS_OPEN} AND deleted_flg = 0"
    )
    known_keys = active_terminals.select(TERMINALS.key).distinct()
    results = {}
    for sheet in sheets:
        snapshot_keys = materialize(
            listed_terminals(_read_sheet_or_empty(warehouse.spark, sheet)).select(
                TERMINALS.key
            )
        )
        joined = known_keys.alias("known").join(
            snapshot_keys.alias("listed"), TERMINALS.key, "full"
        )
        counts = joined.selectExpr(
            f"count(known.{TERMINALS.key})",
            f"count(listed.{TERMINALS.key})",
            "count(1)",
        )
        [(known_count, row_count, joined_count)] = counts.collect()
        missing_count = joined_count - row_count
        verdict = (
            "EMPTY"
            if not row_count
            else (
                "TRUNCATED"
                if missing_count > max_lost_share * known_count
                else ACCEPTED
            )
        )
        results[sheet] = _ValidationResult(row_count, None, missing_count, verdict)
        if verdict == ACCEPTED:
            known_keys = snapshot_keys
    return results


def _read_sheet_or_empty(spark: SparkSession, sheet: Delivery) -> DataFrame:
    return read_sheets(spark, sheet.feed, [] if sheet_fault(spark, sheet) else [sheet])


def delivery_acceptance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_lost_share: float = MAX_LOST_SHARE,
) -> DataFrame:
    """Validate all pending files and quarantine those that are empty, misdated or truncated."""
    workspace = Workspace(spark, data_dir, work_dir)
    run_in_parallel(
        spark,
        partial(workspace.landing, *FEEDS),
        partial(workspace.continuing, TERMINALS.history),
    )
    return validate_deliveries(spark, workspace.locations, max_lost_share)
