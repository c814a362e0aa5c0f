"""Read and validate the two daily sheets: the full terminal snapshot and the month's passport blacklist.

A sheet is an XLSX workbook with a header row and columns in schema order. The same file name may also
hold CSV with the same layout or, for data too large for either, Parquet, which is splittable and
includes a ``row_no`` column. The format is detected from the file's magic bytes.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import to_columns
from tillwatch.functions.text import parse_date
from tillwatch.schemas import TERMINALS
from tillwatch.session import run_in_parallel, create_small_df, union_all
from tillwatch.sources import workbook
from tillwatch.sources.files import FileSystemClient
from tillwatch.sources.landing import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    Delivery,
    Feed,
    Landing,
)

log = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"
# Excel stores dates as the number of days since this epoch.
_EXCEL_EPOCH = "DATE '1899-12-30'"
_DATE_COLUMNS = ("entry_dt",)
_EXTRA_CELLS_MESSAGE = "it has values beyond its columns or on a further worksheet"

_TERMINAL_REJECT_REASON = "IF(nullif(terminal_id, '') IS NULL, 'NO_ID', NULL)"
_BLACKLIST_REJECT_REASON = f"""CASE WHEN nullif(passport_num, '') IS NULL THEN 'NO_PASSPORT'
                          WHEN {parse_date("entry_dt")} IS NULL THEN 'BAD_DATE' END"""


def sheet_fault(spark: SparkSession, delivery: Delivery) -> str | None:
    """Return the reason to reject the whole sheet, or None if it is valid.

    Terminals missing from a snapshot are deleted, so a failed or partial upload must never be accepted
    as an empty or complete snapshot. A valid header names every column and contains no digits.
    """
    columns = _get_sheet_columns(delivery.feed)
    paths = delivery.pieces
    magic = _read_magic_bytes(spark, delivery)
    if not magic:
        return "it is empty"
    if magic == _PARQUET_MAGIC:
        has_header = set(columns) <= set(spark.read.parquet(*paths).columns)
    elif magic == workbook.MAGIC:
        df = workbook.read_workbooks(spark, paths)
        summary_df = df.selectExpr(
            "collect_list(cells) FILTER (WHERE is_first)",
            f"any({_has_extra_cells(columns)})",
        )
        [(first_rows, has_extra_cells)] = summary_df.collect()
        if has_extra_cells:
            return _EXTRA_CELLS_MESSAGE
        has_header = len(first_rows) == len(paths) and all(
            _is_header(cells, columns) for cells in first_rows
        )
    else:
        has_header = all(
            _is_header(
                _build_csv_reader(spark, columns).csv(path).first() or (), columns
            )
            for path in paths
        )
    if not has_header:
        return "it has no header"
    if (
        delivery.feed is TERMINAL_FEED
        and read_sheets(spark, TERMINAL_FEED, [delivery]).isEmpty()
    ):
        return "it lists nothing"
    return None


def validate_sheets(
    spark: SparkSession,
    landing: Landing,
    sheets: Sequence[Delivery],
    quarantine_root: str,
) -> list[Delivery]:
    """Return the valid ``sheets``. Invalid ones are moved to ``quarantine_root`` and treated as undelivered."""
    valid_sheets = []
    for sheet, error in zip(
        sheets,
        run_in_parallel(
            spark, *(partial(sheet_fault, spark, sheet) for sheet in sheets)
        ),
    ):
        if error:
            log.error(
                "%s is not loaded but moved to %s: %s",
                sheet.file_name,
                quarantine_root,
                error,
            )
            landing.set_aside([sheet], quarantine_root)
        else:
            valid_sheets.append(sheet)
    return valid_sheets


def read_sheets(
    spark: SparkSession, feed: Feed, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read a feed's sheets as raw rows with every cell as a string. The read fails rather than dropping cells."""
    columns = _get_sheet_columns(feed)
    sheet_dfs = [create_small_df(spark, [], feed.raw.ddl)]
    for delivery in (delivery for delivery in deliveries if delivery.pieces):
        magic = _read_magic_bytes(spark, delivery)
        if magic == _PARQUET_MAGIC:
            df = spark.read.schema(feed.raw.ddl).parquet(*delivery.pieces)
        elif magic == workbook.MAGIC:
            df = _read_workbooks(spark, columns, delivery.pieces)
        else:
            df = _read_csv(spark, columns, delivery.pieces)
        sheet_dfs.append(df.withColumn("file_name", F.lit(delivery.file_name)))
    return union_all(sheet_dfs)


def _get_sheet_columns(feed: Feed) -> list[str]:
    return [name for name in feed.raw.columns if name not in ("file_name", "row_no")]


def _read_magic_bytes(spark: SparkSession, delivery: Delivery) -> bytes:
    return (
        FileSystemClient(spark).read_bytes(delivery.pieces[0], 4)
        if delivery.pieces
        else b""
    )


def _is_header(cells: Sequence[str | None], columns: Sequence[str]) -> bool:
    return len(cells) == len(columns) and all(
        cell and not any(map(str.isdigit, cell)) for cell in cells
    )


def _has_extra_cells(columns: Sequence[str]) -> str:
    return f"(sheet_no > 0 OR size(cells) > {len(columns)})"


def _build_csv_reader(spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
    """Build a CSV reader that allows line breaks in cells. Each file is read sequentially by a single task."""
    return spark.read.schema(", ".join(f"{name} string" for name in columns)).options(
        multiLine=True, escape='"'
    )


def _read_csv(
    spark: SparkSession, columns: Sequence[str], paths: Sequence[str]
) -> DataFrame:
    reader = _build_csv_reader(spark, columns).options(header=True, mode="FAILFAST")
    return union_all(map(reader.csv, paths)).selectExpr(
        "monotonically_increasing_id() + 2 AS row_no", "*"
    )


def _read_workbooks(
    spark: SparkSession, columns: Sequence[str], paths: Sequence[str]
) -> DataFrame:
    def build_cell_expr(index: int, name: str) -> str:
        value_expr = f"get(cells, {index})"
        if name not in _DATE_COLUMNS:
            return f"{value_expr} AS {name}"
        date_expr = (
            f"{_EXCEL_EPOCH} + try_cast(try_cast({value_expr} AS DOUBLE) AS INT)"
        )
        return f"IF(get(numeric, {index}), CAST({date_expr} AS STRING), {value_expr}) AS {name}"

    extra_cells_check = f"assert_true(NOT {_has_extra_cells(columns)}, 'a sheet cannot be read whole: {_EXTRA_CELLS_MESSAGE}') IS NULL"
    df = workbook.read_workbooks(spark, paths).filter(
        f"{extra_cells_check} AND NOT is_first"
    )
    return df.selectExpr(
        "row_no", *(build_cell_expr(index, name) for index, name in enumerate(columns))
    )


def listed_terminals(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid pending rows by business date and terminal, keeping the last row in the sheet."""
    attribute_exprs = ", ".join(
        f"nullif({name}, '') AS {name}" for name in TERMINALS.attributes
    )
    return (
        TERMINAL_FEED.pending_rows(raw_df)
        .filter(f"{_TERMINAL_REJECT_REASON} IS NULL")
        .groupBy("business_date", "terminal_id")
        .agg(*to_columns(f"max_by(struct({attribute_exprs}), row_no) AS cells"))
        .selectExpr("business_date", "terminal_id", "cells.*")
    )


def get_invalid_terminals(raw_df: DataFrame) -> DataFrame:
    return _select_invalid_rows(
        TERMINAL_FEED.pending_rows(raw_df), _TERMINAL_REJECT_REASON
    )


def get_valid_blacklist_entries(raw_df: DataFrame) -> DataFrame:
    """Return the valid, typed entries from pending blacklist sheets, without deduplicating."""
    valid_df = BLACKLIST_FEED.pending_rows(raw_df).filter(
        f"{_BLACKLIST_REJECT_REASON} IS NULL"
    )
    return valid_df.selectExpr(
        "passport_num", "try_cast(entry_dt AS DATE) AS entry_dt", "business_date"
    )


def get_invalid_blacklist_entries(raw_df: DataFrame) -> DataFrame:
    return _select_invalid_rows(
        BLACKLIST_FEED.pending_rows(raw_df), _BLACKLIST_REJECT_REASON
    )


def _select_invalid_rows(df: DataFrame, reason_expr: str) -> DataFrame:
    return df.selectExpr("*", f"{reason_expr} AS reason").filter("reason IS NOT NULL")
