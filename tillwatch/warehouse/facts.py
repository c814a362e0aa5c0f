"""Load steps for the two append-only fact tables: transactions and blacklisted passports.

Each step writes through a ``Warehouse`` and leaves publishing to the caller. The steps are
idempotent: rerunning one with the same input inserts no rows.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of, is_in_days, literal, midnight
from tillwatch.operators.joins import held_keys
from tillwatch.operators.timelines import Period
from tillwatch.schemas import (
    ARCHIVES,
    BLACKLIST,
    DELIVERED_TRANSACTIONS,
    REJECTED_LINES,
    REJECTED_BLACKLIST_ENTRIES,
    STAGED_BLACKLIST,
    STAGED_TRANSACTIONS,
    TRANSACTIONS,
)
from tillwatch.session import run_in_parallel, new_checkpoint_path
from tillwatch.sources.sheets import (
    get_invalid_blacklist_entries,
    get_valid_blacklist_entries,
)
from tillwatch.sources.tables import Tables
from tillwatch.sources.transaction_files import invalid_lines, valid_lines
from tillwatch.warehouse.store import Partitions, Warehouse
from tillwatch.warehouse.watermarks import MovingMark, Watermarks

log = logging.getLogger(__name__)

LISTING_TIME = midnight("entry_dt")

# Above this fraction of the fact table, shuffling and writing a copy costs more than the scans it saves.
_MAX_COPIED_SHARE = 0.25

# Limits the number of range predicates evaluated for each scanned id.
_MAX_ID_RANGES = 8


def stage_transactions(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the staging table with the valid ``raw`` lines and quarantine the invalid ones."""
    staged, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(STAGED_TRANSACTIONS, valid_lines(raw)),
        lambda: warehouse.replace_parts(REJECTED_LINES, invalid_lines(raw)),
    )
    return staged


def _summarize_staged(staged: DataFrame) -> list[Row]:
    """Return the line count, id range and latest timestamp per transaction day and file, sorted by day."""
    day_expr = f"coalesce({day_of('trans_date')}, {literal(date.min)}) AS day"
    id_bounds = to_columns("min(trans_id) AS least", "max(trans_id) AS greatest")
    measures = to_columns("count(1) AS lines", "max(trans_date) AS latest")
    summary = (
        staged.groupBy(*to_columns(day_expr), "business_date", "file_name")
        .agg(*id_bounds, *measures)
        .collect()
    )
    return sorted(summary, key=lambda row: row.day)


def _build_id_range_filter(summary: Sequence[Row]) -> Column:
    """Build an id filter for Parquet predicate pushdown: one range per group of days, split at the largest gaps."""
    rows = [row for row in summary if row.least is not None]
    if any("\N{REPLACEMENT CHARACTER}" in row.least + row.greatest for row in rows):
        # An id that is not valid UTF-8 is altered by collect(), so it cannot be used as a bound.
        return F.lit(True)
    gaps = {
        i: (later.day - earlier.day).days
        for i, (earlier, later) in enumerate(pairwise(rows), 1)
    }
    split_points = sorted(
        i for i in nlargest(_MAX_ID_RANGES - 1, gaps, key=gaps.get) if gaps[i] > 1
    )
    groups = (
        rows[start:end]
        for start, end in pairwise([0, *split_points, len(rows)])
        if start < end
    )
    condition = F.lit(False)
    for group in groups:
        condition |= F.col("trans_id").between(
            min(row.least for row in group), max(row.greatest for row in group)
        )
    return condition


def new_transactions(
    staged: DataFrame, existing: DataFrame, summary: Sequence[Row] | None = None
) -> DataFrame:
    """Return the first row, by business date and line, for each staged id that is not in ``existing``.

    An id can be redelivered with a different date, so the check cannot prune by date. It reads only
    the id column, and only from files that overlap the staged id range of a group of days. With a
    single range for all days, one old id would force a scan of every file written since.
    """
    summary = _summarize_staged(staged) if summary is None else summary
    existing_ids = held_keys(
        existing.filter(_build_id_range_filter(summary)),
        staged,
        "trans_id",
        sum(row.lines for row in summary),
    )
    rank_expr = "row_number() OVER (PARTITION BY trans_id ORDER BY business_date, line)"
    deduplicated = staged.selectExpr("*", f"{rank_expr} AS rank").filter("rank = 1")
    return deduplicated.select(*DELIVERED_TRANSACTIONS.columns).join(
        existing_ids, "trans_id", "left_anti"
    )


def get_loaded_ids(tables: Tables) -> DataFrame:
    """Return the ``trans_id`` of every row ever loaded, whether live or archived."""
    live_ids = tables.read(TRANSACTIONS).select("trans_id")
    archive = ARCHIVES[DELIVERED_TRANSACTIONS]
    if (
        isinstance(tables, Warehouse)
        and tables.holds(archive)
        and tables.paths(archive)
    ):
        return live_ids.unionByName(tables.read(archive).select("trans_id"))
    return live_ids


def load_transactions(
    warehouse: Warehouse, raw: DataFrame, marks: Watermarks
) -> DataFrame:
    """Stage ``raw`` lines, append all new transactions including late arrivals, and return the inserted rows."""
    staged = stage_transactions(warehouse, raw)
    summary = _summarize_staged(staged)
    inserted = warehouse.append(
        DELIVERED_TRANSACTIONS,
        new_transactions(staged, get_loaded_ids(warehouse), summary),
    )
    last_day_by_file = {row.file_name: row for row in summary}
    for file_name, stats in last_day_by_file.items():
        marks["transactions"] = max(marks["transactions"], stats.latest)
        if stats.day != stats.business_date:
            log.warning(
                "%s may be misnamed: its latest transaction is of %s",
                file_name,
                stats.day,
            )
    return inserted


@dataclass(frozen=True)
class FactFiles:
    """Reads the fact table by day, skipping attached files outside the requested days.

    Parquet cannot skip data by ``trans_date``, so ``periods`` records the date range of each file under the
    unpartitioned paths in ``undivided``. If the table's unpartitioned paths differ, no files are skipped.
    """

    undivided: Sequence[str] = ()
    periods: Mapping[str, Period] = field(default_factory=dict)
    wanted_share: float = 0.0

    @classmethod
    def of(cls, warehouse: Warehouse, days: Collection[date] = ()) -> "FactFiles":
        """Compute each file's date range and the overall fraction of rows on ``days`` in one single-column scan."""
        if not warehouse.has_attached(TRANSACTIONS):
            return cls()
        unpartitioned = warehouse.read(TRANSACTIONS, parts=[])
        file_days = unpartitioned.selectExpr(
            "_metadata.file_path", f"{day_of('trans_date')} AS day"
        )
        by_file = file_days.filter(Period(date.min, date.max).holds("day")).groupBy(
            "file_path"
        )
        counts = to_columns(
            f"count_if({is_in_days('day', days)}) AS wanted", "count(1) AS held"
        )
        file_stats = by_file.agg(
            *to_columns("min(day) AS first", "max(day) AS last"), *counts
        ).collect()
        periods = {row.file_path: Period(row.first, row.last) for row in file_stats}
        selectivity = sum(row.wanted for row in file_stats) / max(
            sum(row.held for row in file_stats), 1
        )
        return cls(warehouse.paths(TRANSACTIONS, parts=[]), periods, selectivity)

    def read(self, warehouse: Warehouse, days: set[date]) -> DataFrame:
        """Read all transactions on ``days``. The result may also include other days."""
        return self._read(warehouse, days, self._files_on(days))

    def read_undivided(self, warehouse: Warehouse, days: set[date]) -> DataFrame:
        """Like ``read``, but only for unpartitioned data."""
        return self._read(warehouse, [], self._files_on(days))

    def read_from(self, warehouse: Warehouse, first_day: date) -> DataFrame:
        """Read all transactions on or after ``first_day``. The result may also include earlier days."""
        parts = [
            day for day in warehouse.parts(TRANSACTIONS) if day >= first_day.isoformat()
        ]
        return self._read(
            warehouse,
            parts,
            [path for path, period in self.periods.items() if period.last >= first_day],
        )

    def _files_on(self, days: set[date]) -> list[str]:
        return [
            path
            for path, period in self.periods.items()
            if any(period.first <= day <= period.last for day in days)
        ]

    def _read(
        self, warehouse: Warehouse, parts: Partitions, file_paths: list[str]
    ) -> DataFrame:
        if (
            len(file_paths) == len(self.periods)
            or warehouse.paths(TRANSACTIONS, parts=[]) != self.undivided
        ):
            return warehouse.read(TRANSACTIONS, parts)
        unpartitioned = warehouse.read(TRANSACTIONS, parts=[]).filter(
            F.col("_metadata.file_path").isin(file_paths)
        )
        return warehouse.read_divided(TRANSACTIONS, parts).unionByName(unpartitioned)


class BacklogDays:
    """Reads the fact table by day for a backlog of runs that together need the given ``days``.

    Parquet cannot skip data by ``trans_date``, so every run would fully scan attached data that has not
    been compacted yet. To avoid this, its rows for those days are copied once to the shared folder.
    """

    def __init__(
        self, warehouse: Warehouse, days: set[date], fact: FactFiles = FactFiles()
    ):
        self._days = days
        self._extract = Warehouse(
            warehouse.spark, new_checkpoint_path(warehouse.spark, "backlog")
        )
        unpartitioned = fact.read_undivided(warehouse, days)
        self._extract.create(TRANSACTIONS)
        self._extract.append(
            TRANSACTIONS, unpartitioned.filter(is_in_days(day_of("trans_date"), days))
        )
        self._extract.files.discard_at_exit(self._extract.root)

    @classmethod
    def if_worthwhile(
        cls, warehouse: Warehouse, days: set[date]
    ) -> "BacklogDays | FactFiles":
        """Copy the rows for ``days`` unless they make up much of the table, as when late data spans its history.

        The scan that checks this also collects file date ranges, so runs can still skip files without a copy.
        """
        fact = FactFiles.of(warehouse, days)
        return (
            cls(warehouse, days, fact)
            if fact.wanted_share <= _MAX_COPIED_SHARE
            else fact
        )

    def read(self, warehouse: Warehouse, days: set[date]) -> DataFrame:
        if not days <= self._days:
            return warehouse.read(TRANSACTIONS, days)
        return warehouse.read_divided(TRANSACTIONS, days).unionByName(
            self._extract.read(TRANSACTIONS, days)
        )


def new_listings(entries: DataFrame, watermark: MovingMark) -> DataFrame:
    """Return the distinct entries of each month-to-date sheet that are newer than its business date's watermark."""
    return entries.filter(
        f"{LISTING_TIME} > {watermark.applied_on('business_date')}"
    ).distinct()


def load_blacklist(
    warehouse: Warehouse, raw: DataFrame, marks: Watermarks
) -> DataFrame:
    """Stage and append new entries from the ``raw`` sheets, quarantine invalid rows and return the inserted rows."""
    entries = get_valid_blacklist_entries(raw)
    watermark = MovingMark.over(
        entries, "business_date", LISTING_TIME, marks["blacklist"]
    )
    new_entries, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(STAGED_BLACKLIST, new_listings(entries, watermark)),
        lambda: warehouse.replace_parts(
            REJECTED_BLACKLIST_ENTRIES, get_invalid_blacklist_entries(raw)
        ),
    )
    warehouse.append(BLACKLIST, new_entries)
    marks["blacklist"] = watermark.after()
    return new_entries
