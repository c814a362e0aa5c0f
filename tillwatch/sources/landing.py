"""Discover, archive and quarantine the three daily files that upstream systems write to the landing zone.

A delivery is a single file or, if very large, a directory of the same name holding part files in
name order. Deliveries are stored either in the landing root or in a subdirectory per feed.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import (
    BLACKLIST_SHEETS,
    TERMINAL_SHEETS,
    TRANSACTION_FILES,
    Table,
)
from tillwatch.sources.files import FileSystemClient

ARCHIVE_SUFFIX = ".backup"


@dataclass(frozen=True)
class Feed:
    """A daily feed whose files are named ``<prefix>DDMMYYYY.<extension>``."""

    kind: str
    prefix: str
    extensions: tuple[str, ...]
    raw: Table

    @property
    def pattern(self) -> str:
        date_pattern = "([0-9]{2})([0-9]{2})(?!0000)([0-9]{4})"
        return f"{self.prefix}{date_pattern}[.](?:{'|'.join(self.extensions)})"

    def business_date(self, file_name: str) -> date | None:
        """Parse the date from a file name. Return None for backups, incomplete uploads and invalid dates."""
        match = re.fullmatch(self.pattern, file_name)
        try:
            return (
                datetime.strptime(" ".join(match.groups()), "%d %m %Y").date()
                if match
                else None
            )
        except ValueError:
            return None

    def pending_rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``file_name`` is a valid pending file name, and add ``business_date``."""
        day, month, year = (
            f"substr(file_name, {len(self.prefix) + pos}, {n})"
            for pos, n in ((1, 2), (3, 2), (5, 4))
        )
        matched_df = df.filter(rf"file_name RLIKE r'^{self.pattern}\z'")
        dated_df = matched_df.selectExpr(
            "*",
            f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE) AS business_date",
        )
        return dated_df.filter("business_date IS NOT NULL")

    def rows_by_day(self, raw_df: DataFrame) -> dict[date, DataFrame]:
        """Split the raw rows of pending files by business date, in date order."""
        names_by_day = defaultdict(list)
        for row in raw_df.select("file_name").distinct().collect():
            if day := self.business_date(row.file_name):
                names_by_day[day].append(row.file_name)
        return {
            day: raw_df.filter(raw_df.file_name.isin(names_by_day[day]))
            for day in sorted(names_by_day)
        }


TRANSACTION_FEED = Feed(
    "transactions", "transactions_", ("txt", "csv"), TRANSACTION_FILES
)
TERMINAL_FEED = Feed("terminals", "terminals_", ("xlsx",), TERMINAL_SHEETS)
BLACKLIST_FEED = Feed("blacklist", "passport_blacklist_", ("xlsx",), BLACKLIST_SHEETS)
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)


@dataclass(frozen=True)
class Delivery:
    """A file in the landing zone. It is pending if it has a ``business_date``."""

    feed: Feed
    file_name: str
    path: str
    pieces: tuple[str, ...]

    @property
    def business_date(self) -> date | None:
        return self.feed.business_date(self.file_name)


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark
        self._files = FileSystemClient(spark)

    def folder(self, feed: Feed) -> str:
        feed_dir = f"{self.root}/{feed.kind}"
        return feed_dir if self._files.exists(feed_dir) else self.root

    def deliveries(self, feed: Feed) -> list[Delivery]:
        """List all deliveries for the feed, whether or not they are pending."""
        feed_dir = self.folder(feed)
        deliveries = []
        for entry in self._files.entries(feed_dir):
            if feed_dir != self.root or entry.name.startswith(feed.prefix):
                part_files = (
                    self._files.data_entries(entry.path) if entry.is_folder else [entry]
                )
                deliveries.append(
                    Delivery(
                        feed, entry.name, entry.path, tuple(p.path for p in part_files)
                    )
                )
        return deliveries

    def pending(self, feed: Feed, day: date | None = None) -> list[Delivery]:
        """List pending deliveries in business date order, optionally filtered to one ``day``."""
        all_pending = [
            delivery for delivery in self.deliveries(feed) if delivery.business_date
        ]
        selected = [
            delivery
            for delivery in all_pending
            if day in (None, delivery.business_date)
        ]
        return sorted(selected, key=lambda delivery: delivery.business_date)

    def archive(self, deliveries: Iterable[Delivery], archive_root: str) -> None:
        """Move processed files to the archive, preserving the landing zone's directory layout.

        A file redelivered under the same name gets a numeric suffix, so no backup is overwritten.
        """
        self._move_out(deliveries, archive_root, _backup_suffix)

    def set_aside(self, deliveries: Iterable[Delivery], quarantine_root: str) -> None:
        """Quarantine rejected files unchanged so corrected ones can land. Name collisions get a numeric suffix."""
        self._move_out(
            deliveries, quarantine_root, lambda copy: "" if copy == 1 else f".{copy}"
        )

    def _move_out(
        self, deliveries: Iterable[Delivery], root: str, suffix_fn: Callable[[int], str]
    ) -> None:
        for delivery in deliveries:
            base_path = root + delivery.path.removeprefix(self.root)
            candidate_paths = (
                base_path + suffix_fn(copy) for copy in itertools.count(1)
            )
            self._files.move(
                delivery.path,
                next(path for path in candidate_paths if not self._files.exists(path)),
            )

    def recall(self, archive_root: str, copy: int = 1) -> int:
        """Move archived files back to the landing zone for reprocessing and return the number moved.

        ``copy`` selects which delivery of each file name to restore, counting from 1.
        """
        archive = Landing(self._spark, archive_root)
        suffix = _backup_suffix(copy)
        backup_paths = [
            backup.path
            for feed in FEEDS
            for backup in archive.deliveries(feed)
            if backup.file_name.endswith(suffix)
            and feed.business_date(backup.file_name.removesuffix(suffix))
        ]
        for path in backup_paths:
            self._files.move(
                path, self.root + path.removeprefix(archive_root).removesuffix(suffix)
            )
        return len(backup_paths)


def _backup_suffix(copy: int) -> str:
    return ARCHIVE_SUFFIX if copy == 1 else f".{copy}{ARCHIVE_SUFFIX}"
