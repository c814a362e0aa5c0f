"""High watermarks for incremental loads: the latest timestamp loaded from each source. They never decrease."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.functions.dates import NEVER_LOADED, literal, midnight
from tillwatch.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST,
    TERMINALS,
    TRANSACTIONS,
    WATERMARKS,
    Table,
)
from tillwatch.session import create_small_df, union_all
from tillwatch.sources.tables import Tables
from tillwatch.warehouse.store import Warehouse

# Maps each source to its target table and the timestamp expression that defines its watermark.
# Terminals arrive as a full snapshot and need no watermark.
_WATERMARK_SPECS: dict[str, tuple[Table, str]] = {
    **{
        d.name: (d.history, "IF(deleted_flg = 0, effective_from_dt, NULL)")
        for d in BANK_DIMENSIONS
    },
    "blacklist": (BLACKLIST, midnight("entry_dt")),
    "transactions": (TRANSACTIONS, "trans_date"),
}
SOURCES = tuple(_WATERMARK_SPECS)

Watermarks = dict[str, datetime]


def get_initial_watermarks() -> Watermarks:
    return dict.fromkeys(SOURCES, NEVER_LOADED)


def get_source_names(tables: Collection[Table]) -> set[str]:
    """Return the names of the sources that feed ``tables``."""
    targets = {source: table for source, (table, _) in _WATERMARK_SPECS.items()} | {
        TERMINALS.name: TERMINALS.history
    }
    return {source for source, table in targets.items() if table in tables}


def derive_watermarks(tables: Tables, loaded_tables: Iterable[Table]) -> Watermarks:
    """Derive watermarks from the data in ``loaded_tables``. Other sources keep their initial watermark."""
    loaded_tables = set(loaded_tables)
    watermark_dfs = [
        tables.read(table).selectExpr(
            f"'{source}' AS source", f"max({timestamp_expr}) AS mark"
        )
        for source, (table, timestamp_expr) in _WATERMARK_SPECS.items()
        if table in loaded_tables
    ]
    rows = union_all(watermark_dfs).collect() if watermark_dfs else []
    return get_initial_watermarks() | {
        source: watermark for source, watermark in rows if watermark is not None
    }


def read_watermarks(warehouse: Warehouse) -> Watermarks:
    return dict(warehouse.read(WATERMARKS).collect())


def save_watermarks(warehouse: Warehouse, watermarks: Watermarks) -> None:
    df = create_small_df(warehouse.spark, watermarks.items(), WATERMARKS.ddl)
    warehouse.replace(WATERMARKS, df.coalesce(1))


def advance_watermark(
    watermark: datetime, df: DataFrame, timestamp_expr: str
) -> datetime:
    """Return the later of ``watermark`` and the maximum ``timestamp_expr`` in ``df``."""
    [(latest,)] = df.selectExpr(f"max({timestamp_expr})").collect()
    return max(watermark, latest or watermark)


@dataclass(frozen=True)
class MovingMark:
    """A source's running watermark over several days, computed from each day's latest timestamp.

    Precomputing it allows a multi-day backlog to be filtered in one scan instead of one per day.
    """

    start: datetime
    latest_by_day: Mapping[date, datetime]

    @classmethod
    def over(
        cls, df: DataFrame, day_col: str, timestamp_expr: str, start: datetime
    ) -> "MovingMark":
        latest = (
            df.groupBy(day_col)
            .agg(*to_columns(f"max({timestamp_expr}) AS latest"))
            .filter("latest IS NOT NULL")
        )
        return cls(start, dict(latest.collect()))

    def before(self, day: date) -> datetime:
        return max(
            [
                self.start,
                *(timestamp for d, timestamp in self.latest_by_day.items() if d < day),
            ]
        )

    def after(self, day: date = date.max) -> datetime:
        return max(self.before(day), self.latest_by_day.get(day, self.start))

    def applied_on(self, day_col: str) -> str:
        """Return a SQL expression for the watermark in effect at the start of each row's ``day_col``."""
        if not self.latest_by_day:
            return literal(self.start)
        pairs = ", ".join(
            f"{literal(d)}, {literal(self.before(d))}" for d in self.latest_by_day
        )
        return f"try_element_at(map({pairs}), {day_col})"
