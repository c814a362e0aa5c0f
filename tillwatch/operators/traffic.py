"""Profile transaction volume and skew to plan downstream processing."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row

from tillwatch.functions import to_columns
from tillwatch.functions.dates import epoch_seconds, is_in_days
from tillwatch.operators.joins import (
    SAMPLE_ROWS,
    HotKeys,
    frequent_items_expr,
    select_hot_keys,
    join_lookup,
    get_oversized_keys,
    sample_rows,
)
from tillwatch.operators.sequences import (
    TimeSlices,
    find_burst_split_points,
    compute_slice_width,
)
from tillwatch.operators.timelines import Period

_KEY_COLUMNS = ("trans_id", "card_num", "terminal")
# This fraction of the sample is enough to locate traffic bursts.
_LANDMARK_SHARE = 0.04


class TrafficProfile:
    """The time distribution and hot keys of a set of transactions.

    Each statistic is computed lazily by scanning only the columns it needs. The driver collects
    one row per day and a few thousand sampled values. ``margin_seconds`` is the lookback and
    lookahead required around each transaction.
    """

    def __init__(self, operations: DataFrame, margin_seconds: int = 0):
        self.operations = operations
        self.margin_seconds = margin_seconds

    @cached_property
    def _by_day(self) -> list[Row]:
        aggregations = to_columns(
            "count(1) AS ops",
            "min(trans_date) AS earliest",
            "max(trans_date) AS latest",
        )
        return sorted(self.operations.groupBy("trans_day").agg(*aggregations).collect())

    @property
    def row_count(self) -> int:
        return sum(stats.ops for stats in self._by_day)

    @cached_property
    def days(self) -> set[date]:
        """The dates that have a transaction or fall within the margin of one."""
        periods = (
            Period.around(stats.earliest, stats.latest, self.margin_seconds)
            for stats in self._by_day
        )
        return {day for period in periods for day in period.days}

    def days_with_more_than(self, row_threshold: float) -> set[date]:
        return {stats.trans_day for stats in self._by_day if stats.ops > row_threshold}

    @property
    def period(self) -> Period:
        return Period.spanning(self.days)

    @cached_property
    def sketches(self) -> Row | None:
        """Summary statistics from a sample, or None if all rows fit in a single task."""
        if self.row_count <= SAMPLE_ROWS:
            return None
        sample_df = sample_rows(self.operations, self.row_count).selectExpr(
            "*", f"rand(1) < {_LANDMARK_SHARE} AS marks"
        )
        time_sample_expr = f"collect_set(struct({epoch_seconds('trans_date')}, trans_id)) FILTER (WHERE marks) AS landmarks"
        frequent_key_exprs = (
            f"{frequent_items_expr(name)} AS {name}"
            for name in _KEY_COLUMNS
            if name in self.operations.columns
        )
        return sample_df.selectExpr(
            "count(1) AS size", time_sample_expr, *frequent_key_exprs
        ).collect()[0]

    @cached_property
    def slices(self) -> TimeSlices:
        """The time slices used to partition ordered windows."""
        cores = self.operations.sparkSession.sparkContext.defaultParallelism
        peak_daily_rows = max((stats.ops for stats in self._by_day), default=0)
        slice_seconds = compute_slice_width(
            self.row_count, len(self._by_day), peak_daily_rows, cores
        )
        return TimeSlices(
            slice_seconds,
            (
                find_burst_split_points(self.sketches.landmarks, slice_seconds, cores)
                if self.sketches
                else ()
            ),
        )

    def hot(self, column: str) -> HotKeys:
        return (
            select_hot_keys(self.sketches[column], self.sketches.size)
            if self.sketches
            else {}
        )

    def on_its_days(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to ``days``. This does not prune files, so read only the parts for those days."""
        return df.filter(is_in_days("trans_day", self.days))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        how: str,
        extra_condition: str = "true",
    ) -> DataFrame:
        return join_lookup(
            df, lookup_df, join_key, how, extra_condition, self.hot(join_key)
        )

    def sortable(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` if any transaction has more duplicates than one task can sort.

        Ordered windows already drop duplicates, which avoids the extra shuffle of ``distinct``. However,
        only ``distinct`` deduplicates before the shuffle, so it is used when duplication is heavy.
        """
        return df.distinct() if get_oversized_keys(df, self.hot("trans_id")) else df
