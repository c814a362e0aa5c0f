"""Incrementally maintain a fraud mart that matches a full recompute over the current warehouse.

The daily job evaluates each transaction once. Here, late transactions, dimension history changes and new
blacklist entries can insert, update or delete alerts. Each alert is dated the day after its transaction.
"""

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import CHANGE_TIME, day_of
from tillwatch.operators.rules import Rules
from tillwatch.plans.daily import DayLoad, pending_days
from tillwatch.plans.workspace import Locations
from tillwatch.schemas import (
    BANK_DIMENSIONS,
    CORE_TABLES,
    DELIVERED_TRANSACTIONS,
    DIMENSIONS,
    MART,
    STAGED_BLACKLIST,
)
from tillwatch.session import run_in_parallel, union_all
from tillwatch.sources.landing import FEEDS, Landing
from tillwatch.sources.operational import OperationalSource, Snapshots
from tillwatch.streaming.feeds import Sink, StreamingWorkspace
from tillwatch.streaming.loads import arrivals
from tillwatch.warehouse.facts import FactFiles
from tillwatch.warehouse.mart import (
    restate_around,
    restate_days,
    take_up,
    unreported_days,
)
from tillwatch.warehouse.store import Warehouse

_IS_LIVE = f"{MART.name}/live"


class _RestatingLoad(DayLoad):
    """A daily load whose report step recomputes every alert the load may have affected."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        source: OperationalSource,
        day: date,
        fact: FactFiles,
    ):
        super().__init__(spark, locations, source, day)
        self._fact = fact

    def report(self, rules: Rules) -> None:
        new_df = (
            take_up(self.warehouse, self.day)
            if self.day in unreported_days(self.warehouse)
            else self.added
        )
        if first_changed_day := self._first_changed_day():
            restate_days(self.warehouse, first_changed_day, rules, new_df, self._fact)
        elif new_df is not None:
            restate_around(self.warehouse, new_df, rules, fact=self._fact)
        if new_df is not None:
            self.warehouse.merge_small_folders(DELIVERED_TRANSACTIONS)

    def _first_changed_day(self) -> date | None:
        """Return the earliest date this load's dimension changes or blacklist entries can affect, if it has any."""
        read = self.warehouse.read
        change_dfs = [
            read(d.staging).selectExpr(f"{day_of(CHANGE_TIME)} AS entry_dt")
            for d in BANK_DIMENSIONS
        ]
        [(min_staged_date,)] = (
            union_all([*change_dfs, read(STAGED_BLACKLIST)], pad=True)
            .selectExpr("min(entry_dt)")
            .collect()
        )
        history_changed = any(
            self.warehouse.paths(d.history) != self.before.paths(d.history)
            for d in DIMENSIONS
        )
        return min(
            filter(None, [min_staged_date, history_changed and self.day]), default=None
        )


def start_fraud_mart(
    spark: SparkSession,
    locations: Locations,
    source_factory: Callable[[], OperationalSource],
    rules: Rules = Rules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Poll the landing zone and the source every ``interval``, or until caught up, replacing the daily job.

    The first run backfills the mart from the existing warehouse. Each micro-batch then loads the available data
    for each pending day and publishes it atomically with the updated mart, so both stay consistent if interrupted.
    """
    warehouse = Warehouse(spark, locations.warehouse)
    if _IS_LIVE not in warehouse.progress:
        restate_days(warehouse, date.min, rules)
        warehouse.progress[_IS_LIVE] = "true"
        warehouse.publish()

    @cache
    def get_fact_files() -> FactFiles:
        """Index the fact files by date on the first load. Imported files are immutable, so later loads reuse it."""
        return FactFiles.of(Warehouse(spark, locations.warehouse))

    def load_pending_days(*_: DataFrame | int) -> None:
        source = source_factory()
        for day in pending_days(spark, locations, source):
            day_load = _RestatingLoad(spark, locations, source, day, get_fact_files())
            day_load.load_and_publish(rules)
            day_load.archive()

    arrivals_df = arrivals(spark, Landing(spark, locations.landing))
    return Sink(locations.warehouse, interval).start_batches(
        arrivals_df, MART.name, load_pending_days
    )


def stream_fraud_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the fraud mart using all four rules as files arrive, and return it."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    run_in_parallel(
        spark,
        partial(workspace.landing, *FEEDS),
        partial(workspace.continuing, *CORE_TABLES),
    )
    return workspace.outcome(
        start_fraud_mart(
            spark, workspace.locations, partial(Snapshots, workspace.tables)
        ),
        MART,
    )
