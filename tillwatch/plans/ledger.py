"""Read access to loaded transactions and their dimensions for the analytical jobs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import OPEN_END, day_of, is_in_days
from tillwatch.operators.enrichment import Lookups, operations
from tillwatch.operators.rules import (
    REPORT_INPUT_COLUMNS,
    RULE_INPUT_COLUMNS,
    Rules,
    detect_alerts,
    to_report_rows,
    with_verdicts,
)
from tillwatch.operators.timelines import Period
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.tables import Tables, open_tables


def get_last_transaction_day(tables: Tables) -> date:
    """Return the latest transaction date, or ``OPEN_END`` if there is none. Scans only unpartitioned data."""
    [(max_unpartitioned_day,)] = (
        tables.read(TRANSACTIONS, parts=[])
        .selectExpr(day_of("max(trans_date)"))
        .collect()
    )
    partition_days = [
        date.fromisoformat(partition)
        for partition in tables.layout(TRANSACTIONS).values()
        if partition
    ]
    return max(filter(None, [max_unpartitioned_day, *partition_days]), default=OPEN_END)


class Ledger:
    """Reads transactions with the requested ``columns``, taken from the fact table or added by ``Lookups``.

    If ``days`` is given, transactions are filtered to those dates, with partition pruning when the
    table is partitioned by day.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, days: Collection[date] | None = None
    ):
        self.tables = open_tables(spark, data_dir)
        self.transactions = self.tables.read(TRANSACTIONS, days)
        if days is not None:
            self.transactions = self.transactions.filter(
                is_in_days(day_of("trans_date"), days)
            )
        self.traffic = TrafficProfile(
            operations(self.transactions, "card_num", "terminal")
        )

    @property
    def period(self) -> Period:
        return self.traffic.period

    def rows(self, *columns: str) -> DataFrame:
        """Return transactions including duplicates, so selective jobs can deduplicate after filtering."""
        return self._completed(operations(self.transactions, *columns), columns)

    def once(self, *columns: str) -> DataFrame:
        """Return deduplicated transactions."""
        return self._completed(
            operations(self.transactions, *columns).distinct(), columns
        )

    def sortable(self, *columns: str) -> DataFrame:
        """Return transactions prepared for an ordered window, which must drop any remaining duplicates."""
        return self._completed(
            self.traffic.sortable(operations(self.transactions, *columns)), columns
        )

    def judged(self, rules: Rules = Rules()) -> DataFrame:
        """Return deduplicated transactions with the ``event_type`` of the first matching rule, or null."""
        return with_verdicts(
            self.sortable(*RULE_INPUT_COLUMNS), rules, self.traffic.slices
        )

    def alerts(self, *columns: str, rules: Rules = Rules()) -> DataFrame:
        """Return only the transactions that match a rule.

        The extra ``columns`` are joined after filtering to alerts, which keeps them out of the
        shuffles over all transactions.
        """
        lookups = Lookups.covering(
            self.traffic, self.tables.read, (*RULE_INPUT_COLUMNS, *columns)
        )
        df = self.traffic.sortable(operations(self.transactions, *RULE_INPUT_COLUMNS))
        alerts_df = detect_alerts(
            lookups.add_to(df, self.traffic, only=RULE_INPUT_COLUMNS),
            rules,
            self.traffic.slices,
        )
        return lookups.add_to(alerts_df, self.traffic)

    def report(self, rules: Rules = Rules()) -> DataFrame:
        """Return the data mart rows for all alerts, each dated the day after its transaction."""
        return to_report_rows(self.alerts(*REPORT_INPUT_COLUMNS, rules=rules))

    def _completed(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        if set(columns) <= set(df.columns):
            return df
        return Lookups.covering(self.traffic, self.tables.read, columns).add_to(
            df, self.traffic
        )
