"""Evaluate fraud rules on a transaction stream using the latest published dimension histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import DAY, OPEN_END, day_of, midnight
from tillwatch.operators.enrichment import Lookups, operations
from tillwatch.operators.joins import estimate_hot_keys, join_lookup
from tillwatch.operators.rules import (
    VALIDITY_COLUMNS,
    VALIDITY_VERDICT,
    AmountProbe,
    SequenceRule,
    TwoCities,
    union_old_and_new,
    build_client_sequences,
    get_hit_columns,
    filter_near_anchors,
    seconds_since,
)
from tillwatch.operators.timelines import Period
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.schemas import BLACKLIST, DIMENSIONS, TRANSACTIONS, Table
from tillwatch.sources.tables import Tables, open_tables
from tillwatch.streaming.feeds import Sink, StreamingWorkspace
from tillwatch.streaming.state import append_new_transactions, day_partitioned_table
from tillwatch.warehouse.store import Warehouse

_AMOUNT_TYPE = TRANSACTIONS.columns["amt"]
_EVENT = {"trans_id": "string", "client_id": "string", "trans_date": "timestamp_ntz"}
_HIT = {"trans_id": "string", "client_id": "string", "event_dt": "timestamp_ntz"}

# State tables that persist input events across micro-batches.
CITY_EVENTS = day_partitioned_table(
    "city_events", "trans_date", **_EVENT, city="string"
)
AMOUNT_EVENTS = day_partitioned_table(
    "amount_events", "trans_date", **_EVENT, oper_result="string", amt=_AMOUNT_TYPE
)
PASSPORT_EVENTS = day_partitioned_table(
    "passport_events", "trans_date", **_EVENT, passport_num="string", amt=_AMOUNT_TYPE
)
LISTING_EVENTS = Table("listing_events", BLACKLIST.columns)

# Output tables.
VALIDITY_ALERTS = day_partitioned_table(
    "validity_alerts",
    "event_dt",
    trans_id="string",
    event_dt="timestamp_ntz",
    client_id="string",
    passport="string",
    phone="string",
    event_type="string",
)
TWO_CITY_ALERTS = day_partitioned_table(
    "two_city_alerts",
    "event_dt",
    **_HIT,
    city="string",
    prev_trans_id="string",
    prev_city="string",
    gap_seconds="bigint",
)
AMOUNT_PROBE_ALERTS = day_partitioned_table(
    "amount_probe_alerts",
    "event_dt",
    **_HIT,
    amt=_AMOUNT_TYPE,
    first_trans_id="string",
    first_amt=_AMOUNT_TYPE,
)
BLACKLIST_MATCHES = day_partitioned_table(
    "blacklist_matches",
    "event_dt",
    trans_id="string",
    entry_dt="date",
    event_dt="timestamp_ntz",
    client_id="string",
    passport="string",
    amt=_AMOUNT_TYPE,
    days_after="int",
)


class _LookupCache:
    """Cache ``Lookups`` across micro-batches until a source table changes or a batch needs earlier history."""

    _SOURCES = (BLACKLIST, *(dimension.history for dimension in DIMENSIONS))

    def __init__(self, dimensions: Tables, *columns: str):
        self._dimensions = dimensions
        self._columns = columns
        self._paths: list[list[str]] = []
        self._period = Period(first=OPEN_END)
        self._lookups: Lookups | None = None

    def add_to(self, batch_df: DataFrame, traffic: TrafficProfile) -> DataFrame:
        tables = open_tables(self._dimensions.spark, self._dimensions.root)
        paths = [tables.paths(table) for table in self._SOURCES]
        period = Period(first=min(self._period.first, traffic.period.first))
        if (paths, period) != (self._paths, self._period):
            if self._lookups:
                self._lookups.discard()
            self._lookups, self._paths, self._period = (
                Lookups(tables.read, self._columns, period),
                paths,
                period,
            )
        return self._lookups.add_to(batch_df, traffic)


def start_validity_alerts(
    transactions: DataFrame, dimensions: Tables, sink: Sink
) -> StreamingQuery:
    """Start a query that writes transactions with an invalid passport or contract to ``VALIDITY_ALERTS``."""
    lookups = _LookupCache(dimensions, *VALIDITY_COLUMNS, "passport_num", "phone")

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        traffic = TrafficProfile(batch_df)
        evaluated_df = lookups.add_to(batch_df, traffic).selectExpr(
            "*",
            "trans_date AS event_dt",
            "passport_num AS passport",
            f"{VALIDITY_VERDICT} AS event_type",
        )
        append_new_transactions(
            warehouse,
            VALIDITY_ALERTS,
            evaluated_df.filter("event_type IS NOT NULL"),
            traffic,
        )

    return sink.start(
        operations(transactions, *VALIDITY_COLUMNS), [VALIDITY_ALERTS], process_batch
    )


def _start_sequence_rule(
    transactions: DataFrame,
    dimensions: Tables,
    rule: SequenceRule,
    events_table: Table,
    alerts_table: Table,
    sink: Sink,
) -> StreamingQuery:
    """Start a query that keeps ``alerts_table`` in sync with ``rule`` over all ``transactions`` received so far.

    A late-arriving transaction can complete a pattern or break an existing one. Each micro-batch therefore
    evaluates its own rows plus the stored rows that closely follow them, and replaces their alerts.
    It reads only the affected day partitions and sorts only the relevant time windows of its clients.
    """
    lookups = _LookupCache(dimensions, *rule.inputs)
    staging_table = Table(
        f"stg_{alerts_table.name}", {**alerts_table.columns, "is_hit": "boolean"}
    )
    follows_new_row = " OR ".join(
        f"prev{n}_is_new AND {seconds_since(n)} < {rule.seconds}"
        for n in range(1, rule.length)
    )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        traffic = TrafficProfile(batch_df, margin_seconds=rule.seconds)
        enriched_df = lookups.add_to(batch_df, traffic).filter("client_id IS NOT NULL")
        days = traffic.days
        existing_df = warehouse.read(events_table, days)
        new_df = append_new_transactions(warehouse, events_table, enriched_df, traffic)
        combined_df = union_old_and_new(
            filter_near_anchors(
                existing_df, new_df, traffic.row_count, rule.seconds, steps=(-1, 0, 1)
            ),
            new_df,
        )
        sequences_df = build_client_sequences(
            combined_df, traffic.slices, before=rule.length - 1, within=rule.seconds
        )
        affected_df = sequences_df.filter(
            f"IF(is_new, {rule.condition}, {follows_new_row})"
        )
        updates_df = warehouse.replace(
            staging_table,
            affected_df.selectExpr(
                *get_hit_columns(rule), f"{rule.condition} AS is_hit"
            ),
        )
        unchanged_df = warehouse.read(alerts_table, days).join(
            updates_df, "trans_id", "left_anti"
        )
        warehouse.replace(
            alerts_table,
            unchanged_df.unionByName(updates_df.filter("is_hit").drop("is_hit")),
            days,
        )

    return sink.start(
        operations(transactions, *rule.inputs),
        [alerts_table, events_table, staging_table],
        process_batch,
    )


def start_two_cities(
    transactions: DataFrame,
    dimensions: Tables,
    sink: Sink,
    rule: TwoCities = TwoCities(),
) -> StreamingQuery:
    """Start a query that writes a client's consecutive transactions in different cities to ``TWO_CITY_ALERTS``."""
    return _start_sequence_rule(
        transactions, dimensions, rule, CITY_EVENTS, TWO_CITY_ALERTS, sink
    )


def start_amount_probe(
    transactions: DataFrame,
    dimensions: Tables,
    sink: Sink,
    rule: AmountProbe = AmountProbe(),
) -> StreamingQuery:
    """Start a query that writes approvals following declines of decreasing amounts to ``AMOUNT_PROBE_ALERTS``."""
    return _start_sequence_rule(
        transactions, dimensions, rule, AMOUNT_EVENTS, AMOUNT_PROBE_ALERTS, sink
    )


def start_blacklist_matches(
    transactions: DataFrame,
    listings: DataFrame,
    dimensions: Tables,
    sink: Sink,
    within_days: int = 7,
) -> StreamingQuery:
    """Start a query that joins transactions to their passport's blacklist entries at most ``within_days`` apart.

    Both streams are persisted to state tables. Each match is written to ``BLACKLIST_MATCHES`` exactly once,
    by the micro-batch containing whichever side of the join arrives last.
    """
    lookups = _LookupCache(dimensions, "client_id", "passport_num")

    def join_blacklist(events_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        days_after = f"datediff({day_of('trans_date')}, entry_dt)"
        in_window = f"abs({days_after}) <= {within_days}"
        hot_keys = estimate_hot_keys(events_df, "passport_num")
        return join_lookup(
            events_df, entries_df, "passport_num", also=in_window, hot=hot_keys
        ).selectExpr(
            "*",
            "trans_date AS event_dt",
            "passport_num AS passport",
            f"{days_after} AS days_after",
        )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        entries_df = batch_df.filter("passport_num IS NOT NULL").select(
            *BLACKLIST.columns
        )
        deduped_df = entries_df.distinct().join(
            warehouse.read(LISTING_EVENTS), entries_df.columns, "left_anti"
        )
        new_entries_df = warehouse.append(LISTING_EVENTS, deduped_df)
        entry_dates_df = new_entries_df.selectExpr(
            "entry_dt AS trans_day", f"{midnight('entry_dt')} AS trans_date"
        )
        historical_matches_df = join_blacklist(
            warehouse.read(
                PASSPORT_EVENTS, TrafficProfile(entry_dates_df, within_days * DAY).days
            ),
            new_entries_df,
        )

        transactions_df = batch_df.filter("trans_id IS NOT NULL").drop(
            *BLACKLIST.columns
        )
        traffic = TrafficProfile(transactions_df)
        enriched_df = lookups.add_to(transactions_df, traffic).filter(
            "passport_num IS NOT NULL"
        )
        new_events_df = append_new_transactions(
            warehouse, PASSPORT_EVENTS, enriched_df, traffic
        )
        warehouse.append(
            BLACKLIST_MATCHES,
            historical_matches_df.unionByName(
                join_blacklist(new_events_df, warehouse.read(LISTING_EVENTS))
            ),
        )

    combined_df = operations(transactions, "card_num", "amt").unionByName(
        listings, allowMissingColumns=True
    )
    return sink.start(
        combined_df, [BLACKLIST_MATCHES, PASSPORT_EVENTS, LISTING_EVENTS], process_batch
    )


def stream_validity_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise passport and contract alerts as transactions arrive."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    query = start_validity_alerts(
        workspace.follow(TRANSACTIONS), workspace.tables, workspace.sink
    )
    return workspace.outcome(query, VALIDITY_ALERTS)


def stream_two_cities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect a client's activity in different cities within an hour as transactions arrive."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    query = start_two_cities(
        workspace.follow(TRANSACTIONS), workspace.tables, workspace.sink
    )
    return workspace.outcome(query, TWO_CITY_ALERTS)


def stream_amount_probe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect amount probing as transactions arrive."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    query = start_amount_probe(
        workspace.follow(TRANSACTIONS), workspace.tables, workspace.sink
    )
    return workspace.outcome(query, AMOUNT_PROBE_ALERTS)


def stream_blacklist_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the two streams to find transactions in the week before or after a passport is blacklisted."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    query = start_blacklist_matches(
        workspace.follow(TRANSACTIONS),
        workspace.follow(BLACKLIST),
        workspace.tables,
        workspace.sink,
    )
    return workspace.outcome(query, BLACKLIST_MATCHES)
