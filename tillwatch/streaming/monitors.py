"""Streaming aggregations over transactions: rejection bursts and card sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import to_columns
from tillwatch.functions.dates import MINUTE, time_bucket
from tillwatch.functions.money import REJECTED, SUCCEEDED, total
from tillwatch.operators.enrichment import operations
from tillwatch.operators.joins import broadcast_if_small, join_lookup
from tillwatch.operators.patterns import with_episode_numbers
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import discard, materialize, estimate_num_partitions
from tillwatch.streaming.feeds import Sink, StreamingWorkspace
from tillwatch.streaming.state import append_new_transactions, day_partitioned_table
from tillwatch.warehouse.store import Warehouse

_EVENT = {
    name: TRANSACTIONS.columns[name]
    for name in ("trans_id", "trans_date", "oper_result", "amt")
}

# State tables: the input events each query has processed.
TERMINAL_EVENTS = day_partitioned_table(
    "terminal_events", "trans_date", **_EVENT, terminal="string"
)
CARD_EVENTS = day_partitioned_table(
    "card_events", "trans_date", **_EVENT, card_num="string"
)

# Output tables.
REJECT_BURSTS = day_partitioned_table(
    "reject_bursts",
    "period_start",
    terminal="string",
    period_start="timestamp_ntz",
    ops="bigint",
    rejects="bigint",
    rejected_amt="decimal(19,2)",
)
CARD_SESSIONS = day_partitioned_table(
    "card_sessions",
    "last_event",
    card_num="string",
    first_event="timestamp_ntz",
    last_event="timestamp_ntz",
    ops="bigint",
    rejects="bigint",
    success_amt="decimal(19,2)",
)
_COUNT_AGGREGATES = ("count(1) AS ops", f"count_if({REJECTED}) AS rejects")


def start_reject_bursts(
    transactions: DataFrame, sink: Sink, min_rejects: int = 3
) -> StreamingQuery:
    """Maintain ``REJECT_BURSTS``: 20-minute windows in which a terminal's rejection rate is at least 50%.

    Windows slide every ten minutes. A late-arriving success can invalidate a burst, so each window affected
    by a batch is recomputed from the batch and that window's stored events. There are about as many windows
    as events, so only those with at least ``min_rejects`` rejections are fully aggregated. These candidates
    are matched by hash; the final filter removes any false positives caused by collisions.
    """
    window_keys = ["terminal", "period_start"]
    window_seconds = 20 * MINUTE

    def assign_windows(events: DataFrame) -> DataFrame:
        windowed = events.withColumn(
            "window", F.window("trans_date", f"{window_seconds} seconds", "10 minutes")
        )
        return windowed.selectExpr(
            "terminal", "window.start AS period_start", "oper_result", "amt"
        )

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        profile = TrafficProfile(batch, margin_seconds=window_seconds)
        stored_events = assign_windows(warehouse.read(TERMINAL_EVENTS, profile.days))
        new_events = assign_windows(
            append_new_transactions(warehouse, TERMINAL_EVENTS, batch, profile)
        )
        num_partitions = estimate_num_partitions(profile.row_count)
        affected_windows = (
            new_events.select(*window_keys)
            .repartition(num_partitions, *window_keys)
            .distinct()
        )
        events = new_events.unionByName(
            stored_events.join(affected_windows, window_keys, "left_semi")
        ).withColumn("_period", F.xxhash64(*window_keys))
        reject_counts = (
            events.filter(REJECTED)
            .select("_period")
            .repartition(num_partitions, "_period")
            .groupBy("_period")
            .count()
        )
        candidates = materialize(
            reject_counts.filter(f"count >= {min_rejects}").select("_period")
        )
        bursts = (
            join_lookup(
                events,
                broadcast_if_small(candidates, candidates.count()),
                "_period",
                "left_semi",
            )
            .groupBy(*window_keys)
            .agg(
                *to_columns(
                    *_COUNT_AGGREGATES, f"{total(where=REJECTED)} AS rejected_amt"
                )
            )
            .filter(f"rejects >= {min_rejects} AND 2 * rejects >= ops")
        )
        unchanged_bursts = warehouse.read(REJECT_BURSTS, profile.days).join(
            affected_windows, window_keys, "left_anti"
        )
        warehouse.replace(
            REJECT_BURSTS, unchanged_bursts.unionByName(bursts), profile.days
        )
        discard(candidates)

    stream = operations(transactions, "terminal", "oper_result", "amt").filter(
        "terminal IS NOT NULL"
    )
    return sink.start(stream, [REJECT_BURSTS, TERMINAL_EVENTS], process_batch)


def start_card_sessions(
    transactions: DataFrame, sink: Sink, gap_seconds: int = 20 * MINUTE
) -> StreamingQuery:
    """Maintain ``CARD_SESSIONS``: sequences of a card's operations with no gap longer than ``gap_seconds``.

    Each batch is pre-aggregated by card and time bucket of ``gap_seconds``; a bucket cannot span two
    sessions. The partial aggregates then extend or merge the stored sessions that fall within the gap.
    A continuously active card therefore needs one session row rather than its full event history.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        profile = TrafficProfile(batch, margin_seconds=gap_seconds)
        if not profile.days:
            return
        bucket_aggregates = (
            append_new_transactions(warehouse, CARD_EVENTS, batch, profile)
            .groupBy(
                "card_num",
                *to_columns(f"{time_bucket('trans_date', gap_seconds)} AS stretch"),
            )
            .agg(
                *to_columns(
                    "min(trans_date) AS first_event",
                    "max(trans_date) AS last_event",
                    *_COUNT_AGGREGATES,
                    f"{total(where=SUCCEEDED)} AS success_amt",
                )
            )
            .drop("stretch")
        )
        affected_days = [
            day
            for day in warehouse.parts(CARD_SESSIONS)
            if day >= profile.period.first.isoformat()
        ]
        partial_sessions = warehouse.read(CARD_SESSIONS, affected_days).unionByName(
            bucket_aggregates
        )
        sessions = (
            with_episode_numbers(partial_sessions, "card_num", gap_seconds)
            .groupBy("card_num", "episode")
            .agg(
                *to_columns(
                    "min(first_event) AS first_event",
                    "max(last_event) AS last_event",
                    "sum(ops) AS ops",
                    "sum(rejects) AS rejects",
                    f"{total('success_amt')} AS success_amt",
                )
            )
        )
        warehouse.replace(CARD_SESSIONS, sessions, affected_days)

    stream = operations(transactions, "card_num", "oper_result", "amt").filter(
        "card_num IS NOT NULL"
    )
    return sink.start(stream, [CARD_SESSIONS, CARD_EVENTS], process_batch)


def stream_terminal_reject_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect bursts of rejected operations per terminal in the transaction stream."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    return workspace.outcome(
        start_reject_bursts(workspace.follow(TRANSACTIONS), workspace.sink),
        REJECT_BURSTS,
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the transaction stream by card and return the totals for each session."""
    workspace = StreamingWorkspace(spark, data_dir, work_dir)
    return workspace.outcome(
        start_card_sessions(workspace.follow(TRANSACTIONS), workspace.sink),
        CARD_SESSIONS,
    )
