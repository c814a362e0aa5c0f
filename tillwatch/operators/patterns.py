"""Detect patterns that span an unbounded number of a client's or card's transactions.

Each operator first reduces its input, to per-second aggregates or to the links of a chain, and then
processes it in time blocks. No group holds an entire key, however skewed the data is.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import DAY, HOUR, MINUTE, epoch_seconds, seconds_between
from tillwatch.functions.money import REJECTED, SUCCEEDED
from tillwatch.operators.joins import null_safe_isin
from tillwatch.operators.rules import AmountProbe, build_client_sequences
from tillwatch.operators.sequences import (
    TimeSlices,
    block_partition_columns,
    assign_time_blocks,
    cumulative_sum,
    trailing_sum,
    with_run_numbers,
    deduplicate_within_blocks,
)
from tillwatch.session import materialize

_EPOCH_SECOND_EXPR = f"{epoch_seconds('trans_date')} AS second"


def find_longest_probes(
    df: DataFrame, rule: AmountProbe, slices: TimeSlices
) -> DataFrame:
    """Return each successful transaction matching ``rule``, with its longest rejection chain in the rule's window."""
    comparison_op = "<" if rule.strict else "<="

    def link_condition(earlier_prefix: str, later_prefix: str) -> str:
        gap = seconds_between(
            f"{earlier_prefix}trans_date", f"{later_prefix}trans_date"
        )
        return f"{earlier_prefix}{REJECTED} AND {later_prefix}amt {comparison_op} {earlier_prefix}amt AND {gap} < {rule.seconds}"

    links_df = materialize(
        build_client_sequences(df, slices, before=2, within=2 * rule.seconds)
        .filter(f"{link_condition('prev1_', '')} AND ({REJECTED} OR {SUCCEEDED})")
        .selectExpr(
            "*", f"({link_condition('prev2_', 'prev1_')}) IS NOT TRUE AS opens_chain"
        )
    )
    numbered_df = with_run_numbers(
        links_df, "client_id", ["trans_date", "trans_id"], "opens_chain", slices
    )
    # Only a rejection links to a later transaction, so a chain has at most one success.
    successes_df = numbered_df.filter(SUCCEEDED)
    successes_df = successes_df.selectExpr(
        "client_id", "run_no", "struct(trans_date, trans_id, amt) AS success"
    )
    chains_df = (
        numbered_df.join(successes_df, ["client_id", "run_no"])
        .filter(
            f"{seconds_between('prev1_trans_date', 'success.trans_date')} < {rule.seconds}"
        )
        .groupBy("client_id", "run_no", "success")
        .agg(
            *to_columns(
                "count(1) + 1 AS chain_length",
                "min(struct(prev1_trans_date, prev1_trans_id, prev1_amt)) AS opening",
            )
        )
    )
    return chains_df.filter(f"chain_length >= {rule.length}").selectExpr(
        "success.trans_id",
        "client_id",
        "success.trans_date AS event_dt",
        "success.amt",
        "chain_length",
        "opening.prev1_trans_id AS first_trans_id",
        "opening.prev1_amt AS first_amt",
        f"{seconds_between('opening.prev1_trans_date', 'success.trans_date')} AS span_seconds",
    )


def find_multi_city_operations(
    df: DataFrame, slices: TimeSlices, window_seconds: int = HOUR
) -> DataFrame:
    """Return transactions whose client also transacted in another city in the last ``window_seconds``.

    Distinct cities are counted by sessionizing rather than by collecting them. A *session* is a run
    of transactions in one city with every gap shorter than the window. A city counts from the start
    of a session until its last transaction falls out of the window.
    """
    candidates_df = build_client_sequences(
        df, slices, before=1, after=1, within=window_seconds
    )
    events_df = materialize(
        candidates_df.select("trans_id", "client_id", "trans_date", "city")
    ).selectExpr("*", _EPOCH_SECOND_EXPR)
    per_second_df = events_df.groupBy("client_id", "city", "second").agg(
        *to_columns("count(1) AS ops")
    )
    client_partition = block_partition_columns(["client_id"])
    city_partition = f"{client_partition}, city"
    city_window = f"OVER (PARTITION BY {city_partition} ORDER BY second)"
    sessions_df = (
        assign_time_blocks(
            per_second_df, ["client_id"], "second", 6 * window_seconds, window_seconds
        )
        .repartition("client_id", "block")
        .selectExpr(
            "*",
            f"{trailing_sum('ops', city_partition, 'second', window_seconds)} AS ops_here",
            f"IF(second - lag(second) {city_window} < {window_seconds}, 0, 1) AS begins",
            f"IF(lead(second) {city_window} - second < {window_seconds}, 0, 1) AS ends",
        )
    )
    sessions_started = cumulative_sum("begins", client_partition, "second")
    sessions_expired = cumulative_sum(
        "ends", client_partition, "second", window_seconds
    )
    other_cities_df = sessions_df.selectExpr(
        "client_id",
        "city",
        "second",
        "is_own",
        f"{trailing_sum('ops', client_partition, 'second', window_seconds)} - ops_here AS other_city_ops",
        f"{sessions_started} - {sessions_expired} - 1 AS other_cities",
    ).filter("is_own AND other_city_ops > 0")
    return events_df.join(other_cities_df, ["client_id", "city", "second"]).selectExpr(
        "trans_id",
        "client_id",
        "trans_date AS event_dt",
        "city",
        "other_city_ops",
        "other_cities",
    )


def compute_card_velocity(df: DataFrame, busy_cards: Collection[str]) -> DataFrame:
    """Return each distinct transaction with its card's rolling rejection count, transaction count and turnover.

    Most cards use a single window over their transactions. For the hot keys in ``busy_cards``, even a few
    days of data would overload a task, so they are pre-aggregated per second and the totals joined back.
    """
    key_columns = ["card_num"]
    metric_exprs = {
        "ops": "1",
        "rejects": f"IF({REJECTED}, 1, 0)",
        "cents": f"IF({SUCCEEDED}, CAST(amt * 100 AS BIGINT), 0)",
    }
    events_df = df.withColumns(to_named_columns(**metric_exprs)).selectExpr(
        "trans_id", *key_columns, _EPOCH_SECOND_EXPR, *metric_exprs
    )

    def rolling_sum(column: str, window_seconds: int) -> str:
        return trailing_sum(
            column, block_partition_columns(key_columns), "second", window_seconds
        )

    totals = to_named_columns(
        rejects_20m=rolling_sum("rejects", 20 * MINUTE),
        ops_1h=rolling_sum("ops", HOUR),
        ops_24h=rolling_sum("ops", DAY),
        success_amt_24h=f"CAST({rolling_sum('cents', DAY)} * 0.01 AS DECIMAL(19,2))",
    )
    is_hot = null_safe_isin("card_num", busy_cards)
    hot_df = events_df.filter(is_hot).distinct()
    per_second_df = hot_df.groupBy(*key_columns, "second").agg(
        *to_columns(*(f"sum({name}) AS {name}" for name in metric_exprs))
    )
    regular_df, per_second_df = (
        assign_time_blocks(subset_df, key_columns, "second", 8 * DAY, DAY)
        for subset_df in (events_df.filter(~is_hot), per_second_df)
    )
    regular_totals_df = (
        deduplicate_within_blocks(regular_df, key_columns, ["second", "trans_id"])
        .withColumns(totals)
        .filter("is_own")
    )
    hot_totals_df = hot_df.join(
        per_second_df.withColumns(totals).filter("is_own"), [*key_columns, "second"]
    )
    return regular_totals_df.select("trans_id", *key_columns, *totals).union(
        hot_totals_df.select("trans_id", *key_columns, *totals)
    )


def with_episode_numbers(
    intervals_df: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Sessionize each key into episodes numbered from 1, splitting on gaps longer than ``gap_seconds``.

    ``intervals_df`` holds events pre-aggregated into intervals from ``first_event`` to ``last_event``,
    e.g. per time bucket of ``gap_seconds``, so the window contains at most a few rows per bucket.
    Intervals may overlap.
    """
    window = f"PARTITION BY {key} ORDER BY first_event, last_event"
    max_previous_end = f"max(last_event) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gaps_df = intervals_df.withColumns(
        to_named_columns(_pause=seconds_between(max_previous_end, "first_event"))
    )
    episode_expr = f"count_if(_pause IS NULL OR _pause > {gap_seconds}) OVER ({window})"
    return gaps_df.selectExpr(*intervals_df.columns, f"{episode_expr} AS episode")
