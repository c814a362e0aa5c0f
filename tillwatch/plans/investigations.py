"""Fraud investigation reports: alert hotspots, client cases and financial exposure."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import DAY, HOUR, day_of, literal, seconds_between
from tillwatch.functions.money import SUCCEEDED, total
from tillwatch.operators.enrichment import get_portfolio_as_of
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.patterns import with_episode_numbers
from tillwatch.operators.rules import (
    EVENT_TYPES,
    IS_SEQUENCE_ALERT,
    PASSPORT_BLACKLISTED,
)
from tillwatch.operators.timelines import Period
from tillwatch.operators.versions import build_change_log
from tillwatch.plans.ledger import Ledger, get_last_transaction_day
from tillwatch.schemas import CLIENTS
from tillwatch.session import materialize
from tillwatch.sources.tables import open_tables


def fraud_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts, amounts and rates by city and day, with city subtotals and a grand total."""
    count_exprs = {"transactions": "count(1)"}
    count_exprs |= {
        f"{event_type.lower()}_hits": f"count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    }
    # Pre-aggregate by city and day: rolling up the transactions directly would triple the large input.
    city_daily_df = (
        Ledger(spark, data_dir)
        .judged()
        .groupBy("city", "trans_day")
        .agg(
            *to_columns(*(f"{expr} AS {name}" for name, expr in count_exprs.items())),
            *to_columns(
                f"{total(where='event_type IS NOT NULL')} AS hit_amt",
                "count(event_type) AS hits",
            ),
        )
    )
    return (
        city_daily_df.rollup("city", "trans_day")
        .agg(
            *to_columns(
                "CASE grouping_id() WHEN 0 THEN 'CITY_DAY' WHEN 1 THEN 'CITY' ELSE 'TOTAL' END AS grain",
                *(f"sum({name}) AS {name}" for name in count_exprs),
                f"{total('hit_amt')} AS hit_amt",
                "sum(hits) / sum(transactions) AS hit_rate",
            )
        )
        .select("grain", "city", "trans_day", *count_exprs, "hit_amt", "hit_rate")
    )


def fraud_top_terminals(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` terminals per city by number of two-city and amount-probing alerts."""
    rank_expr = "row_number() OVER (PARTITION BY city ORDER BY hits DESC, hit_amt DESC, terminal)"
    return (
        Ledger(spark, data_dir)
        .judged()
        .filter("city IS NOT NULL")
        .groupBy("city", "terminal")
        .agg(
            *to_columns(
                f"count_if({IS_SEQUENCE_ALERT}) AS hits",
                f"{total(where=IS_SEQUENCE_ALERT)} AS hit_amt",
                "count(1) AS transactions",
            )
        )
        .filter("hits > 0")
        .selectExpr(
            "city",
            f"{rank_expr} AS place",
            "terminal AS terminal_id",
            "hits",
            "hit_amt",
            "transactions",
        )
        .filter(f"place <= {places}")
    )


def fraud_client_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's alerts into cases, so that investigators call once per case.

    A gap of more than 24 hours starts a new case. ``phone`` is the number on file at the last alert.
    """
    alerts_df = Ledger(spark, data_dir).alerts("phone").filter("client_id IS NOT NULL")
    # Pre-aggregate by day: a client's alerts on the same day always share a case and a client version.
    card_daily_df = materialize(
        alerts_df.groupBy(
            "client_id", "trans_day", "card_num", "event_type", "phone"
        ).agg(
            *to_columns(
                "min(trans_date) AS first_event",
                "max(trans_date) AS last_event",
                "count(1) AS hits",
                f"{total(where=SUCCEEDED)} AS success_amt",
            )
        )
    )
    time_range_aggs = to_columns(
        "min(first_event) AS first_event", "max(last_event) AS last_event"
    )
    client_daily_df = with_episode_numbers(
        card_daily_df.groupBy("client_id", "trans_day").agg(*time_range_aggs),
        "client_id",
        DAY,
    )
    cases_df = client_daily_df.selectExpr(
        "client_id", "trans_day AS case_day", "episode AS case_no"
    )
    return (
        join_lookup(card_daily_df, cases_df, "client_id", also="trans_day = case_day")
        .groupBy("client_id", "case_no")
        .agg(
            *time_range_aggs,
            *to_columns(
                "sum(hits) AS hits",
                "count(DISTINCT card_num) AS cards",
                "array_join(array_sort(collect_set(event_type)), ',') AS event_types",
                f"{total('success_amt')} AS success_amt",
                "max_by(phone, trans_day) AS phone",
            ),
        )
    )


def fraud_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` alerts per report date and event type for manual review.

    Sampling uses a hash of the transaction ID, so it is deterministic. ``weight`` is the sampling
    weight for extrapolating findings to all alerts.
    """
    select_exprs = (
        "trans_id",
        "trans_day + 1 AS report_dt",
        "event_type",
        "trans_date AS event_dt",
    )
    alerts_df = materialize(Ledger(spark, data_dir).alerts().selectExpr(*select_exprs))
    group_keys = ["report_dt", "event_type"]
    rank_expr = f"row_number() OVER (PARTITION BY report_dt, event_type ORDER BY xxhash64({seed}, trans_id), trans_id)"
    sample_df = alerts_df.selectExpr("*", f"{rank_expr} AS lot").filter(
        f"lot <= {size}"
    )
    return sample_df.join(
        alerts_df.groupBy(*group_keys).agg(*to_columns("count(1) AS group_size")),
        group_keys,
    ).selectExpr(
        *alerts_df.columns,
        "group_size",
        f"group_size / least(group_size, {size}) AS weight",
    )


def compromised_terminals(
    spark: SparkSession, data_dir: str, min_victims: int = 2
) -> DataFrame:
    """Find common points of purchase where cards may have been skimmed.

    A terminal is reported if at least ``min_victims`` cards used it between one week and one hour
    before their first sequence alert.
    """
    ledger = Ledger(spark, data_dir)
    alerts_df = ledger.alerts().filter(IS_SEQUENCE_ALERT)
    victims_df = materialize(
        alerts_df.groupBy("card_num").agg(*to_columns("min(trans_date) AS alerted_at"))
    )
    transactions_df = ledger.rows("card_num", "terminal").filter(
        "card_num IS NOT NULL AND terminal IS NOT NULL"
    )
    in_lookback_window = (
        f"{seconds_between('trans_date', 'alerted_at')} BETWEEN {HOUR} AND {7 * DAY}"
    )
    return (
        ledger.traffic.join(transactions_df, victims_df, "card_num", "left")
        .groupBy("terminal", "card_num")
        .agg(*to_columns(f"any({in_lookback_window}) AS is_victim"))
        .groupBy("terminal")
        .agg(*to_columns("count(1) AS cards", "count_if(is_victim) AS victim_cards"))
        .filter(f"victim_cards >= {min_victims}")
        .selectExpr("*", "victim_cards / cards AS victim_share")
    )


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful transactions per blacklisted passport, before and since its blacklist date."""
    group_keys = ["passport_num", "client_id", "listed_since"]
    return (
        Ledger(spark, data_dir)
        .rows("amt", "oper_result", *group_keys)
        .filter(f"{SUCCEEDED} AND listed_since IS NOT NULL")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            *to_columns(
                f"count_if(NOT {PASSPORT_BLACKLISTED}) AS ops_before",
                f"{total(where=f'NOT {PASSPORT_BLACKLISTED}')} AS amt_before",
                f"count_if({PASSPORT_BLACKLISTED}) AS ops_since",
                f"{total(where=PASSPORT_BLACKLISTED)} AS amt_since",
                "count(DISTINCT card_num) AS cards",
                "max(trans_date) AS last_used",
            )
        )
    )


def spending_after_identity_change(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Compare a client's spending before and after each phone or passport change.

    In an account takeover, the attacker changes the contact details before draining the account.
    Successful payments and withdrawals are totaled over two windows of ``days`` days: one starting
    on the change date and one just before it. Changes with no spending in the later window are omitted.

    ``days_before`` and ``days_after`` count the days of each window that fall within the loaded period.
    They can differ near its boundaries, in which case only daily averages are comparable.
    """
    ledger = Ledger(spark, data_dir)
    changes_df = build_change_log(ledger.tables.read(CLIENTS.history), CLIENTS).filter(
        "attribute IN ('phone', 'passport_num')"
    )
    daily_outflow_df = (
        ledger.once("client_id", "oper_type", "oper_result", "amt")
        .filter(
            f"{SUCCEEDED} AND oper_type IN ('PAYMENT', 'WITHDRAW') AND client_id IS NOT NULL"
        )
        .groupBy("client_id", "trans_day")
        .agg(*to_columns("count(1) AS ops", "sum(amt) AS amt"))
    )
    days_since_change = f"datediff(trans_day, {day_of('changed_at')})"
    is_before = f"{days_since_change} < 0"
    is_after = f"{days_since_change} >= 0"

    def observed_days_expr(start_offset: int, end_offset: int) -> str:
        in_loaded_period = ledger.period.holds(f"{day_of('changed_at')} + step")
        return f"size(filter(sequence({start_offset}, {end_offset}), step -> {in_loaded_period}))"

    return (
        join_lookup(
            changes_df,
            daily_outflow_df,
            "client_id",
            also=f"{days_since_change} BETWEEN {-days} AND {days - 1}",
        )
        .groupBy(*changes_df.columns)
        .agg(
            *to_columns(
                f"sum(IF({is_before}, ops, 0)) AS ops_before",
                f"{total(where=is_before)} AS amt_before",
                f"sum(IF({is_after}, ops, 0)) AS ops_after",
                f"{total(where=is_after)} AS amt_after",
            )
        )
        .filter("ops_after > 0")
        .selectExpr(
            "*",
            f"{observed_days_expr(-days, -1)} AS days_before",
            f"{observed_days_expr(0, days - 1)} AS days_after",
        )
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """List cards whose passport or contract expires within ``days_ahead`` days, so holders can be notified.

    Days are counted from the latest transaction date. ``recent_ops`` is the card's transaction count
    for the seven days ending on that date.
    """
    run_day = get_last_transaction_day(open_tables(spark, data_dir))
    recent_ledger = Ledger(
        spark, data_dir, Period(run_day - timedelta(6), run_day).days
    )
    expiring_df = materialize(
        get_portfolio_as_of(recent_ledger.tables.read, run_day)
        .filter("client_id IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, 'PASSPORT', passport_valid_to, 'CONTRACT', valid_to) AS (reason, last_valid_day)",
        )
        .selectExpr(
            "card_num",
            "reason",
            "client_id",
            "phone",
            "last_valid_day",
            f"datediff(last_valid_day, {literal(run_day)}) AS days_left",
        )
        .filter(f"days_left BETWEEN 0 AND {days_ahead}")
    )
    recent_usage_df = (
        recent_ledger.traffic.join(
            recent_ledger.rows("card_num"),
            expiring_df.select("card_num"),
            "card_num",
            "left_semi",
        )
        .groupBy("card_num")
        .agg(*to_columns("count(DISTINCT trans_id) AS recent_ops"))
    )
    return expiring_df.join(recent_usage_df, "card_num", "left").fillna(0, "recent_ops")
