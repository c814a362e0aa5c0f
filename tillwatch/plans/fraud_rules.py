"""Individual fraud rules with their supporting evidence and input features."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import MINUTE
from tillwatch.functions.money import total
from tillwatch.operators.patterns import find_longest_probes, find_multi_city_operations
from tillwatch.operators.rules import (
    CONTRACT_INVALID,
    PASSPORT_EXPIRED,
    PASSPORT_BLACKLISTED,
    RULE_INPUT_COLUMNS,
    AmountProbe,
    Rules,
    SequenceRule,
    TwoCities,
    build_client_sequences,
    get_hit_columns,
)
from tillwatch.plans.ledger import Ledger

BACKTEST_SETTINGS = (
    *(TwoCities(minutes * MINUTE) for minutes in (15, 30, 60, 120)),
    *(
        AmountProbe(minutes * MINUTE, length, strict)
        for minutes, length, strict in product((10, 20, 40), (3, 4, 5), (True, False))
    ),
)


def _get_client_transactions(ledger: Ledger, *columns: str) -> DataFrame:
    return ledger.sortable(*columns).filter("client_id IS NOT NULL")


def _build_sequences(
    ledger: Ledger,
    *columns: str,
    before: int,
    after: int = 0,
    within: int | None = None,
) -> DataFrame:
    return build_client_sequences(
        _get_client_transactions(ledger, *columns),
        ledger.traffic.slices,
        before,
        after,
        within,
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions with their account, client and terminal as of the transaction date.

    ``blacklisted`` is true if the passport was blacklisted on or before that date. Failed lookups yield nulls.
    """
    fact_columns = ("amt", "oper_result", "card_num")
    dim_columns = (
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
        "terminal_type",
    )
    enriched = Ledger(spark, data_dir).once(
        *fact_columns, *dim_columns, "city", "listed_since"
    )
    return enriched.selectExpr(
        "trans_id",
        "trans_date",
        *fact_columns,
        *dim_columns,
        "city AS terminal_city",
        f"({PASSPORT_BLACKLISTED}) IS TRUE AS blacklisted",
    )


def client_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with lead/lag features from the client's next and previous two transactions."""
    sequences = _build_sequences(
        Ledger(spark, data_dir),
        *TwoCities.inputs,
        *AmountProbe.inputs,
        before=2,
        after=1,
    )
    return sequences.selectExpr(
        "trans_id",
        "client_id",
        "trans_date",
        "next1_city AS next_city",
        "next1_trans_date AS next_date",
        "prev1_oper_result AS prev_result",
        "prev1_amt AS prev_amt",
        "prev2_oper_result AS prev2_result",
        "prev2_amt",
        "prev2_trans_date AS prev2_date",
    )


def fraud_rule_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag operations where the client's passport was expired or blacklisted as of the transaction date."""
    return (
        Ledger(spark, data_dir)
        .rows("client_id", "passport_num", "passport_valid_to", "listed_since")
        .filter(f"{PASSPORT_EXPIRED} OR {PASSPORT_BLACKLISTED}")
        .selectExpr(
            "trans_id",
            "trans_date AS event_dt",
            "client_id",
            "passport_num AS passport",
            f"({PASSPORT_EXPIRED}) IS TRUE AS expired",
            f"IF({PASSPORT_BLACKLISTED}, listed_since, NULL) AS listed_since",
        )
        .distinct()
    )


def fraud_rule_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag operations made without a valid account contract, with a reason code for each."""
    return (
        Ledger(spark, data_dir)
        .rows("card_since", "account_num", "valid_to")
        .filter(CONTRACT_INVALID)
        .selectExpr(
            "trans_id",
            "trans_date AS event_dt",
            "card_num",
            "account_num",
            """CASE WHEN card_since IS NULL THEN 'NO_CARD'
                    WHEN account_num IS NULL THEN 'NO_ACCOUNT'
                    WHEN valid_to IS NULL THEN 'NO_END_DATE'
                    ELSE 'EXPIRED' END AS reason""",
            "datediff(trans_day, valid_to) AS days_over",
        )
        .distinct()
    )


def fraud_rule_two_cities(
    spark: SparkSession, data_dir: str, rule: TwoCities = TwoCities()
) -> DataFrame:
    """Flag the later of two consecutive operations by a client in different cities, by default within an hour."""
    sequences = _build_sequences(
        Ledger(spark, data_dir), *rule.inputs, before=1, within=rule.seconds
    )
    return sequences.filter(rule.condition).selectExpr(*get_hit_columns(rule))


def fraud_rule_amount_probe(
    spark: SparkSession, data_dir: str, rule: AmountProbe = AmountProbe()
) -> DataFrame:
    """Flag successful operations that end a chain of rejections with decreasing amounts, with the full chain's span."""
    ledger = Ledger(spark, data_dir)
    return find_longest_probes(
        _get_client_transactions(ledger, *rule.inputs), rule, ledger.traffic.slices
    )


def cities_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-cities rule over a trailing one-hour window, so non-consecutive operations also match."""
    ledger = Ledger(spark, data_dir)
    transactions_with_city = _get_client_transactions(ledger, *TwoCities.inputs).filter(
        "city IS NOT NULL"
    )
    return find_multi_city_operations(transactions_with_city, ledger.traffic.slices)


def fraud_rule_overlap(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Count the transactions that match each combination of the four rules.

    The report lists only the first matching rule, so this shows matches masked by a higher-priority
    rule, such as amount probing on a card with an expired contract.
    """
    ledger = Ledger(spark, data_dir)
    transactions = ledger.sortable(*RULE_INPUT_COLUMNS)
    num_preceding = rules.amount_probe.rejections
    conditions = {
        "passport": f"{PASSPORT_EXPIRED} OR {PASSPORT_BLACKLISTED}",
        "contract": CONTRACT_INVALID,
        "two_cities": f"client_id IS NOT NULL AND {rules.two_cities.condition}",
        "amount_probe": f"client_id IS NOT NULL AND {rules.amount_probe.condition}",
    }
    return (
        build_client_sequences(
            transactions,
            ledger.traffic.slices,
            num_preceding,
            within=rules.look_back,
            keep_lone="true",
        )
        .selectExpr(
            "client_id",
            "amt",
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in conditions.items()
            ),
        )
        .groupBy(*conditions)
        .agg(
            *to_columns(
                "count(1) AS transactions",
                "count(DISTINCT client_id) AS clients",
                f"{total()} AS total_amt",
            )
        )
    )


def misspelt_city_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-cities alerts caused by different spellings of the same city, grouped by spelling pair.

    The rule compares cities exactly, so differences in case, surrounding spaces or Unicode normalization
    in a terminal snapshot cause false positives. The counts show which spellings to correct first.
    """
    same_city = "trim(city) COLLATE UNICODE_CI = trim(prev_city) COLLATE UNICODE_CI"
    return (
        fraud_rule_two_cities(spark, data_dir)
        .filter(same_city)
        .groupBy(
            *to_columns(
                "least(city, prev_city) AS spelling_a",
                "greatest(city, prev_city) AS spelling_b",
            )
        )
        .agg(
            *to_columns(
                "count(1) AS hits",
                "count(DISTINCT client_id) AS clients",
                "max(event_dt) AS last_event",
            )
        )
    )


def fraud_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: tuple[SequenceRule, ...] = BACKTEST_SETTINGS,
) -> DataFrame:
    """Count the alerts and affected clients for each rule configuration in ``settings``.

    All configurations are evaluated independently in a single pass over the sequences.
    """
    rules_by_column = {f"hit{i}": rule for i, rule in enumerate(settings)}
    max_length = max(rule.length for rule in settings)
    max_seconds = max(rule.seconds for rule in settings)
    hits_per_client = (
        _build_sequences(
            Ledger(spark, data_dir),
            *TwoCities.inputs,
            *AmountProbe.inputs,
            before=max_length - 1,
            within=max_seconds,
        )
        .selectExpr(
            "client_id",
            *(
                f"{rule.condition} AS {hit_column}"
                for hit_column, rule in rules_by_column.items()
            ),
        )
        .groupBy("client_id")
        .agg(
            *to_columns(
                *(
                    f"count_if({hit_column}) AS {hit_column}"
                    for hit_column in rules_by_column
                )
            )
        )
    )
    outcome_structs = ", ".join(
        f"""struct('{rule.event_type}' AS rule, {rule.seconds // MINUTE} AS span_minutes,
                   {rule.length} AS min_chain, {rule.strict} AS is_strict,
                   coalesce(sum({hit_column}), 0) AS hits, count_if({hit_column} > 0) AS hit_clients)"""
        for hit_column, rule in rules_by_column.items()
    )
    return hits_per_client.selectExpr(
        f"array({outcome_structs}) AS outcomes"
    ).selectExpr("inline(outcomes)")
