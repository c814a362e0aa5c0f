"""Predict the probability that a transaction is rejected, to highlight unexpected outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import literal
from tillwatch.functions.money import REJECTED, SUCCEEDED
from tillwatch.models.training import (
    bin_feature,
    get_holdout_start,
    train_classifier,
    with_probability,
)
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.session import materialize

# Smoothing pseudo-count: at this many transactions, a card's own rate has the same weight as the global rate.
_PRIOR_OPS = 20

# Each transaction's contribution to its card's aggregates.
_CARD_COUNTERS = {
    "card_ops": "1",
    "card_rejects": "CAST(rejected AS INT)",
    "card_amounts": "CAST(log_amt IS NOT NULL AS INT)",
    "card_log_sum": "coalesce(log_amt, 0)",
}
_AMOUNT_FEATURES = {"size": "log_amt"} | {
    f"size_above_{knot}": f"greatest(log_amt - {knot}, 0)" for knot in (6, 8, 10, 12)
}
_FEATURES = {
    **{name: bin_feature(expr, 0.25) for name, expr in _AMOUNT_FEATURES.items()},
    "no_amount": "log_amt IS NULL",
    "withdrawal": "oper_type = 'WITHDRAW'",
    "deposit": "oper_type = 'DEPOSIT'",
    "night": "hour(trans_date) < 6",
    "new_card": "card_ops = 0",
    "card_reject_rate": bin_feature(
        f"(card_rejects + {_PRIOR_OPS} * base_rate) / (card_ops + {_PRIOR_OPS})", 0.01
    ),
    "above_cards_habit": bin_feature(
        "log_amt - try_divide(card_log_sum, card_amounts)", 0.25
    ),
}


def train_and_score_rejection_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a rejection classifier on all but the last week, and score that week with the saved model.

    The features are the amount, type and hour, and the card's history before that week. Training rows
    use leave-one-out card aggregates to avoid target leakage.
    """
    ledger = Ledger(spark, data_dir)
    transactions = materialize(
        ledger.once("card_num", "oper_type", "oper_result", "amt")
        .filter(f"{SUCCEEDED} OR {REJECTED}")
        .selectExpr(
            "trans_id",
            "trans_date",
            "card_num",
            "oper_type",
            "ln(amt) AS log_amt",
            f"{REJECTED} AS rejected",
            f"trans_day < {literal(get_holdout_start(ledger.period))} AS is_past",
        )
    )
    card_aggs = to_columns(
        *(f"sum({expr}) AS {name}" for name, expr in _CARD_COUNTERS.items())
    )
    card_stats = materialize(
        transactions.filter("is_past").groupBy("card_num").agg(*card_aggs)
    )
    [(base_rate,)] = card_stats.selectExpr(
        "coalesce(sum(card_rejects) / sum(card_ops), 0D)"
    ).collect()
    features_df = ledger.traffic.join(
        transactions, card_stats, "card_num", "left"
    ).selectExpr(
        *transactions.columns,
        f"{base_rate}D AS base_rate",
        *(
            f"coalesce({name} - IF(is_past, {expr}, 0), 0) AS {name}"
            for name, expr in _CARD_COUNTERS.items()
        ),
    )
    models_root = f"{Workspace(spark, data_dir, work_dir).root}/models"
    model_path = train_classifier(
        features_df.filter("is_past"), _FEATURES, "rejected", models_root
    )
    return with_probability(features_df.filter("NOT is_past"), model_path).select(
        "trans_id", "rejected", "score"
    )
