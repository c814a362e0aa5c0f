"""Predict which clients are likely to trigger a two-city or amount-probing alert in the coming week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import literal
from tillwatch.functions.money import REJECTED
from tillwatch.models.training import (
    WEEK,
    get_holdout_start,
    train_classifier,
    with_probability,
)
from tillwatch.operators.rules import IS_SEQUENCE_ALERT
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.session import materialize

# Use rates rather than counts, because the history is longer at scoring time than at training time.
_FEATURES = {
    "activity": "ln(ops / days)",
    "alert_rate": "ln(1 + 7 * alerts / days)",
    "alert_day_share": "alert_days / days",
    "reject_share": "rejects / (ops + 5)",
    "barred": "barred_share",
}


def _build_client_features(
    daily_stats: DataFrame, first_day: date, label_start: date
) -> DataFrame:
    """Aggregate each client's history before ``label_start``, and derive the ``alerted`` label from that date on."""
    is_past = f"trans_day < {literal(label_start)}"
    return (
        daily_stats.groupBy("client_id")
        .agg(
            *to_columns(
                *(
                    f"sum({name}) FILTER (WHERE {is_past}) AS {name}"
                    for name in ("ops", "alerts", "rejects")
                ),
                f"count_if({is_past} AND alerts > 0) AS alert_days",
                f"max_by(barred / ops, trans_day) FILTER (WHERE {is_past}) AS barred_share",
                f"any(NOT {is_past} AND alerts > 0) AS alerted",
            )
        )
        .filter("ops > 0")
        .selectExpr("*", f"{max((label_start - first_day).days, 1)} AS days")
    )


def client_fraud_risk_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each client's risk for the last week, using only earlier data.

    The model is trained with labels from the preceding week and features from the days before that.
    A client whose passport or contract is already invalid is ``barred``: those rules take priority,
    so the client cannot trigger a sequence alert.
    """
    ledger = Ledger(spark, data_dir)
    daily_stats = materialize(
        ledger.judged()
        .filter("client_id IS NOT NULL")
        .groupBy("client_id", "trans_day")
        .agg(
            *to_columns(
                "count(1) AS ops",
                f"count_if({IS_SEQUENCE_ALERT}) AS alerts",
                f"count_if({REJECTED}) AS rejects",
                f"count_if(NOT {IS_SEQUENCE_ALERT}) AS barred",
            )
        )
    )
    first_day = ledger.period.first
    holdout_start = get_holdout_start(ledger.period)
    # Cap the label window at half the history. The saved model rescales scores to a one-week horizon.
    label_window = timedelta(
        max(min(WEEK.days, (holdout_start - first_day).days // 2), 1)
    )
    history = daily_stats.filter(f"trans_day < {literal(holdout_start)}")
    models_root = f"{Workspace(spark, data_dir, work_dir).root}/models"
    train_df = _build_client_features(history, first_day, holdout_start - label_window)
    model_path = train_classifier(
        train_df, _FEATURES, "alerted", models_root, label_spans=WEEK / label_window
    )
    scored = with_probability(
        _build_client_features(daily_stats, first_day, holdout_start), model_path
    )
    return scored.select("client_id", "alerted", "score")
