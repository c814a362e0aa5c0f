"""Forecast daily volume per city, as a baseline for detecting incomplete data deliveries and spikes."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import literal
from tillwatch.models.training import WEEK, get_holdout_start
from tillwatch.plans.ledger import Ledger
from tillwatch.session import materialize


def _forecast_daily_total(
    daily_totals: dict[date, int], weights: dict[date, float], target_day: date
) -> float:
    """Return the weighted mean of past totals for the same weekday, falling back to all days if there are none."""
    reference_days = [
        day
        for day in daily_totals
        if day.weekday() == target_day.weekday() and weights[day]
    ] or list(daily_totals)
    return (
        fmean(
            [daily_totals[day] for day in reference_days],
            [weights[day] for day in reference_days],
        )
        if reference_days
        else 0.0
    )


def city_volume_forecast(
    spark: SparkSession, data_dir: str, half_life_days: float = 21.0
) -> DataFrame:
    """Forecast each city's daily transaction count for the last seven days, using only earlier data.

    The forecast is the city's share of all transactions times the total expected for that weekday.
    Most cities have too little data to estimate their own weekly seasonality, so it is pooled across
    all cities. Weights decay exponentially with age.
    """
    ledger = Ledger(spark, data_dir)
    holdout_start = get_holdout_start(ledger.period)
    counts = materialize(
        ledger.once("city")
        .filter("city IS NOT NULL")
        .groupBy("city", "trans_day")
        .agg(*to_columns("count(1) AS actual"))
    )
    history = counts.filter(f"trans_day < {literal(holdout_start)}")
    daily_totals = dict(history.groupBy("trans_day").sum("actual").collect())
    latest_day = max(daily_totals, default=holdout_start)
    weights = {
        day: 0.5 ** ((latest_day - day).days / half_life_days) for day in daily_totals
    }

    weight_expr = (
        f"pow(0.5, datediff({literal(latest_day)}, trans_day) / {half_life_days}D)"
    )
    weighted_total = sum(daily_totals[day] * weights[day] for day in daily_totals)
    shares = history.groupBy("city").agg(
        *to_columns(
            f"try_divide(sum(actual * {weight_expr}), {weighted_total}D) AS share"
        )
    )
    forecast_days = (holdout_start + timedelta(n) for n in range(WEEK.days))
    expected_totals = ", ".join(
        f"{literal(day)}, {_forecast_daily_total(daily_totals, weights, day)}D"
        for day in forecast_days
    )
    return (
        shares.selectExpr(
            "*", f"explode(map({expected_totals})) AS (trans_day, expected)"
        )
        .join(counts, ["city", "trans_day"], "left")
        .selectExpr(
            "city",
            "trans_day",
            "coalesce(actual, 0) AS actual",
            "share * expected AS forecast",
        )
    )
