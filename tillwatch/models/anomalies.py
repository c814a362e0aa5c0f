"""Score how anomalous a transaction is for its client, to catch fraud that the four rules miss."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.operators.joins import estimate_hot_keys, join_lookup
from tillwatch.plans.ledger import Ledger
from tillwatch.session import materialize

# Weight of the global prior in each client's profile, as a pseudo-count of transactions.
_PRIOR_OPS = 5
# Variance floor: allows a spread of about 10% even if a client always pays the same amount.
_MIN_VARIANCE = 0.01
_HOURS_PER_BAND = 3
_HOUR_BANDS = [f"band{index}" for index in range(24 // _HOURS_PER_BAND)]

_PROFILE_AGGREGATES = {
    "ops": "count(1)",
    "placed": "count(city)",
    "sized": "count(size)",
    "size_sum": "sum(size)",
    "size_squares": "sum(size * size)",
    **{name: f"count_if(band = {index})" for index, name in enumerate(_HOUR_BANDS)},
}


def _smoothed_mean(leave_one_out_sum: str, count: str, prior_mean: str) -> str:
    """Build SQL for a client's leave-one-out mean, shrunk toward ``prior_mean`` when there are few transactions."""
    return f"({leave_one_out_sum} + {_PRIOR_OPS} * {prior_mean}) / ({count} - 1 + {_PRIOR_OPS})"


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score deduplicated transactions that have ``client_id``, ``amt`` and ``city`` columns.

    Each client has a profile: a log-normal distribution of amounts, and transaction frequencies per
    three-hour band and per city. A transaction is compared with the profile of all the client's
    *other* transactions. Each surprise column is a negative log-likelihood, or 0 where the value is
    missing; ``score`` is their sum and ``main_signal`` identifies the largest.
    """
    events = materialize(
        transactions.selectExpr(
            "trans_id",
            "client_id",
            "trans_date",
            "amt",
            "city",
            "ln(amt) AS size",
            f"CAST(hour(trans_date) DIV {_HOURS_PER_BAND} AS INT) AS band",
        )
    )
    profile_aggs = to_columns(
        *(f"{expr} AS {name}" for name, expr in _PROFILE_AGGREGATES.items())
    )
    rollup_aggs = to_columns(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _PROFILE_AGGREGATES)
    )
    client_city_stats = materialize(
        events.groupBy("client_id", "city").agg(*profile_aggs)
    )
    [global_stats] = client_city_stats.agg(*rollup_aggs).collect()

    def global_mean(sum_column: str, count_column: str) -> str:
        return f"{global_stats[sum_column] / max(global_stats[count_column], 1)}D"

    popularity = f"sum(ops) / {max(global_stats.placed, 1)} AS popularity"
    cities = (
        client_city_stats.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(*to_columns(popularity))
    )
    profiles = join_lookup(
        client_city_stats.selectExpr("client_id", "city", "ops AS ops_here"),
        cities,
        "city",
        "left",
    )
    profiles = join_lookup(
        profiles, client_city_stats.groupBy("client_id").agg(*rollup_aggs), "client_id"
    )
    profiles = profiles.withColumnRenamed("city", "place")
    enriched_events = join_lookup(
        events,
        profiles,
        "client_id",
        also="city <=> place",
        hot=estimate_hot_keys(events, "client_id"),
    )

    ops_in_band = f"array({', '.join(_HOUR_BANDS)})[band]"
    band_share = (
        f"array({', '.join(global_mean(band, 'ops') for band in _HOUR_BANDS)})[band]"
    )
    variance = f"greatest(mean_square - mean * mean, {_MIN_VARIANCE})"
    component_scores = enriched_events.selectExpr(
        "*",
        f"{_smoothed_mean('size_sum - size', 'sized', global_mean('size_sum', 'sized'))} AS mean",
        f"{_smoothed_mean('size_squares - size * size', 'sized', global_mean('size_squares', 'sized'))} AS mean_square",
    ).selectExpr(
        "trans_id",
        "client_id",
        "trans_date AS event_dt",
        "amt",
        "city",
        f"coalesce(pow(size - mean, 2) / (2 * {variance}), 0) AS amount_surprise",
        f"-ln({_smoothed_mean(f'{ops_in_band} - 1', 'ops', band_share)}) AS hour_surprise",
        f"coalesce(-ln({_smoothed_mean('ops_here - 1', 'placed', 'popularity')}), 0) AS city_surprise",
    )
    return component_scores.selectExpr(
        "*",
        "amount_surprise + hour_surprise + city_surprise AS score",
        """CASE greatest(amount_surprise, hour_surprise, city_surprise)
                WHEN amount_surprise THEN 'AMOUNT' WHEN city_surprise THEN 'CITY' ELSE 'HOUR'
           END AS main_signal""",
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with a known client by how far its amount, hour and city deviate from their profile."""
    return compute_anomaly_scores(
        Ledger(spark, data_dir)
        .once("client_id", "city", "amt")
        .filter("client_id IS NOT NULL")
    )
