"""Card and account activity: velocity, turnover, double charges and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.dates import MINUTE
from tillwatch.functions.money import SUCCEEDED, total
from tillwatch.operators.joins import get_oversized_keys
from tillwatch.operators.patterns import compute_card_velocity
from tillwatch.operators.rules import seconds_since
from tillwatch.operators.sequences import with_neighbours
from tillwatch.plans.ledger import Ledger
from tillwatch.session import materialize

# Maps each operation type that moves money to its turnover column.
_TURNOVER_COLUMNS = {"PAYMENT": "paid", "WITHDRAW": "withdrawn", "DEPOSIT": "deposited"}

# 2^13 registers estimate a distinct count with a standard error of about 1.2%.
_HLL_LOG_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PARTITIONS_PER_SKETCH = 2000


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's activity over trailing 20-minute, 1-hour and 24-hour windows."""
    ledger = Ledger(spark, data_dir)
    transactions = ledger.rows("card_num", "oper_result", "amt").filter(
        "card_num IS NOT NULL"
    )
    return compute_card_velocity(
        transactions,
        busy_cards=get_oversized_keys(transactions, ledger.traffic.hot("card_num")),
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = MINUTE
) -> DataFrame:
    """Find successful operations repeated within ``within_seconds`` with the same card, terminal, type and amount.

    Unlike duplicates from loading a row twice, these have different IDs, so the money was charged twice.
    """
    charge_key = ["card_num", "terminal", "oper_type", "amt"]
    ledger = Ledger(spark, data_dir)
    charges = (
        ledger.sortable(*charge_key, "oper_result")
        .filter(f"{SUCCEEDED} AND amt > 0")
        .dropna(subset=charge_key)
    )
    order_by = ["trans_date", "trans_id"]
    slices = ledger.traffic.slices
    return (
        with_neighbours(
            charges,
            charge_key,
            order_by,
            order_by,
            slices,
            before=1,
            within=within_seconds,
            keep_lone="false",
        )
        .selectExpr(
            "trans_id",
            "prev1_trans_id AS prev_trans_id",
            "card_num",
            "terminal",
            "amt",
            f"{seconds_since(1)} AS gap_seconds",
        )
        .filter(f"gap_seconds <= {within_seconds}")
    )


def account_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover and running net flow for each account.

    Each operation is attributed to the account its card was linked to on the transaction date.
    """
    sum_exprs = (
        f"{total(where=f'oper_type = {oper_type!r}')} AS {column}"
        for oper_type, column in _TURNOVER_COLUMNS.items()
    )
    running_net_expr = "sum(deposited - paid - withdrawn) OVER (PARTITION BY account_num ORDER BY trans_day)"
    return (
        Ledger(spark, data_dir)
        .once("account_num", "oper_type", "oper_result", "amt")
        .filter(
            f"{SUCCEEDED} AND amt IS NOT NULL AND oper_type IN {tuple(_TURNOVER_COLUMNS)} AND account_num IS NOT NULL"
        )
        .groupBy("account_num", "trans_day")
        .agg(*to_columns("count(1) AS ops", *sum_exprs))
        .selectExpr("*", f"CAST({running_net_expr} AS DECIMAL(19,2)) AS running_net")
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cards used in each city per day and over the trailing 7 days.

    Transactions are aggregated into one HyperLogLog sketch per city and day. Weekly estimates come
    from the union of the daily sketches.
    """
    return (
        Ledger(spark, data_dir)
        .rows("card_num", "city")
        .filter("card_num IS NOT NULL AND city IS NOT NULL")
        .groupBy("city", "trans_day")
        .agg(
            *to_columns(
                f"hll_sketch_agg(xxhash64(card_num), {_HLL_LOG_REGISTERS}) AS cards"
            )
        )
        .selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy("city", *to_columns("trans_day + days_later AS trans_day"))
        .agg(
            *to_columns(
                "max(IF(days_later = 0, hll_sketch_estimate(cards), NULL)) AS cards_day",
                "hll_sketch_estimate(hll_union_agg(cards)) AS cards_week",
            )
        )
        .filter("cards_day IS NOT NULL")
        .selectExpr(
            "city",
            "trans_day",
            "cards_day",
            "greatest(cards_week, cards_day) AS cards_week",
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts by operation type and result."""
    quantiles_expr = (
        f"percentile_approx(amt, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        Ledger(spark, data_dir)
        .once("oper_type", "oper_result", "amt")
        .filter("amt IS NOT NULL")
        .groupBy("oper_type", "oper_result")
        .agg(*to_columns("count(1) AS ops", f"{quantiles_expr} AS found"))
        .selectExpr(
            "oper_type",
            "oper_result",
            "ops",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the cards and terminals that account for at least ``min_share`` of all stored rows.

    A global heavy hitter is also a heavy hitter in at least one group of input partitions, where a
    frequent-items sketch reports it among the top ``2 / min_share`` keys of its type. Only these candidates
    are counted, so the long tail of keys is never shuffled and no task merges the sketches of all partitions.
    """
    transactions = Ledger(spark, data_dir).rows("card_num", "terminal")
    nodes = transactions.selectExpr(
        "stack(2, 'CARD', card_num, 'TERMINAL', terminal) AS (node_kind, node_id)"
    ).dropna()
    nodes_with_group = nodes.selectExpr(
        "*", f"spark_partition_id() DIV {_PARTITIONS_PER_SKETCH} AS part"
    )
    top_k_expr = (
        f"approx_top_k(node_id, {round(2 / min_share)}, {round(20 / min_share)}) AS top"
    )
    sketches = nodes_with_group.groupBy("node_kind", "part").agg(
        *to_columns(top_k_expr)
    )
    candidates = materialize(
        sketches.selectExpr("node_kind", "explode(top.item) AS node_id").distinct()
    )
    return (
        nodes.join(candidates, candidates.columns, "left_semi")
        .groupBy(*candidates.columns)
        .agg(*to_columns("count(1) AS est_rows"))
        .filter(f"est_rows >= {min_share} * {transactions.count()}")
    )
