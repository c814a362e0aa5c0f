"""Hot keys are spread across tasks. Automatic broadcast joins are disabled to simulate production-scale tables."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.tables import assert_same_rows, parse_ts, query_duckdb, write_tables
from tillwatch.functions.dates import DAY, OPEN_END
from tillwatch.operators.joins import held_keys, estimate_hot_keys, join_lookup
from tillwatch.operators.sequences import compute_slice_width
from tillwatch.plans import (
    activity,
    activity_sql,
    fraud_reports,
    fraud_reports_sql,
    fraud_rules,
    fraud_rules_sql,
)

ROWS, KEYS, TASKS = 90_000, 2_000, 24
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": TASKS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_skewed_tables(directory: Path, in_one_second: bool) -> str:
    """Write tables where one card and one terminal each have a third of the transactions, plus many duplicates of one row."""
    open_version_fields = (parse_ts("2020-01-01"), OPEN_END, 0)
    keys = [str(n) for n in range(KEYS)]
    transactions = [
        (
            str(n),
            parse_ts("2024-02-01")
            + timedelta(
                seconds=0 if in_one_second and n % 3 == 0 else n * 7919 % (56 * DAY)
            ),
            Decimal(n % 997),
            "0" if n % 3 == 0 else keys[n * 31 % KEYS],
            "PAYMENT",
            "REJECT" if n % 7 < 3 else "SUCCESS",
            "0" if n // 3 % 3 == 0 else keys[n * 17 % KEYS],
        )
        for n in range(ROWS)
    ]
    return write_tables(
        directory,
        dwh_transactions=transactions + transactions[1:2] * (ROWS // 2),
        card_hist=[(key, key, *open_version_fields) for key in keys],
        account_hist=[(key, OPEN_END, key, *open_version_fields) for key in keys],
        client_hist=[(key, *[None] * 7, *open_version_fields) for key in keys],
        terminal_hist=[
            (key, "POS", key[-1], None, *open_version_fields) for key in keys
        ],
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    return write_skewed_tables(tmp_path_factory.mktemp("skewed"), in_one_second=False)


def get_shuffle_partition_sizes(plan):
    """Yield the partition sizes, in bytes, for each shuffle in an executed plan."""
    if plan.nodeName() == "ShuffleQueryStage" and plan.mapStats().isDefined():
        yield list(plan.mapStats().get().bytesByPartitionId())
    if plan.nodeName() == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in children:
        yield from get_shuffle_partition_sizes(child)


def assert_correct_and_balanced(result_df, input_dir: str, sql: str) -> None:
    assert_same_rows(result_df, query_duckdb(input_dir, sql)[1])
    shuffles = list(
        get_shuffle_partition_sizes(result_df._jdf.queryExecution().executedPlan())
    )
    large_shuffles = [
        partition_sizes
        for partition_sizes in shuffles
        if sum(partition_sizes) > max(map(sum, shuffles)) / 5
    ]
    assert len(large_shuffles) >= 3
    assert (
        max(
            max(partition_sizes) / sum(partition_sizes)
            for partition_sizes in large_shuffles
        )
        < 0.12
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            fraud_reports.fraud_report_mode_diff,
            fraud_reports_sql.FRAUD_REPORT_MODE_DIFF,
        ),
        (fraud_rules.cities_within_hour, fraud_rules_sql.CITIES_WITHIN_HOUR),
        (activity.card_velocity, activity_sql.CARD_VELOCITY),
    ],
    ids=["both_reports", "cities_within_hour", "card_velocity"],
)
def test_hot_keys_are_spread_across_partitions(spark, skewed_dir, configure, job, sql):
    configure(LARGE_SCALE_CONF)
    assert_correct_and_balanced(job(spark, skewed_dir), skewed_dir, sql)


def test_hot_key_within_one_second_is_spread_across_partitions(
    spark, tmp_path, configure
):
    configure(LARGE_SCALE_CONF)
    input_dir = write_skewed_tables(tmp_path, in_one_second=True)
    result_df = fraud_reports.fraud_report_mode_diff(spark, input_dir)
    assert_correct_and_balanced(
        result_df, input_dir, fraud_reports_sql.FRAUD_REPORT_MODE_DIFF
    )


def test_skew_metric_detects_skew_in_naive_window(spark, skewed_dir, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.read.parquet(f"{skewed_dir}/dwh_transactions.parquet")
    windowed_df = df.selectExpr(
        "*", "lag(amt) OVER (PARTITION BY card_num ORDER BY trans_date)"
    )
    windowed_df.collect()
    [partition_sizes] = get_shuffle_partition_sizes(
        windowed_df._jdf.queryExecution().executedPlan()
    )
    assert max(partition_sizes) / sum(partition_sizes) > 0.2


def test_aqe_skew_join_splits_unsalted_hot_key(spark, configure):
    configure(LARGE_SCALE_CONF)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    df = spark.range(0, ROWS, 1, 8).selectExpr(
        "xxhash64(id) AS payload", f"IF(id % 3 = 0, 0, id % {KEYS}) AS key"
    )
    joined_df = join_lookup(
        df, spark.range(KEYS).toDF("key").groupBy("key").count(), "key", "left"
    )
    assert len(joined_df.collect()) == ROWS
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'unknown' WHEN 2 THEN '7' ELSE string(id) END"
    df = spark.range(500).selectExpr("id AS trans_id", f"{key_expr} AS key")
    lookup_df = spark.range(200).selectExpr("string(id DIV 2) AS key", "id AS value")
    hot_keys = estimate_hot_keys(df, "key")
    assert hot_keys == {None: 0.2, "unknown": 0.2, "7": 0.2}
    assert_same_rows(
        join_lookup(df, lookup_df, "key", how, hot=hot_keys),
        join_lookup(df, lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (10**9, False)])
def test_incoming_keys_are_broadcast_only_when_row_count_is_small(
    spark, configure, max_rows, is_broadcast
):
    configure(LARGE_SCALE_CONF)
    incoming_df = spark.range(95, 105)
    existing_df = spark.range(200).selectExpr("id DIV 2 AS id")
    new_df = incoming_df.join(
        held_keys(existing_df, incoming_df, "id", max_rows), "id", "left_anti"
    )
    assert_same_rows(new_df, [(n,) for n in range(100, 105)])
    assert (
        "Broadcast" in new_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize("rows", [10**5, 10**9, 5 * 10**12])
def test_slice_width_keeps_group_sizes_near_sqrt_of_row_count_in_both_passes(rows):
    slice_count = 28 * DAY / compute_slice_width(rows, 28, rows // 28, cores=4000)
    assert max(rows / slice_count, 6 * slice_count) < 5 * rows**0.5
