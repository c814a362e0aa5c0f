"""Tests that jobs shuffle only the rows they need, and only once. All bank data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    read_tables,
    write_tables,
)
from tests.test_skew import get_shuffle_partition_sizes
from tillwatch.functions.dates import OPEN_END
from tillwatch.operators import enrichment
from tillwatch.operators.all_versions import compute_literal_verdicts, explode_copies
from tillwatch.operators.versions import merge_changes
from tillwatch.plans import fraud_reports, fraud_reports_sql
from tillwatch.plans.ledger import Ledger
from tillwatch.plans.workspace import Workspace
from tillwatch.schemas import CARDS, TRANSACTIONS
from tillwatch.session import create_small_df
from tillwatch.streaming import live_mart, monitors, results_sql

CLIENTS, DAYS = 50, 20
STORED_ROW_COUNT = 2 * CLIENTS * DAYS


@pytest.fixture(scope="module")
def late_dir(tmp_path_factory) -> str:
    """Write Omsk transactions for all clients around each midnight, with one late-arriving spare-card transaction in between."""
    scd_fields = (parse_ts("2020-01-01"), OPEN_END, 0)
    clients = range(CLIENTS)
    midnights = list(
        enumerate(parse_ts("2024-02-02") + timedelta(day) for day in range(DAYS))
    )
    return write_tables(
        tmp_path_factory.mktemp("late"),
        dwh_transactions=[
            (
                f"{prefix}{day}-{n}",
                midnight + timedelta(minutes=minutes),
                None,
                f"main{n}",
                None,
                "REJECT",
                "Omsk",
            )
            for day, midnight in midnights
            for n in clients
            for prefix, minutes in (("before", -20), ("after", 20))
        ],
        transaction_files=[
            (
                "transactions_29022024.txt",
                day + 2,
                f"late{day};{midnight};5;spare{day};;;Tver",
            )
            for day, midnight in midnights
        ],
        blacklist_sheets=[
            ("passport_blacklist_29022024.xlsx", 2, "2024-02-29", "unknown")
        ],
        card_hist=[
            (f"{card_type}{n}", f"A{n}", *scd_fields)
            for n in clients
            for card_type in ("main", "spare")
        ],
        account_hist=[(f"A{n}", OPEN_END, f"K{n}", *scd_fields) for n in clients],
        client_hist=[
            (f"K{n}", *[None] * 4, f"P{n}", None, None, *scd_fields) for n in clients
        ],
        terminal_hist=[
            (city, "POS", city, None, *scd_fields) for city in ("Omsk", "Tver")
        ],
    )


@pytest.fixture
def traced(monkeypatch, configure) -> list[int]:
    """Record the input row count of each card timeline join, with auto-broadcast disabled to simulate a large timeline."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    row_counts = []
    original_look_up = enrichment.look_up

    def spy_look_up(df, timeline, join_key, *hot_key_args):
        if join_key == "card_num":
            row_counts.append(df.count())
        return original_look_up(df, timeline, join_key, *hot_key_args)

    monkeypatch.setattr(enrichment, "look_up", spy_look_up)
    return row_counts


LATE_ALERTS = [(f"late{day}", f"P{day}", "TWO_CITIES") for day in range(DAYS)]


def test_live_mart_builds_card_timeline_once_per_load(
    spark, late_dir, traced, monkeypatch
):
    builds = []
    original_card_timeline = enrichment.card_timeline
    monkeypatch.setattr(
        enrichment,
        "card_timeline",
        lambda *args: builds.append(1) or original_card_timeline(*args),
    )
    mart_df = live_mart.stream_fraud_mart(spark, late_dir)
    revised_alerts = [
        (f"after{day}-{day}", f"P{day}", "TWO_CITIES") for day in range(DAYS)
    ]
    assert_same_rows(
        mart_df.select("trans_id", "passport", "event_type"),
        LATE_ALERTS + revised_alerts,
    )
    initial_load_count, *incremental_counts = traced
    assert (initial_load_count, len(builds)) == (STORED_ROW_COUNT, 2)
    assert max(incremental_counts) < STORED_ROW_COUNT / 10


def test_live_mart_searches_once_for_rows_affected_by_late_arrivals(
    spark, late_dir, monkeypatch
):
    search_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        search_flags.append(
            "_is_near" in writer._df._jdf.queryExecution().analyzed().toString()
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert live_mart.stream_fraud_mart(spark, late_dir).count() == 2 * DAYS
    # One search finds the rows near the late arrivals; the other finds the subset that follows them.
    assert sum(search_flags) == 2


def test_deduplicates_and_partitions_by_day_in_one_shuffle(
    spark, late_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr("tillwatch.session.GROUPS_PER_TASK", STORED_ROW_COUNT // 2)
    workspace = Workspace(spark, late_dir)
    transactions_df = workspace.tables.read(TRANSACTIONS)
    warehouse = workspace.store()
    stored_df = warehouse.append_distinct(
        TRANSACTIONS,
        transactions_df.union(transactions_df),
        "trans_id",
        2 * STORED_ROW_COUNT,
    )
    assert_same_rows(stored_df, read_tables(late_dir)[TRANSACTIONS.name])
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert len(warehouse.parts(TRANSACTIONS)) == DAYS + 1


def count_shuffles_by_card(df) -> int:
    """Count transaction shuffles whose partitioning keys include ``card_num``. ``df`` must already have been collected."""

    def count_in_subtree(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        is_transaction_shuffle = plan.nodeName() == "Exchange" and "amt" in list(
            plan.schema().fieldNames()
        )
        children = (plan.children().apply(n) for n in range(plan.children().size()))
        return (
            is_transaction_shuffle
            and "card_num" in plan.outputPartitioning().toString()
        ) + sum(map(count_in_subtree, children))

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_literal_report_counts_duplicates_and_joins_owners_in_one_shuffle(
    spark, odd_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ledger = Ledger(spark, odd_dir)
    report_df = explode_copies(
        compute_literal_verdicts(ledger.tables.read, ledger.traffic)
    )
    assert_matches_sql(report_df, odd_dir, fraud_reports_sql.FRAUD_REPORT_LITERAL)
    assert count_shuffles_by_card(report_df) == 1


def test_both_report_modes_share_one_shuffle_by_card(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    diff_df = fraud_reports.fraud_report_mode_diff(spark, odd_dir)
    assert_matches_sql(diff_df, odd_dir, fraud_reports_sql.FRAUD_REPORT_MODE_DIFF)
    assert count_shuffles_by_card(diff_df) == 1


def test_restatement_joins_only_cards_and_days_of_clients_with_late_arrivals(
    spark, late_dir, traced
):
    changed_df = fraud_reports.fraud_late_restatement(spark, late_dir).select(
        "trans_id", "old_type", "new_type"
    )
    assert_same_rows(
        changed_df, [(f"after{day}-{day}", "NONE", "TWO_CITIES") for day in range(DAYS)]
    )
    assert max(traced) < STORED_ROW_COUNT / 10


def test_large_terminal_event_batch_is_partitioned_by_row_count(
    spark, tmp_path, monkeypatch
):
    rows_per_task = 200
    monkeypatch.setattr("tillwatch.session.GROUPS_PER_TASK", rows_per_task)
    transactions = [
        (
            str(n),
            parse_ts("2024-02-01") + timedelta(minutes=n),
            None,
            None,
            None,
            "REJECT" if n % 7 < 3 else None,
            str(n % 4),
        )
        for n in range(5 * rows_per_task)
    ]
    input_dir = write_tables(
        tmp_path / "in", dwh_transactions=transactions + transactions[::9]
    )
    work_dir = tmp_path / "work"
    bursts_df = monitors.stream_terminal_reject_bursts(spark, input_dir, str(work_dir))
    assert not bursts_df.isEmpty()
    assert_matches_sql(bursts_df, input_dir, results_sql.STREAM_TERMINAL_REJECT_BURSTS)
    events_df = (
        Workspace(spark, input_dir, str(work_dir))
        .store()
        .read(monitors.TERMINAL_EVENTS)
    )
    rows_per_file = [
        row_count
        for _, row_count in events_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == len(transactions)
    assert max(rows_per_file) < 2 * rows_per_task


def test_merge_does_not_shuffle_unchanged_versions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    num_cards = 20_000
    start = parse_ts("2020-01-01")
    day = parse_ts("2024-03-01")
    columns = (
        "string(id) AS card_num",
        "'A' AS account_num",
        f"TIMESTAMP_NTZ '{start}' AS effective_from_dt",
    )
    history_df = CARDS.history.conform(spark.range(num_cards).selectExpr(*columns))
    keys_df = spark.range(1, num_cards).selectExpr("string(id) AS card_num")
    merged_df = merge_changes(
        history_df,
        create_small_df(spark, [], CARDS.staging.ddl),
        keys_df,
        CARDS,
        day.date(),
    )
    deleted_card_versions = [
        ("0", "A", start, date(2024, 2, 29), 0),
        ("0", "A", day, OPEN_END, 1),
    ]
    assert_same_rows(
        merged_df,
        deleted_card_versions
        + [(str(n), "A", start, OPEN_END, 0) for n in range(1, num_cards)],
    )
    assert (
        sum(
            map(
                sum,
                get_shuffle_partition_sizes(
                    merged_df._jdf.queryExecution().executedPlan()
                ),
            )
        )
        < num_cards
    )
