"""Tests that streaming results match batch results regardless of arrival order and restarts."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    read_tables,
    write_parquet,
)
from tillwatch.functions.dates import OPEN_END
from tillwatch.plans.intake_sql import TRANSACTIONS_QUARANTINE
from tillwatch.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    DELIVERED_TRANSACTIONS,
    REJECTED_LINES,
    TRANSACTIONS,
)
from tillwatch.session import create_small_df
from tillwatch.sources.landing import TRANSACTION_FEED, Landing
from tillwatch.sources.tables import open_tables
from tillwatch.streaming import alerts, loads, monitors, results_sql
from tillwatch.streaming.feeds import Sink, read_table_stream
from tillwatch.warehouse.lifecycle import create_warehouse, take_over
from tillwatch.warehouse.store import Warehouse

# Stream name -> (start function, source tables, whether it needs dimension tables, output table).
STREAMS = {
    "validity_alerts": (
        alerts.start_validity_alerts,
        [TRANSACTIONS],
        True,
        alerts.VALIDITY_ALERTS,
    ),
    "two_cities": (
        alerts.start_two_cities,
        [TRANSACTIONS],
        True,
        alerts.TWO_CITY_ALERTS,
    ),
    "amount_probe": (
        alerts.start_amount_probe,
        [TRANSACTIONS],
        True,
        alerts.AMOUNT_PROBE_ALERTS,
    ),
    "blacklist_matches": (
        alerts.start_blacklist_matches,
        [TRANSACTIONS, BLACKLIST],
        True,
        alerts.BLACKLIST_MATCHES,
    ),
    "terminal_reject_bursts": (
        monitors.start_reject_bursts,
        [TRANSACTIONS],
        False,
        monitors.REJECT_BURSTS,
    ),
    "card_sessions": (
        monitors.start_card_sessions,
        [TRANSACTIONS],
        False,
        monitors.CARD_SESSIONS,
    ),
    "account_upsert": (
        loads.start_account_upsert,
        [ACCOUNTS.source],
        False,
        loads.CURRENT_ACCOUNTS,
    ),
}


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Fail a query after a batch is published but before Spark commits it, so a restart replays the batch."""
    original_publish = Warehouse.publish

    def publish_and_fail(warehouse: Warehouse) -> None:
        original_publish(warehouse)
        raise InterruptedError("stopped by the test")

    def run_until_failure(start_query) -> None:
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patcher.setattr(Warehouse, "publish", publish_and_fail)
            start_query().awaitTermination()

    return run_until_failure


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_data_and_restarts(
    spark, odd_dir, tmp_path, stop_after_publishing, name
):
    start_query, source_tables, needs_dimensions, output_table = STREAMS[name]
    source_rows = read_tables(odd_dir)
    rng = random.Random(5)
    sink = Sink(str(tmp_path / "warehouse"))

    def assign_batch(table, row: tuple) -> int:
        """Assign rows randomly to batch 0 or 1, reserving batch 2 for transactions in the last 30 minutes of March 8."""
        is_last_batch = (
            table is TRANSACTIONS and "2024-03-08 23:30" <= str(row[1]) < "2024-03-09"
        )
        return 2 if is_last_batch else rng.randrange(2)

    batches = defaultdict(list)
    for table in source_tables:
        for row in source_rows[table.name]:
            batches[table, assign_batch(table, row)].append(row)

    def write_batch(batch_id: int) -> None:
        for table in source_tables:
            write_parquet(
                tmp_path / table.name / f"{batch_id}.parquet",
                table,
                batches[table, batch_id],
            )

    def start_stream():
        streams = [
            read_table_stream(
                spark, [str(tmp_path / table.name)], table, files_per_batch=1
            )
            for table in source_tables
        ]
        return start_query(
            *streams, *[open_tables(spark, odd_dir)] * needs_dimensions, sink
        )

    write_batch(0)
    start_stream().awaitTermination()
    write_batch(1)
    stop_after_publishing(start_stream)
    write_batch(2)
    start_stream().awaitTermination()
    result_df = Warehouse(spark, sink.warehouse_root).read(output_table)
    assert_matches_sql(
        result_df, odd_dir, getattr(results_sql, f"STREAM_{name.upper()}")
    )


def load(warehouse: Warehouse, table, *rows: tuple) -> None:
    warehouse.append(table, create_small_df(warehouse.spark, rows, table.ddl))
    warehouse.publish()


def make_transaction(trans_id: str, timestamp: str) -> tuple:
    return trans_id, parse_ts(timestamp), None, "C1", None, None, None


def test_streaming_job_resumes_after_each_warehouse_load(spark, tmp_path):
    warehouse = create_warehouse(spark, str(tmp_path / "bank"))

    def run_sessions_job():
        return monitors.stream_card_sessions(
            spark, warehouse.root, str(tmp_path / "work")
        ).select("first_event", "ops")

    assert run_sessions_job().isEmpty()
    load(
        warehouse,
        TRANSACTIONS,
        make_transaction("1", "2024-03-01 23:50"),
        make_transaction("2", "2024-03-02 00:20"),
    )
    assert run_sessions_job().count() == 2
    load(warehouse, TRANSACTIONS, make_transaction("3", "2024-03-02 00:05"))
    assert_same_rows(run_sessions_job(), [(parse_ts("2024-03-01 23:50"), 3)])


def test_running_stream_uses_latest_dimension_history_even_for_late_rows(
    spark, tmp_path
):
    warehouse = create_warehouse(spark, str(tmp_path / "bank"))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    sink = Sink(str(tmp_path / "alerts"), interval="1 second")
    query = alerts.start_validity_alerts(
        read_table_stream(spark, [str(feed_dir)], TRANSACTIONS), warehouse, sink
    )

    def process_transaction(trans_id: str, timestamp: str) -> None:
        write_parquet(
            tmp_path / "upload", TRANSACTIONS, [make_transaction(trans_id, timestamp)]
        )
        (tmp_path / "upload").rename(feed_dir / f"{trans_id}.parquet")
        query.processAllAvailable()

    try:
        process_transaction("unknown", "2024-03-05 10:00")
        load(
            warehouse, CARDS.history, ("C1", "A1", parse_ts("2024-01-01"), OPEN_END, 0)
        )
        load(
            warehouse,
            ACCOUNTS.history,
            ("A1", OPEN_END, None, parse_ts("2024-01-01"), OPEN_END, 0),
        )
        process_transaction("known", "2024-03-05 11:00")
        process_transaction("late", "2024-02-01 11:00")
    finally:
        query.stop()
    alerts_df = Warehouse(spark, sink.warehouse_root).read(alerts.VALIDITY_ALERTS)
    assert_same_rows(
        alerts_df.select("trans_id", "event_type"), [("unknown", "CONTRACT")]
    )


def test_files_are_ingested_exactly_once_and_archived_after_restart(
    spark, odd_dir, tmp_path, stop_after_publishing
):
    lines_by_file = defaultdict(lambda: {1: "header"})
    for name, line_no, line in read_tables(odd_dir)["transaction_files"]:
        lines_by_file[name][line_no] = line
    landing_dir = tmp_path / "landing"
    sink = Sink(str(tmp_path / "warehouse"))
    landing_dir.mkdir()
    take_over(spark, sink.warehouse_root, open_tables(spark, odd_dir))

    def write_landing_files(file_names: set[str]) -> None:
        for name in sorted(file_names):
            (landing_dir / name).write_text(
                "\n".join(line for _, line in sorted(lines_by_file[name].items())),
                encoding="utf-8",
            )

    def start_stream():
        return loads.start_transactions_ingest(
            spark, Landing(spark, str(landing_dir)), str(tmp_path / "archive"), sink
        )

    first_day_files = {name for name in lines_by_file if "11032024" in name}
    write_landing_files(first_day_files)
    stop_after_publishing(start_stream)
    write_landing_files(set(lines_by_file) - first_day_files)
    start_stream().awaitTermination()

    warehouse = Warehouse(spark, sink.warehouse_root)
    ingested_df = warehouse.read(DELIVERED_TRANSACTIONS).filter(
        "business_date IS NOT NULL"
    )
    assert_matches_sql(ingested_df, odd_dir, results_sql.STREAM_TRANSACTIONS_INGEST)
    assert_matches_sql(warehouse.read(REJECTED_LINES), odd_dir, TRANSACTIONS_QUARANTINE)
    feed_files = {
        name for name in lines_by_file if TRANSACTION_FEED.business_date(name)
    }
    assert {path.name for path in (tmp_path / "archive").iterdir()} == {
        f"{name}.backup" for name in feed_files
    }
    assert {path.name for path in landing_dir.iterdir()} == set(
        lines_by_file
    ) - feed_files
