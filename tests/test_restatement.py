"""Tests for re-evaluating stored transactions and archiving data that no report needs."""

from datetime import date, timedelta

from tests.support.replay import Replay
from tests.support.tables import assert_same_rows, parse_ts, write_tables
from tillwatch.functions.dates import OPEN_END
from tillwatch.plans import histories, reconciliation
from tillwatch.plans.fraud_reports import fraud_mart_backfill, fraud_report_as_of
from tillwatch.schemas import CARDS
from tillwatch.session import create_small_df
from tillwatch.streaming.live_mart import stream_fraud_mart
from tillwatch.warehouse.lifecycle import take_over
from tillwatch.warehouse.store import Warehouse


def test_streaming_mart_matches_batch_report_on_final_warehouse_state(spark, data_dir):
    replay = Replay(data_dir).run()
    replay.mart = []
    replay._report(set(replay.transactions), date.min)
    expected = [(*row[:-1], row[1].date() + timedelta(1)) for row in replay.mart]
    assert_same_rows(stream_fraud_mart(spark, data_dir), expected)


def test_load_resumes_from_stored_watermark_after_resync(spark, tmp_path):
    created_at = parse_ts("2024-01-01 10:00")
    new_card_created_at = parse_ts("2024-03-01 23:00")
    input_dir = write_tables(
        tmp_path / "in",
        card_hist=[("C1", "A1", created_at, OPEN_END, 0)],
        bank_cards=[("C1", "unstamped", created_at, None, date(2024, 3, 1))],
    )
    corrections_df = reconciliation.source_history_resync(
        spark, input_dir, str(tmp_path)
    )
    assert_same_rows(
        corrections_df, [("cards", "C1", "DIFFERENT", parse_ts("2024-03-01 23:59:59"))]
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    snapshot = [
        ("C1", "unstamped", created_at, None, date(2024, 3, 2)),
        ("C2", "A2", new_card_created_at, None, date(2024, 3, 2)),
    ]
    warehouse.create(CARDS.source)
    warehouse.append(CARDS.source, create_small_df(spark, snapshot, CARDS.source.ddl))
    warehouse.publish()
    assert (
        "C2",
        "A2",
        new_card_created_at,
        OPEN_END,
        0,
    ) in histories.card_history_load(spark, warehouse.root).collect()
