"""Jobs that need a few days of the fact table do not scan the other days. All transactions are synthetic."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    INPUT_TABLES,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    read_tables,
    write_parquet,
    write_tables,
)
from tillwatch.functions import to_named_columns
from tillwatch.functions.dates import OPEN_END
from tillwatch.operators.enrichment import operations
from tillwatch.operators.joins import held_keys
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.plans import investigations, investigations_sql
from tillwatch.plans.ledger import Ledger, get_last_transaction_day
from tillwatch.schemas import (
    BANK_DIMENSIONS,
    CORE_TABLES,
    STAGED_TRANSACTIONS,
    TRANSACTION_FILES,
    TRANSACTIONS,
)
from tillwatch.session import create_small_df
from tillwatch.sources.tables import open_tables
from tillwatch.streaming.live_mart import stream_fraud_mart
from tillwatch.warehouse.facts import (
    BacklogDays,
    FactFiles,
    load_transactions,
    new_transactions,
)
from tillwatch.warehouse.lifecycle import (
    compact_transactions,
    create_warehouse,
    take_over,
)
from tillwatch.warehouse.watermarks import get_initial_watermarks

DAYS, PER_DAY = 28, 100
ROWS_PER_FILE = 7 * PER_DAY + 2


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory) -> str:
    open_version_fields = (parse_ts("2020-01-01"), OPEN_END, 0)
    return write_tables(
        tmp_path_factory.mktemp("plain"),
        dwh_transactions=[
            (
                f"old{day}-{n}",
                parse_ts("2024-02-01 23:55") + timedelta(day, n),
                None,
                "C1",
                None,
                None,
                "Omsk",
            )
            for day in range(DAYS)
            for n in range(PER_DAY)
        ],
        transaction_files=[
            ("transactions_29022024.txt", 2, "new1;2024-02-29 00:10:00;5;C1;;;Tver"),
            ("transactions_01032024.txt", 2, "new2;2024-02-10 23:30:00;5;C1;;;Tver"),
        ],
        card_hist=[("C1", "A1", *open_version_fields)],
        account_hist=[("A1", date(2024, 3, 9), "K1", *open_version_fields)],
        client_hist=[("K1", *[None] * 7, *open_version_fields)],
        terminal_hist=[
            (city, "POS", city, None, *open_version_fields) for city in ("Omsk", "Tver")
        ],
    )


@pytest.fixture(scope="module")
def by_day_dir(spark, plain_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("by_day"))
    take_over(
        spark, root, open_tables(spark, plain_dir), (*CORE_TABLES, TRANSACTION_FILES)
    )
    warehouse = compact_transactions(spark, root)
    warehouse.create(*(dimension.source for dimension in BANK_DIMENSIONS))
    warehouse.publish()
    return root


@pytest.fixture(scope="module")
def weekly_dir(plain_dir, tmp_path_factory) -> str:
    """Write one fact file per week, each with special characters in its name, a duplicate row and a null timestamp.

    Both runs blacklist a passport, and the second adds a late-arriving row for every day of the first two weeks.
    """
    input_dir = tmp_path_factory.mktemp("weekly")
    tables = read_tables(plain_dir)
    tables["transaction_files"] += [
        (
            "transactions_01032024.txt",
            2 + day,
            f"late{day};2024-02-{day:02} 12:00:00;5;C1;;;",
        )
        for day in range(1, 15)
    ]
    tables["blacklist_sheets"] = [
        (f"passport_blacklist_{day:%d%m%Y}.xlsx", 2, str(day), "P")
        for day in (date(2024, 2, 29), date(2024, 3, 1))
    ]
    for table in INPUT_TABLES:
        if table is not TRANSACTIONS:
            write_parquet(
                input_dir / f"{table.name}.parquet", table, tables[table.name]
            )
    for week in range(DAYS // 7):
        rows = tables[TRANSACTIONS.name][week * 7 * PER_DAY :][: 7 * PER_DAY]
        edge_case_rows = [rows[0], (f"timeless{week}", *[None] * 6)]
        write_parquet(
            input_dir / f"{TRANSACTIONS.name}.parquet" / f"week {week} [%].parquet",
            TRANSACTIONS,
            rows + edge_case_rows,
        )
    return str(input_dir)


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and count the rows its scans output after data skipping."""
    df = df.select("*")
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def count_input_file_rows(df) -> int:
    """Return the total row count of the DataFrame's input files."""
    return sum(
        pq.read_metadata(Path(unquote(urlparse(file).path))).num_rows
        for file in df.inputFiles()
    )


@pytest.fixture
def neighbour_scans(monkeypatch) -> list[int]:
    """Record how many stored rows each lookup of preceding or following transactions scans."""
    scanned_row_counts = []
    original_on_its_days = TrafficProfile.on_its_days

    def record_scan(traffic: TrafficProfile, df):
        scanned_row_counts.append(count_input_file_rows(df))
        return original_on_its_days(traffic, df)

    monkeypatch.setattr(TrafficProfile, "on_its_days", record_scan)
    return scanned_row_counts


def test_backlog_copies_all_rows_for_requested_days(spark, weekly_dir, tmp_path):
    days = {date(2024, 2, 8)}
    for name, input_dir, expected_count in [
        ("weekly", weekly_dir, PER_DAY + 1),
        ("empty", write_tables(tmp_path / "in"), 0),
    ]:
        warehouse = take_over(
            spark, str(tmp_path / name), open_tables(spark, input_dir)
        )
        assert (
            BacklogDays.if_worthwhile(warehouse, days).read(warehouse, days).count()
            == expected_count
        )


def test_file_pruning_loses_no_rows_after_attach_or_compaction(
    spark, weekly_dir, plain_dir, tmp_path
):
    warehouse = take_over(spark, str(tmp_path), open_tables(spark, weekly_dir))
    fact_files = FactFiles.of(warehouse)
    days = {date(2024, 2, 8)}
    assert fact_files.read(warehouse, days).count() == ROWS_PER_FILE
    assert (
        fact_files.read(warehouse, set()).isEmpty()
        and fact_files.read_from(warehouse, date(2024, 3, 1)).isEmpty()
    )
    warehouse.attach(TRANSACTIONS, f"{plain_dir}/{TRANSACTIONS.name}.parquet")
    assert (
        fact_files.read(warehouse, days).filter("day(trans_date) = 8").count()
        == 2 * PER_DAY + 1
    )
    assert (
        fact_files.read(compact_transactions(spark, str(tmp_path)), days).count()
        == PER_DAY + 1
    )


def test_redelivered_id_does_not_scan_newer_files(spark, tmp_path, monkeypatch):
    scanned_row_counts = []

    def record_scan(existing_df, *args):
        scanned_row_counts.append(count_scanned_rows(existing_df))
        return held_keys(existing_df, *args)

    monkeypatch.setattr("tillwatch.warehouse.facts.held_keys", record_scan)
    warehouse = create_warehouse(spark, str(tmp_path))
    watermarks = get_initial_watermarks()
    existing_rows = [
        (f"{n:04}", parse_ts("2024-02-01") + timedelta(n // PER_DAY), *[None] * 5)
        for n in range(DAYS * PER_DAY)
    ]
    warehouse.append(
        TRANSACTIONS, create_small_df(spark, existing_rows, TRANSACTIONS.ddl)
    )
    lines = [
        "0007;2024-02-20 09:00:00;5;;;;",
        "9000;2024-02-29 09:00:00;5;;;;",
        "9000;2024-02-29 10:00:00;5;;;;",
    ]
    raw_rows = [
        ("transactions_29022024.txt", line_number, line)
        for line_number, line in enumerate(lines, 2)
    ]
    inserted_df = load_transactions(
        warehouse, create_small_df(spark, raw_rows, TRANSACTION_FILES.ddl), watermarks
    )
    assert_same_rows(
        inserted_df.select("trans_id", "trans_date"),
        [("9000", parse_ts("2024-02-29 09:00"))],
    )
    assert (scanned_row_counts, watermarks["transactions"]) == (
        [PER_DAY],
        parse_ts("2024-02-29 10:00"),
    )


@pytest.mark.parametrize(
    "sent",
    [
        [],
        [(None, 0), ("010", None), ("011", None)],
        [
            ("002", 0),
            ("098", 0),
            ("010", 5),
            ("011", 5),
            ("050", 6),
            ("", 9),
            ("я", 30),
        ],
        [(f"{n:03}", n * n) for n in range(99)],
    ],
    ids=["empty", "nulls", "nested ranges", "many days"],
)
def test_new_transactions_excludes_only_existing_ids_for_any_date_distribution(
    spark, sent
):
    existing_ids = [f"{n:03}" for n in range(0, 100, 2)]
    rows = [
        (
            key,
            None if day is None else parse_ts("2024-01-01") + timedelta(day),
            *[None] * 8,
        )
        for key, day in sent
    ]
    staged_df = create_small_df(spark, rows * 2, STAGED_TRANSACTIONS.ddl)
    new_df = new_transactions(
        staged_df, create_small_df(spark, zip(existing_ids * 2), "trans_id string")
    )
    assert_same_rows(
        new_df.select("trans_id"),
        [(key,) for key, _ in sent if key not in existing_ids],
    )


def test_new_transactions_excludes_existing_id_with_invalid_utf8(spark):
    # The IDs are synthetic, and the second is intentionally invalid UTF-8.
    rows = [
        (key, parse_ts("2024-01-01") + timedelta(day), *[None] * 8)
        for day, key in enumerate(["31", "32FF", "33"])
    ]
    staged_df = create_small_df(spark, rows, STAGED_TRANSACTIONS.ddl).withColumns(
        to_named_columns(trans_id="string(unhex(trans_id))")
    )
    new_df = new_transactions(staged_df, staged_df.filter("day(trans_date) = 2"))
    assert_same_rows(new_df.select("trans_id"), [("1",), ("3",)])


def test_expiry_watchlist_reads_only_last_week(
    spark, plain_dir, by_day_dir, monkeypatch
):
    ledgers = []
    monkeypatch.setattr(
        investigations,
        "Ledger",
        lambda *args: ledgers.append(Ledger(*args)) or ledgers[-1],
    )
    watchlist_df = investigations.expiry_watchlist(spark, by_day_dir)
    assert_matches_sql(watchlist_df, plain_dir, investigations_sql.EXPIRY_WATCHLIST)
    assert [count_input_file_rows(ledger.transactions) for ledger in ledgers] == [
        7 * PER_DAY
    ]
    tables = open_tables(spark, by_day_dir)
    assert (
        get_last_transaction_day(tables),
        count_input_file_rows(tables.read(TRANSACTIONS, parts=[])),
    ) == (date(2024, 2, DAYS), 0)
