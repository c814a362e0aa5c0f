"""Boundary tests for the investigation jobs, with hand-computed results. All clients and transactions are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.tables import assert_same_rows, parse_ts, write_tables
from tillwatch.functions.dates import DAY, HOUR, OPEN_END
from tillwatch.plans import activity, fraud_rules, investigations, reconciliation

START = parse_ts("2024-02-10 12:00")
SINCE = (parse_ts("2020-01-01"), OPEN_END, 0)
TODAY = START.date()


def timestamp_at_offset(seconds: int):
    return START + timedelta(seconds=seconds)


def make_transaction(
    card: str,
    offset_seconds: int,
    terminal: str = "Omsk",
    amount: int = 10,
    result: str = "SUCCESS",
) -> tuple:
    return (
        f"{card}@{offset_seconds}",
        timestamp_at_offset(offset_seconds),
        Decimal(amount),
        card,
        "PAYMENT",
        result,
        terminal,
    )


def client(
    key: str,
    phone: str = "1",
    passport_end: date | None = None,
    validity: tuple = SINCE,
) -> tuple:
    return key, None, None, None, None, f"P{key}", passport_end, phone, *validity


@pytest.fixture
def bank(tmp_path):
    """Return a dataset builder. By default, each card has its own account and client, and a terminal's city is its ID."""

    def build_dataset(
        transactions: list[tuple],
        contract_end_dates: dict[str, date] | None = None,
        **table_overrides,
    ) -> str:
        cards = {row[3] for row in transactions}
        default_tables = {
            "card_hist": [(card, card, *SINCE) for card in cards],
            "account_hist": [
                (card, (contract_end_dates or {}).get(card, OPEN_END), card, *SINCE)
                for card in cards
            ],
            "client_hist": map(client, cards),
            "terminal_hist": [
                (name, "POS", name, None, *SINCE)
                for name in {row[6] for row in transactions}
            ],
        }
        return write_tables(
            tmp_path, dwh_transactions=transactions, **default_tables | table_overrides
        )

    return build_dataset


def test_new_fraud_case_starts_only_when_gap_exceeds_24_hours(spark, bank):
    data_dir = bank(
        [
            make_transaction("a", 0),
            make_transaction("a", DAY, result="REJECT"),
            make_transaction("a", 2 * DAY + 1, amount=7),
        ],
        {"a": date(2020, 1, 1)},
    )
    assert_same_rows(
        investigations.fraud_client_cases(spark, data_dir),
        [
            (
                "a",
                1,
                timestamp_at_offset(0),
                timestamp_at_offset(DAY),
                2,
                1,
                "CONTRACT",
                10,
                "1",
            ),
            (
                "a",
                2,
                timestamp_at_offset(2 * DAY + 1),
                timestamp_at_offset(2 * DAY + 1),
                1,
                1,
                "CONTRACT",
                7,
                "1",
            ),
        ],
    )


def test_compromised_terminal_lookback_is_1_to_168_hours_inclusive(spark, bank):
    visit_offsets = {
        "too early": -168 * HOUR - 1,
        "earliest": -168 * HOUR,
        "latest": -HOUR,
        "too late": 1 - HOUR,
    }
    transactions = [
        make_transaction(card, seconds, name)
        for card in "abc"
        for name, seconds in visit_offsets.items()
    ]
    transactions += [make_transaction(card, 0, "Tver") for card in "ab"]
    terminals = [
        (name, "POS", "Tver" if name == "Tver" else "Omsk", None, *SINCE)
        for name in [*visit_offsets, "Tver"]
    ]
    result_df = investigations.compromised_terminals(
        spark, bank(transactions, terminal_hist=terminals)
    )
    assert_same_rows(result_df, [("earliest", 3, 2, 2 / 3), ("latest", 3, 2, 2 / 3)])


def test_detects_double_charge_at_60_seconds_but_not_61(spark, bank):
    non_duplicates = [
        make_transaction("a", 1, amount=11),
        make_transaction("a", 2, "Tver"),
        make_transaction("a", 3, result="REJECT"),
        make_transaction("b", 4),
    ]
    data_dir = bank(
        [
            make_transaction("a", 0),
            make_transaction("a", 0),
            make_transaction("a", 60),
            make_transaction("a", 121),
            *non_duplicates,
        ]
    )
    assert_same_rows(
        activity.double_charges(spark, data_dir), [("a@60", "a@0", "a", "Omsk", 10, 60)]
    )


def test_expiry_watchlist_covers_days_0_through_30(spark, bank):
    contract_end_dates = {
        card: TODAY + timedelta(days) for card, days in zip("abcd", (-1, 0, 30, 31))
    }
    transactions = [
        make_transaction("a", 0),
        make_transaction("b", -7 * DAY),
        make_transaction("c", -7 * DAY),
        make_transaction("c", -6 * DAY),
        make_transaction("c", 0),
        make_transaction("d", 0),
    ]
    clients = [client("a"), client("b"), client("c"), client("d", passport_end=TODAY)]
    assert_same_rows(
        investigations.expiry_watchlist(
            spark, bank(transactions, contract_end_dates, client_hist=clients)
        ).drop("client_id", "phone"),
        [
            ("b", "CONTRACT", TODAY, 0, 0),
            ("c", "CONTRACT", contract_end_dates["c"], 30, 2),
            ("d", "PASSPORT", TODAY, 0, 1),
        ],
    )


def test_spending_windows_truncated_by_data_range_report_covered_days(spark, bank):
    def make_phone_change_history(client_id: str, offset_days: int) -> list[tuple]:
        closed_validity = (SINCE[0], TODAY + timedelta(offset_days - 1), 0)
        return [
            client(client_id, validity=closed_validity),
            client(
                client_id,
                "2",
                validity=(timestamp_at_offset(offset_days * DAY), OPEN_END, 0),
            ),
        ]

    change_offsets = {"before": -1, "early": 1, "middle": 4, "late": 8, "after": 9}
    transactions = [
        make_transaction(card, day * DAY) for card in change_offsets for day in range(9)
    ]
    data_dir = bank(
        transactions,
        client_hist=[
            row
            for change in change_offsets.items()
            for row in make_phone_change_history(*change)
        ],
    )
    result_df = investigations.spending_after_identity_change(spark, data_dir)
    assert_same_rows(
        result_df.select(
            "client_id", "days_before", "amt_before", "days_after", "amt_after"
        ),
        [
            ("before", 0, 0, 2, 20),
            ("early", 1, 10, 3, 30),
            ("middle", 3, 30, 3, 30),
            ("late", 3, 30, 1, 10),
        ],
    )


def test_rule_overlap_reports_city_change_masked_by_expired_contract(spark, bank):
    data_dir = bank(
        [
            make_transaction("a", 0),
            make_transaction("a", 9, "Tver", 5),
            make_transaction("b", 0),
            make_transaction("b", HOUR, "Tver"),
        ],
        {"a": date(2020, 1, 1)},
    )
    assert_same_rows(
        fraud_rules.fraud_rule_overlap(spark, data_dir).select(
            "contract", "two_cities", "transactions", "total_amt"
        ),
        [(True, False, 1, 10), (True, True, 1, 5), (False, False, 2, 20)],
    )


def test_misspelt_city_alerts_include_only_variants_of_same_city(spark, bank):
    data_dir = bank(
        [
            make_transaction("a", 0),
            make_transaction("a", 1, "OMSK "),
            make_transaction("a", 2),
            make_transaction("a", 3, "Tomsk"),
        ]
    )
    assert_same_rows(
        fraud_rules.misspelt_city_alerts(spark, data_dir),
        [("OMSK ", "Omsk", 2, 1, timestamp_at_offset(2))],
    )


def test_reports_resent_transaction_conflicts_and_late_arrivals(spark, bank):
    lines = [
        "a@0;2024-02-10 12:00:00;99;a;PAYMENT;SUCCESS;Omsk",
        "x;2024-02-12 09:00:00;1;a;;;Omsk",
        "x;2024-02-12 09:00:00;1;a;;;Tver",
        "y;2024-02-12 10:00:00;2;a;;;",
        "y;2024-02-12 10:00:00;2;a;;;",
        "z;2024-02-10 23:59:59;4;a;;;",
    ]
    raw_rows = [("transactions_12022024.txt", *line) for line in enumerate(lines, 2)]
    data_dir = bank([make_transaction("a", 0)], transaction_files=raw_rows)
    day = date(2024, 2, 12)
    assert_same_rows(
        reconciliation.resent_transaction_conflicts(spark, data_dir),
        [
            ("a@0", day, None, "amt", "10.00", "99.00"),
            ("x", day, day, "terminal", "Omsk", "Tver"),
        ],
    )
    assert_same_rows(
        reconciliation.late_delivery_profile(spark, data_dir),
        [(day, 0, 2, 3, 2 / 3), (day, 2, 1, 4, 1.0)],
    )


def test_backdated_blacklist_entry_flags_transactions_until_existing_entry_date(
    spark, bank
):
    data_dir = bank(
        [make_transaction("a", day * DAY) for day in range(4)],
        dwh_blacklist=[("Pa", date(2024, 2, 13))],
        blacklist_sheets=[("passport_blacklist_20022024.xlsx", 2, "2024-02-11", "Pa")],
    )
    result_df = reconciliation.blacklist_backdated_alerts(spark, data_dir).select(
        "event_dt", "entry_dt", "first_sent"
    )
    assert_same_rows(
        result_df,
        [
            (timestamp_at_offset(day * DAY), date(2024, 2, 11), date(2024, 2, 20))
            for day in (1, 2)
        ],
    )
