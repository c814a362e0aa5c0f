"""Handwritten edge cases for the four fraud rules. Each case uses a separate client; all personal data is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.tables import assert_matches_sql, parse_ts, write_tables
from tillwatch.functions.dates import OPEN_END
from tillwatch.operators.rules import AmountProbe, Rules, TwoCities
from tillwatch.plans.fraud_reports import (
    fraud_mart_backfill,
    fraud_report_as_of,
    fraud_report_literal,
)
from tillwatch.plans.fraud_reports_sql import FRAUD_REPORT_AS_OF, FRAUD_REPORT_LITERAL

START = parse_ts("2024-02-10 23:50")
TODAY, FAR = START.date(), date(2030, 1, 1)
YESTERDAY = TODAY - timedelta(1)
TOMORROW = TODAY + timedelta(1)
PERSON = ("Ли", None, "Вэй", date(1990, 1, 1))
OPEN_VERSION_FIELDS = (parse_ts("2020-01-01"), OPEN_END, 0)


def make_operation(
    offset_seconds: int = 0,
    terminal: str = "Omsk",
    amount: int | None = 1,
    result: str = "SUCCESS",
) -> tuple:
    return (
        START + timedelta(seconds=offset_seconds),
        terminal,
        amount and Decimal(amount),
        result,
    )


def probe(amounts: list[int | None], span_seconds: int = 600) -> list[tuple]:
    rejected = [
        make_operation(offset_seconds, amount=amount, result="REJECT")
        for offset_seconds, amount in enumerate(amounts[:-1])
    ]
    return [*rejected, make_operation(span_seconds, amount=amounts[-1])]


def make_case(
    operations: list[tuple],
    expected_as_of: dict[int, str],
    expected_literal: dict[int, str],
    **date_overrides,
) -> tuple:
    return (
        operations,
        {"passport_end": None, "contract_end": FAR, "listed": None} | date_overrides,
        expected_as_of,
        expected_literal,
    )


# Expected event types are keyed by operation index. The literal report's run date is TOMORROW.
CASES = {
    "last day of passport": make_case(
        [make_operation()], {}, {0: "PASSPORT"}, passport_end=TODAY
    ),
    "passport expired": make_case(
        [make_operation()], {0: "PASSPORT"}, {0: "PASSPORT"}, passport_end=YESTERDAY
    ),
    "listed today": make_case(
        [make_operation()], {0: "PASSPORT"}, {0: "PASSPORT"}, listed=TODAY
    ),
    "listed later": make_case(
        [make_operation(), make_operation(900)],
        {1: "PASSPORT"},
        {0: "PASSPORT", 1: "PASSPORT"},
        listed=TOMORROW,
    ),
    "last day of contract": make_case(
        [make_operation()], {}, {0: "CONTRACT"}, contract_end=TODAY
    ),
    "contract without end": make_case(
        [make_operation()], {0: "CONTRACT"}, {0: "CONTRACT"}, contract_end=None
    ),
    "passport first": make_case(
        [make_operation()],
        {0: "PASSPORT"},
        {0: "PASSPORT"},
        listed=TODAY,
        contract_end=YESTERDAY,
    ),
    "just under an hour": make_case(
        [make_operation(), make_operation(3599, "Tver")],
        {1: "TWO_CITIES"},
        {0: "TWO_CITIES"},
    ),
    "exactly an hour": make_case(
        [make_operation(), make_operation(3600, "Tver")], {}, {}
    ),
    "same second": make_case(
        [make_operation(), make_operation(0, "Tver")],
        {1: "TWO_CITIES"},
        {0: "TWO_CITIES"},
    ),
    "unknown city between": make_case(
        [make_operation(), make_operation(1, "nowhere"), make_operation(2, "Tver")],
        {},
        {},
    ),
    "probe": make_case(
        probe([9, 8, 7, 6], 1199), {3: "AMOUNT_PROBE"}, {3: "AMOUNT_PROBE"}
    ),
    "exactly twenty minutes": make_case(
        probe([9, 8, 7, 6], 1200), {}, {3: "AMOUNT_PROBE"}
    ),
    "only three": make_case(probe([9, 8, 7]), {}, {2: "AMOUNT_PROBE"}),
    "equal amounts": make_case(probe([9, 8, 8, 6]), {}, {3: "AMOUNT_PROBE"}),
    "missing amount": make_case(probe([9, None, 7, 6]), {}, {}),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory) -> str:
    dates_by_case = {name: details[1] for name, details in CASES.items()}
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        terminal_hist=[
            (city, "POS", city, None, *OPEN_VERSION_FIELDS) for city in ("Omsk", "Tver")
        ],
        card_hist=[(f"{name}  ", name, *OPEN_VERSION_FIELDS) for name in CASES],
        account_hist=[
            (name, dates["contract_end"], name, *OPEN_VERSION_FIELDS)
            for name, dates in dates_by_case.items()
        ],
        client_hist=[
            (name, *PERSON, name, dates["passport_end"], None, *OPEN_VERSION_FIELDS)
            for name, dates in dates_by_case.items()
        ],
        dwh_blacklist=[
            (name, dates["listed"])
            for name, dates in dates_by_case.items()
            if dates["listed"]
        ],
        dwh_transactions=[
            (f"{name}/{n}", time, amount, f" {name}", None, result, terminal)
            for name, (operations, *_) in CASES.items()
            for n, (time, terminal, amount, result) in enumerate(operations)
        ],
    )


def collect_event_types(report_df) -> dict[str, str]:
    return dict(report_df.select("trans_id", "event_type").collect())


def test_as_of_report_flags_expected_events(spark, cases_dir):
    expected = {
        f"{name}/{n}": event_type
        for name, details in CASES.items()
        for n, event_type in details[2].items()
    }
    report_rows = fraud_report_as_of(spark, cases_dir).collect()
    assert {row.trans_id: row.event_type for row in report_rows} == expected
    assert {row.fio for row in report_rows} == {"Ли  Вэй"}


def test_literal_report_flags_expected_events(spark, cases_dir):
    expected = {
        f"{name}/{n}": event_type
        for name, details in CASES.items()
        for n, event_type in details[3].items()
    }
    assert collect_event_types(fraud_report_literal(spark, cases_dir)) == expected


@pytest.mark.parametrize("seed", [0, 1])
def test_counting_version_combinations_matches_full_enumeration(spark, tmp_path, seed):
    """Cover short version histories with duplicates, owner and city changes, and frequent amount probes."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_history(key_count: int, make_attributes) -> list[tuple]:
        version_starts = (
            (key, day)
            for key in range(key_count)
            for day in rng.sample(range(20), choice([1, 1, 1, 2, 3]))
        )
        rows = [
            (str(key), *make_attributes(key), START + timedelta(day), OPEN_END, 0)
            for key, day in version_starts
        ]
        return rows + rng.sample(rows, len(rows) // 8)

    def make_foreign_key(key: int) -> str | None:
        return choice([*[str(key)] * 6, str(key + 1), None])

    def make_expiry_date() -> date | None:
        return choice([*[FAR] * 7, YESTERDAY, None])

    def make_transaction(trans_id: int) -> tuple:
        time = START + timedelta(minutes=rng.randrange(400))
        amount = choice([None, *map(Decimal, (1, 1, 2, 2, 3))])
        result = choice(["REJECT", "REJECT", "SUCCESS"])
        return (
            str(trans_id),
            time,
            amount,
            make_foreign_key(rng.randrange(62)),
            None,
            result,
            make_foreign_key(rng.randrange(32)),
        )

    transactions = [make_transaction(trans_id) for trans_id in range(6000)]
    input_dir = write_tables(
        tmp_path,
        card_hist=make_history(60, lambda key: [make_foreign_key(key)]),
        account_hist=make_history(
            58, lambda key: [make_expiry_date(), make_foreign_key(key)]
        ),
        client_hist=make_history(
            55,
            lambda key: [
                *PERSON,
                make_foreign_key(key),
                make_expiry_date(),
                choice("12"),
            ],
        ),
        terminal_hist=make_history(
            30, lambda key: ["POS", choice(["Omsk", "Omsk", "Tver", None]), None]
        ),
        dwh_blacklist=[(make_foreign_key(rng.randrange(6)), TODAY) for _ in range(12)],
        dwh_transactions=transactions + rng.sample(transactions, 600),
    )
    assert_matches_sql(
        fraud_report_literal(spark, input_dir), input_dir, FRAUD_REPORT_LITERAL
    )


def test_relaxed_thresholds_flag_boundary_cases(spark, cases_dir):
    event_types = collect_event_types(
        fraud_report_as_of(
            spark, cases_dir, Rules(TwoCities(3601), AmountProbe(1201, 3, strict=False))
        )
    )
    assert {
        "exactly an hour/1",
        "exactly twenty minutes/3",
        "only three/2",
        "equal amounts/3",
    } <= set(event_types)
