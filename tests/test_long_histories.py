"""Scalability tests on synthetic histories and graphs too large for a quadratic plan or one pass per few hops."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support.brute_force import find_nearest_origins
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    write_tables,
)
from tillwatch.functions.dates import OPEN_END
from tillwatch.operators import all_versions, graphs
from tillwatch.plans.fraud_reports import fraud_report_literal, fraud_report_mode_diff
from tillwatch.plans.fraud_reports_sql import (
    FRAUD_REPORT_LITERAL,
    FRAUD_REPORT_MODE_DIFF,
)
from tillwatch.plans.histories import card_owner_timeline
from tillwatch.session import materialize, create_small_df

OPEN_VERSION_FIELDS = (parse_ts("1700-01-01"), OPEN_END, 0)


def holders(keys) -> dict[str, list[tuple]]:
    return {
        "account_hist": [(key, OPEN_END, key, *OPEN_VERSION_FIELDS) for key in keys],
        "client_hist": [(key, *[None] * 6, key, *OPEN_VERSION_FIELDS) for key in keys],
    }


def test_card_owner_timeline_handles_100k_nested_versions(spark, tmp_path):
    version_count = 100_000
    start_date = date(2000, 1, 1)

    def offset_date(days: int) -> date:
        return start_date + timedelta(days)

    versions = [
        (
            "C",
            str(n // 1000),
            datetime.combine(offset_date(n), time.min),
            offset_date(2 * version_count - n),
            0,
        )
        for n in range(version_count)
    ]
    input_dir = write_tables(
        tmp_path, card_hist=versions, **holders([str(n) for n in range(100)])
    )
    intervals = [(n, n + 999, n) for n in range(0, 99_000, 1000)]
    intervals += [
        (2 * version_count - end, 2 * version_count - start, n)
        for start, end, n in intervals
    ] + [(99_000, 101_000, 99_000)]
    expected = [
        ("C", offset_date(start), offset_date(end), str(n // 1000), str(n // 1000))
        for start, end, n in intervals
    ]
    assert_same_rows(card_owner_timeline(spark, input_dir), expected)


def test_nearest_origins_converges_in_logarithmic_passes_on_long_chain(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    node_ids = [str(number) for number in random.Random(0).sample(range(10**6), 5000)]
    cycles = [
        [f"{prefix}{n}" for n in [*range(size), 0]]
        for prefix, size in (("closed", 16), ("reached", 21))
    ]
    paths = [node_ids, *cycles, [node_ids[100], "reached0"]]
    memberships = [
        (member, str(edge))
        for path in paths
        for edge in pairwise(path)
        for member in edge
    ]
    origins = {node_ids[0], node_ids[4000]}
    actual_df = graphs.nearest_origins(
        create_small_df(spark, memberships, "member string, tie string"),
        create_small_df(spark, zip(origins), "member string"),
    )
    assert_same_rows(actual_df, find_nearest_origins(memberships, origins))
    assert len(materialize_calls) < 25


def test_mode_diff_handles_hot_card_with_thousands_of_past_owners(spark, tmp_path):
    owners = [str(n) for n in range(3000)]
    transaction_count = 60_000

    def make_transaction(trans_id: str, minutes: float, card: str, city: str) -> tuple:
        return (
            trans_id,
            parse_ts("2024-01-01") + timedelta(minutes=minutes),
            Decimal(1),
            card,
            None,
            "SUCCESS",
            city,
        )

    hot_card_rows = [
        make_transaction(f"busy{n}", n, "busy", "Omsk")
        for n in range(transaction_count)
    ]
    input_dir = write_tables(
        tmp_path,
        dwh_transactions=hot_card_rows
        + [
            make_transaction(f"own{key}", 10 * int(key) + 0.5, key, "Tver")
            for key in owners
        ],
        card_hist=[(key, key, *OPEN_VERSION_FIELDS) for key in owners]
        + [
            (
                "busy",
                key,
                parse_ts("2000-01-01") + timedelta(int(key)),
                date(2020, 1, 1),
                0,
            )
            for key in owners
        ],
        terminal_hist=[
            (city, "POS", city, None, *OPEN_VERSION_FIELDS) for city in ("Omsk", "Tver")
        ],
        **holders(owners),
    )
    # Each owner's single transaction in another city triggers TWO_CITIES, as does the hot card's preceding transaction.
    expected = [
        ("TWO_CITIES", "NONE", 3000, 3000),
        ("TWO_CITIES", "CONTRACT", 3000, 3000),
    ]
    assert_same_rows(
        fraud_report_mode_diff(spark, input_dir),
        [*expected, ("NONE", "CONTRACT", transaction_count - 3000, 0)],
    )


@pytest.mark.parametrize("many_owners", [1, 2])
def test_base_sequence_optimization_matches_reference_sql(
    spark, odd_dir, monkeypatch, many_owners
):
    monkeypatch.setattr(all_versions, "MANY_OWNERS", many_owners)
    assert_matches_sql(
        fraud_report_literal(spark, odd_dir), odd_dir, FRAUD_REPORT_LITERAL
    )
    assert_matches_sql(
        fraud_report_mode_diff(spark, odd_dir), odd_dir, FRAUD_REPORT_MODE_DIFF
    )
