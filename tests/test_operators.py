"""The scalable operators return exactly the same results as naive reference implementations."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support.brute_force import (
    connected_components,
    edit_distance,
    find_nearest_origins,
)
from tests.support.tables import assert_same_rows, parse_ts
from tillwatch.functions.dates import OPEN_END
from tillwatch.operators.graphs import find_component_roots, nearest_origins
from tillwatch.operators.near_matches import LARGE_BLOCK_THRESHOLD, find_near_matches
from tillwatch.operators.patterns import find_longest_probes
from tillwatch.operators.rules import AmountProbe
from tillwatch.operators.sequences import TimeSlices, with_neighbours, with_run_numbers
from tillwatch.operators.timelines import Period, build_timeline
from tillwatch.operators.versions import merge_changes
from tillwatch.schemas import CARDS
from tillwatch.session import create_small_df


@pytest.mark.parametrize("slice_seconds", [1, 7, 60, 10**6])
def test_neighbours_match_lag_and_lead_for_any_slice_width(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    keys = rng.choices(["hot"] * 6 + ["a", "b", None], k=900)
    times = [
        parse_ts("1969-12-31 23:55") + timedelta(seconds=rng.randrange(600))
        for _ in keys
    ]
    rows = [
        (key, time, n, rng.choice([n, None]))
        for n, (key, time) in enumerate(zip(keys, times))
    ]
    df = create_small_df(
        spark, rows, "key string, time timestamp_ntz, id int, value int"
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time, id)"
    expected_df = df.selectExpr(
        "*",
        *(f"lag(value, {n}) {over_clause}" for n in (1, 2, 3)),
        *(f"lead(value, {n}) {over_clause}" for n in (1, 2)),
    )
    actual_df = with_neighbours(
        df,
        ["key"],
        ["time", "id"],
        ["value"],
        TimeSlices(slice_seconds),
        before=3,
        after=2,
    )
    assert_same_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize("cut_count", [0, 1, 7, 8, 200])
@pytest.mark.parametrize("within", [None, 3])
def test_neighbours_are_unaffected_by_duplicates_or_slice_boundaries_within_a_second(
    spark, cut_count, within
):
    rng = random.Random(cut_count)
    epoch = parse_ts("1970-01-01")
    sort_keys = [
        (rng.choice([-1, 50, rng.randrange(-900, 900)]), f"{rng.choice('aя😀')}{n}")
        for n in range(600)
    ]
    rows = [
        (rng.choice("aab"), epoch + timedelta(seconds=second), row_id)
        for second, row_id in sort_keys
    ]
    df = create_small_df(
        spark,
        rows + rng.choices(rows, k=600),
        "key string, time timestamp_ntz, id string",
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time, id)"
    expected_df = df.distinct().selectExpr(
        "*",
        f"lag(time, 2) {over_clause} AS prev2_time",
        f"lag(id, 2) {over_clause} AS prev2_id",
    )
    order_columns = ["time", "id"]
    slices = TimeSlices(100, rng.sample(sort_keys, cut_count))
    actual_df = with_neighbours(
        df,
        ["key"],
        order_columns,
        order_columns,
        slices,
        before=2,
        within=within,
        keep_lone="key = 'b'",
    )

    def select_comparable_rows(result_df):
        is_near = (
            f"time - prev2_time <= INTERVAL {within} SECONDS" if within else "true"
        )
        return result_df.filter(f"key = 'b' OR {is_near}").selectExpr(
            "id", f"IF({is_near}, prev2_id, NULL)"
        )

    assert_same_rows(
        select_comparable_rows(actual_df), select_comparable_rows(expected_df).collect()
    )


def test_run_numbers_match_running_count(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aab"),
            parse_ts("2024-01-01") + timedelta(seconds=n),
            rng.random() < 0.2,
        )
        for n in range(300)
    ]
    df = create_small_df(spark, rows, "key string, time timestamp_ntz, starts boolean")
    expected_df = df.selectExpr(
        "*", "count_if(starts) OVER (PARTITION BY key ORDER BY time)"
    )
    assert_same_rows(
        with_run_numbers(df, "key", ["time"], "starts", TimeSlices(10)),
        expected_df.collect(),
    )


@pytest.mark.parametrize("slice_seconds", [30, 400])
def test_finds_all_neighbours_within_time_window(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    rows = [
        (
            rng.choice("aaab"),
            parse_ts("2024-01-01") + timedelta(seconds=rng.randrange(9000)),
            n,
        )
        for n in range(900)
    ]
    df = create_small_df(spark, rows, "key string, time timestamp_ntz, id int")
    over_clause = "OVER (PARTITION BY key ORDER BY time, id)"
    expected_df = df.selectExpr(
        "*",
        f"lag(time, 2) {over_clause} AS prev2_time",
        f"lead(time) {over_clause} AS next1_time",
    )
    slices = TimeSlices(slice_seconds)
    actual_df = with_neighbours(
        df, ["key"], ["time", "id"], ["time"], slices, before=2, after=1, within=20
    )
    in_window_exprs = [
        f"IF(abs({column} - time) <= INTERVAL 20 SECONDS, {column}, NULL)"
        for column in ("prev2_time", "next1_time")
    ]
    assert_same_rows(
        actual_df.selectExpr("id", *in_window_exprs),
        expected_df.selectExpr("id", *in_window_exprs).collect(),
    )


@pytest.mark.parametrize("long_chain", [3, 100])
@pytest.mark.parametrize(
    "period", [Period(), Period(date(2024, 1, 8), date(2024, 1, 19))]
)
def test_timeline_returns_one_effective_version_per_day(
    spark, monkeypatch, period, long_chain
):
    monkeypatch.setattr("tillwatch.operators.timelines.LONG_CHAIN", long_chain)
    rng = random.Random(2)
    versions = defaultdict(list)
    for key in map(str, range(60)):
        for hours in rng.sample(range(0, 480, 8), rng.randint(1, 12)):
            start = parse_ts("2024-01-02") + timedelta(hours=hours)
            end = rng.choice(
                [
                    OPEN_END,
                    *(
                        start.date() + timedelta(days)
                        for days in (-1, 0, 0, 1, 2, 5, 9, 20)
                    ),
                ]
            )
            versions[key].append(
                (
                    key,
                    rng.choice([f"A{hours}", None]),
                    start,
                    end,
                    int(rng.random() < 0.2),
                )
            )
    history_df = create_small_df(
        spark,
        [row for rows in versions.values() for row in rows * 2],
        CARDS.history.ddl,
    )
    intervals = build_timeline(
        history_df, "card_num", "card", ["effective_from_dt", "account_num"], period
    ).collect()

    for day in (date(2024, 1, 1) + timedelta(n) for n in range(50)):
        for key, rows in versions.items() if period.first <= day <= period.last else ():
            latest = max(
                (row for row in rows if row[2].date() <= day <= row[3]),
                key=lambda row: row[2],
                default=None,
            )
            expected = (
                (latest[2], latest[1]) if latest and not latest[4] else (None, None)
            )
            card_intervals = [
                interval for interval in intervals if interval.card == key
            ]
            actual = (
                [
                    interval[3:]
                    for interval in card_intervals
                    if interval.from_day <= day <= interval.to_day
                ]
                if card_intervals
                else [(None, None)]
            )
            assert actual == [expected], (key, day)


def test_key_deleted_between_source_reads_creates_no_duplicate_version(spark):
    created_at = parse_ts("2024-01-01 10:00")
    updated_at = parse_ts("2024-03-01 12:00")
    history_df = create_small_df(
        spark, [("C1", "A1", created_at, OPEN_END, 0)], CARDS.history.ddl
    )
    changes_df = create_small_df(
        spark,
        [("C1", "A2", created_at, updated_at, updated_at.date())],
        CARDS.staging.ddl,
    )
    merged_df = merge_changes(
        history_df,
        changes_df,
        create_small_df(spark, [], CARDS.key_list.ddl),
        CARDS,
        updated_at.date(),
    )
    assert_same_rows(
        merged_df,
        [
            ("C1", "A1", created_at, date(2024, 2, 29), 0),
            ("C1", "A2", updated_at, OPEN_END, 0),
        ],
    )


def test_long_probe_is_truncated_only_by_time_window(spark):
    start = datetime(2024, 1, 1, 23, 30)
    rows = [
        (
            f"{n:03}",
            "CL",
            start + timedelta(seconds=10 * n),
            "SUCCESS" if n == 299 else "REJECT",
            Decimal(1000 - n),
        )
        for n in range(300)
    ]
    ddl = "trans_id string, client_id string, trans_date timestamp_ntz, oper_result string, amt decimal(9,2)"
    [probe] = find_longest_probes(
        create_small_df(spark, rows, ddl), AmountProbe(), TimeSlices(600)
    ).collect()
    assert (
        probe.trans_id,
        probe.chain_length,
        probe.first_trans_id,
        probe.span_seconds,
    ) == ("299", 120, "180", 1190)


@pytest.fixture(scope="module")
def memberships() -> list[tuple[str, str]]:
    """Return memberships for a long chain of unordered node IDs, a hub, and a sparse random graph."""
    rng = random.Random(3)
    node_ids = [str(number) for number in rng.sample(range(10_000), 400)]
    chain = [(member, f"chain{n}") for n in range(40) for member in node_ids[n : n + 2]]
    hub = [(member, "hub") for member in node_ids[40:140]]
    sparse = [
        (rng.choice(node_ids[135:]), f"tie{rng.randrange(150)}") for _ in range(330)
    ]
    return chain + hub + sparse + chain


def test_components_match_brute_force(spark, memberships):
    actual_df = find_component_roots(
        create_small_df(spark, memberships, "member string, tie string")
    )
    assert_same_rows(
        actual_df,
        [
            (member, root)
            for member, root in connected_components(memberships).items()
            if member != root
        ],
    )


def test_nearest_origins_match_brute_force(spark, memberships):
    origins = {
        memberships[0][0],
        memberships[-100][0],
        memberships[-120][0],
        "unconnected",
    }
    actual_df = nearest_origins(
        create_small_df(spark, memberships, "member string, tie string"),
        create_small_df(spark, [(origin,) for origin in origins], "member string"),
    )
    assert_same_rows(actual_df, find_nearest_origins(memberships, origins))


@pytest.mark.parametrize("crowded_block", [0, 150, LARGE_BLOCK_THRESHOLD])
def test_find_near_matches_returns_all_matching_pairs(spark, crowded_block):
    rng, alphabet = random.Random(4), "аб😀 c"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=size))
        for size in [*range(14), 23, 31, 62, 64, 120]
    ]
    texts = [
        (block, add_typos(text))
        for text in originals
        for block in (1, 1, 2)
        for _ in range(6)
    ]
    rows = [(row_id, *entry) for row_id, entry in enumerate(texts)]
    expected = [
        (a, b, distance)
        for (a, a_block, a_text), (b, b_block, b_text) in combinations(rows, 2)
        if a_block == b_block
        and abs(len(a_text) - len(b_text)) <= 2
        and (distance := edit_distance(a_text, b_text)) <= 2
    ]
    actual_df = find_near_matches(
        create_small_df(spark, rows, "id int, block int, text string"), crowded_block
    )
    assert_same_rows(actual_df.select("a.id", "b.id", "edits"), expected)
