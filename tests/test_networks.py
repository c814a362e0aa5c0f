"""Check identity rings, blacklist distances and duplicate candidates over full client histories against brute force."""

from collections import Counter
from itertools import combinations

from tests.support.brute_force import (
    connected_components,
    edit_distance,
    find_nearest_origins,
)
from tests.support.tables import assert_same_rows, read_tables
from tillwatch.plans import networks


def build_memberships(tables: dict[str, list[tuple]]) -> list[tuple]:
    clients = {row[0] for row in tables["client_hist"]}
    identity_links = [
        (row[0], (column, row[column]))
        for row in tables["client_hist"]
        for column in (5, 7)
        if row[column]
    ]
    account_links = [
        (row[2], ("account", row[0]))
        for row in tables["account_hist"]
        if row[0] and row[2] in clients
    ]
    return (
        identity_links
        + account_links
        + [(client, ("self", client)) for client in clients]
    )


def test_identity_rings_match_brute_force(spark, data_dir):
    roots = connected_components(build_memberships(read_tables(data_dir)))
    component_sizes = Counter(roots.values())
    expected = [(client, root, component_sizes[root]) for client, root in roots.items()]
    assert_same_rows(networks.client_identity_rings(spark, data_dir), expected)


def test_blacklist_link_distance_matches_brute_force(spark, data_dir):
    tables = read_tables(data_dir)
    blacklisted_passports = {passport for passport, _ in tables["dwh_blacklist"]} - {
        None
    }
    blacklisted_clients = {
        row[0] for row in tables["client_hist"] if row[5] in blacklisted_passports
    }
    assert_same_rows(
        networks.blacklist_link_distance(spark, data_dir),
        find_nearest_origins(build_memberships(tables), blacklisted_clients),
    )


def test_duplicate_candidates_match_brute_force(spark, data_dir):
    latest_by_client = {
        row[0]: row
        for row in sorted(read_tables(data_dir)["client_hist"], key=lambda row: row[8])
    }
    eligible_clients = [
        row
        for _, row in sorted(latest_by_client.items())
        if not row[10] and None not in (row[1], row[2], row[4])
    ]

    def normalize_name(row: tuple) -> str:
        return " ".join((part or "").strip(" ").lower() for part in row[1:4])

    expected = [
        (a[0], b[0], distance, a[5] is not None and a[5] == b[5])
        for a, b in combinations(eligible_clients, 2)
        if a[4] == b[4]
        and (distance := edit_distance(normalize_name(a), normalize_name(b))) <= 2
    ]
    assert_same_rows(networks.client_duplicate_candidates(spark, data_dir), expected)
