"""Graph analysis of clients, cards and terminals: connected components, distances, risk scores and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.functions.text import spaced
from tillwatch.operators.graphs import (
    find_component_roots,
    nearest_origins,
    propagate_scores,
)
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.near_matches import find_near_matches
from tillwatch.operators.rules import IS_SEQUENCE_ALERT
from tillwatch.operators.timelines import get_latest_versions
from tillwatch.plans.ledger import Ledger
from tillwatch.schemas import ACCOUNTS, BLACKLIST, CLIENTS
from tillwatch.sources.tables import Tables, open_tables


def _read_client_nodes(tables: Tables) -> DataFrame:
    return tables.read(CLIENTS.history).selectExpr("client_id AS member").distinct()


def _read_identity_links(tables: Tables) -> DataFrame:
    """Return every passport, phone and account in each client's history, excluding null and empty values."""
    identifiers = tables.read(CLIENTS.history).selectExpr(
        "client_id AS member",
        "stack(2, 'passport', passport_num, 'phone', phone) AS (kind, value)",
    )
    owners = tables.read(ACCOUNTS.history).selectExpr(
        "client AS member", "'account' AS kind", "account_num AS value"
    )
    links = identifiers.unionByName(
        join_lookup(owners, _read_client_nodes(tables), "member", "left_semi")
    )
    return links.filter("value <> ''").selectExpr(
        "member", "concat(kind, ':', value) AS tie"
    )


def client_identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into rings: connected components linked by shared passports, phones or accounts.

    The ring id is the smallest client id in the component. An isolated client forms a ring of size 1.
    """
    tables = open_tables(spark, data_dir)
    roots = find_component_roots(_read_identity_links(tables))
    ring_sizes = (
        roots.groupBy("root")
        .agg(*to_columns("count(1) + 1"))
        .toDF("ring_id", "ring_size")
    )
    clients_with_roots = _read_client_nodes(tables).join(roots, "member", "left")
    rings = clients_with_roots.selectExpr(
        "member AS client_id", "coalesce(root, member) AS ring_id"
    )
    return join_lookup(rings, ring_sizes, "ring_id", "left").fillna(1, "ring_size")


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops from each reachable client to the nearest holder of a blacklisted passport."""
    tables = open_tables(spark, data_dir)
    blacklisted_passports = (
        tables.read(BLACKLIST).select("passport_num").dropna().distinct()
    )
    blacklisted_clients = join_lookup(
        tables.read(CLIENTS.history), blacklisted_passports, "passport_num", "left_semi"
    )
    distances = nearest_origins(
        _read_identity_links(tables),
        blacklisted_clients.selectExpr("client_id AS member"),
    )
    return distances.toDF("client_id", "hops", "nearest_listed")


def terminal_risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Propagate risk scores over the card-terminal graph, seeded from cards with a sequence alert."""
    ledger = Ledger(spark, data_dir)
    seeds = (
        ledger.alerts()
        .filter(IS_SEQUENCE_ALERT)
        .selectExpr("card_num AS left", "1D AS seed")
        .distinct()
    )
    edges = ledger.rows("card_num", "terminal").selectExpr(
        "card_num AS left", "terminal AS right"
    )
    card_scores, terminal_scores = propagate_scores(
        edges.dropna().distinct(), seeds, iterations, restart_prob
    )
    return card_scores.selectExpr(
        "'CARD' AS node_kind", "left AS node_id", "neighbours", "score"
    ).unionByName(
        terminal_scores.selectExpr(
            "'TERMINAL' AS node_kind", "right AS node_id", "neighbours", "score"
        )
    )


def client_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current clients with the same date of birth and names within an edit distance of 2.

    Duplicate records split a person's transactions across client ids, so the per-client rules can miss them.
    """
    clients = get_latest_versions(
        open_tables(spark, data_dir).read(CLIENTS.history), CLIENTS.key
    )
    full_name_expr = spaced(
        *(
            f"lower(trim({column}))"
            for column in ("last_name", "first_name", "patronymic")
        )
    )
    candidates = (
        clients.filter("deleted_flg = 0")
        .dropna(subset=["date_of_birth", "last_name", "first_name"])
        .selectExpr(
            "client_id AS id",
            "date_of_birth AS block",
            f"{full_name_expr} AS text",
            "passport_num",
        )
    )
    return find_near_matches(candidates).selectExpr(
        "a.id AS client_a",
        "b.id AS client_b",
        "edits",
        "(a.passport_num = b.passport_num) IS TRUE AS same_passport",
    )
