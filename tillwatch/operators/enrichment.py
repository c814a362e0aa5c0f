"""Point-in-time enrichment of transactions with card, account, client and terminal attributes.

Cards, accounts, clients and the blacklist are joined to each other first, at dimension scale.
Transactions are then joined to one card timeline and one terminal timeline, so the large table
takes two joins instead of five.
"""

from collections.abc import Callable, Collection
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.functions.dates import day_of
from tillwatch.functions.text import spaced
from tillwatch.operators.joins import broadcast_if_small, join_lookup
from tillwatch.operators.timelines import (
    Period,
    follow,
    get_versions_as_of,
    look_up,
    build_timeline,
)
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    Dimension,
    Table,
)
from tillwatch.session import discard, run_in_parallel, materialize_all

Reader = Callable[[Table], DataFrame]

FULL_NAME = spaced("last_name", "first_name", "patronymic")
# When no client matches, reports show a name made of three empty parts.
REPORTED_NAME = "coalesce(fio, '  ') AS fio"

# Attributes provided by each dimension history. ``card_since``, ``account_num``, ``client_id`` and
# ``terminal_id`` are null exactly when no version is effective; ``account`` and ``client`` are foreign keys.
_ATTRIBUTES = {
    CARDS: {"card_since": "effective_from_dt", "account": "account_num"},
    ACCOUNTS: {
        "account_num": "account_num",
        "valid_to": "valid_to",
        "client": "client",
    },
    CLIENTS: {
        "client_id": "client_id",
        "passport_num": "passport_num",
        "passport_valid_to": "passport_valid_to",
        "fio": FULL_NAME,
        "phone": "phone",
    },
    TERMINALS: {
        "terminal_id": "terminal_id",
        "terminal_type": "terminal_type",
        "city": "terminal_city",
    },
}
# Maps each attribute to its join key in the transactions. ``listed_since`` is the passport's
# blacklist date, which may be before or after the transaction.
_LINKS = {"listed_since": "card_num"} | {
    name: "terminal" if dimension is TERMINALS else "card_num"
    for dimension, attributes in _ATTRIBUTES.items()
    for name in attributes
}


def operations(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select ``trans_id``, ``trans_date``, ``trans_day`` and ``columns``, trimming card numbers.

    Columns that ``Lookups`` must add are replaced by their join keys. Rows with the same id are
    exact duplicates, so ``distinct()`` on the result leaves one row per transaction.
    """
    source_columns = dict.fromkeys(_LINKS.get(name, name) for name in columns)
    select_exprs = (
        "trim(card_num) AS card_num" if name == "card_num" else name
        for name in source_columns
    )
    return transactions.selectExpr(
        "trans_id", "trans_date", f"{day_of('trans_date')} AS trans_day", *select_exprs
    )


def get_first_blacklist_dates(blacklist: DataFrame) -> DataFrame:
    """Return each ``passport_num`` with its earliest blacklist date as ``listed_since``."""
    entries = blacklist.filter("passport_num IS NOT NULL")
    return entries.groupBy("passport_num").agg(
        *to_columns("min(entry_dt) AS listed_since")
    )


def get_portfolio_as_of(read: Reader, day: date) -> DataFrame:
    """Return the cards effective on ``day``, with trimmed numbers, left-joined to their accounts and clients."""

    def read_snapshot(dimension: Dimension, *columns: str) -> DataFrame:
        return get_versions_as_of(
            read(dimension.history), dimension.key, day
        ).selectExpr(*columns)

    cards = read_snapshot(
        CARDS,
        "trim(card_num) AS card_num",
        "effective_from_dt AS card_since",
        "account_num AS account",
    )
    accounts = read_snapshot(
        ACCOUNTS, "account_num AS account", "account_num", "valid_to", "client"
    )
    clients = read_snapshot(
        CLIENTS,
        "client_id AS client",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
    )
    return join_lookup(
        join_lookup(cards, accounts, "account", "left"), clients, "client", "left"
    )


def _read_timeline(
    read: Reader,
    dimension: Dimension,
    join_key: str,
    columns: Collection[str],
    period: Period,
) -> DataFrame:
    key_expr = "trim(card_num)" if dimension is CARDS else dimension.key
    attributes = [
        f"{expr} AS {name}"
        for name, expr in _ATTRIBUTES[dimension].items()
        if name in columns
    ]
    return build_timeline(
        read(dimension.history), key_expr, join_key, attributes, period
    )


def terminal_timeline(
    read: Reader, columns: Collection[str], period: Period = Period()
) -> DataFrame:
    """Return the terminal ``columns`` by ``terminal`` and date range."""
    return _read_timeline(read, TERMINALS, "terminal", columns, period)


def card_timeline(
    read: Reader, columns: Collection[str], period: Period = Period()
) -> DataFrame:
    """Return the card, account and client ``columns`` by trimmed ``card_num`` and date range.

    The clients and the blacklist are read only if a column needs them.
    """
    required_columns = {*columns, "account", "client"}
    if "listed_since" in required_columns:
        required_columns.add("passport_num")
    accounts = _read_timeline(read, ACCOUNTS, "account", required_columns, period)
    if not required_columns.isdisjoint(_ATTRIBUTES[CLIENTS]):
        clients = _read_timeline(read, CLIENTS, "client", required_columns, period)
        if "listed_since" in required_columns:
            clients = join_lookup(
                clients,
                get_first_blacklist_dates(read(BLACKLIST)),
                "passport_num",
                "left",
            )
        accounts = follow(accounts, clients, "client")
    cards = follow(
        _read_timeline(read, CARDS, "card_num", required_columns, period),
        accounts,
        "account",
    )
    return cards.select("card_num", "from_day", "to_day", *columns)


def with_client_details(
    df: DataFrame, read: Reader, columns: Collection[str], period: Period
) -> DataFrame:
    """Add client ``columns`` to a materialized ``df`` as of each row's date, shuffling only referenced clients."""
    hash_expr = "xxhash64(client_id) AS _client"
    client_hashes = broadcast_if_small(df.selectExpr(hash_expr).distinct(), df.count())
    versions = join_lookup(
        read(CLIENTS.history).selectExpr("*", hash_expr),
        client_hashes,
        "_client",
        "left_semi",
    )
    return look_up(
        df,
        _read_timeline(lambda _: versions, CLIENTS, "client_id", columns, period),
        "client_id",
    )


class Lookups:
    """Point-in-time dimension lookups for the requested ``columns`` over ``period``.

    Both timelines are materialized eagerly so that Spark knows their size and, if they are small,
    broadcasts them before it starts shuffling the transactions.
    """

    def __init__(
        self, read: Reader, columns: Collection[str], period: Period = Period()
    ):
        builders = {"card_num": card_timeline, "terminal": terminal_timeline}
        self._columns = {
            join_key: sorted({name for name in columns if _LINKS.get(name) == join_key})
            for join_key in builders
        }
        timelines = {
            join_key: builders[join_key](read, names, period).dropna(
                how="all", subset=names
            )
            for join_key, names in self._columns.items()
            if names
        }
        self._timelines = dict(zip(timelines, materialize_all(*timelines.values())))

    @classmethod
    def covering(
        cls, traffic: TrafficProfile, read: Reader, columns: Collection[str]
    ) -> "Lookups":
        """Build lookups for the period of ``traffic`` while estimating its hot keys in parallel."""
        build = partial(cls, read, columns, traffic.period)
        return run_in_parallel(
            traffic.operations.sparkSession, build, lambda: traffic.sketches
        )[0]

    def spans(self, join_key: str) -> DataFrame:
        """Return the timeline for ``join_key``."""
        return self._timelines[join_key]

    def with_spans(self, join_key: str, timeline: DataFrame) -> "Lookups":
        """Return a shallow copy that uses ``timeline``, a subset of the original, for ``join_key``."""
        view = copy(self)
        view._timelines = self._timelines | {join_key: timeline}
        return view

    def discard(self) -> None:
        """Delete the materialized timelines. Call this only when nothing will read them again."""
        for timeline in self._timelines.values():
            discard(timeline)

    def add_to(
        self,
        df: DataFrame,
        traffic: TrafficProfile,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Add missing lookup columns to ``df`` for the period of ``traffic``, limited to ``only`` if given."""
        for join_key, timeline in self._timelines.items():
            requested = [
                name for name in self._columns[join_key] if only is None or name in only
            ]
            if missing := [name for name in requested if name not in df.columns]:
                lookup = timeline.filter(traffic.period.overlaps_span).select(
                    join_key, "from_day", "to_day", *missing
                )
                df = look_up(df, lookup, join_key, traffic.hot(join_key))
        return df
