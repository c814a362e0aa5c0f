"""Literal interpretation of the fraud rules, kept for comparison with reports built that way.

Every transaction row is combined with every version of its card, account, client and terminal and
with every blacklist row for the passport. Validity is evaluated on a single run date, and duplicate
rows multiply. A client's combinations are ordered by transaction, then by version start dates.

Materializing the combinations would fan out the transaction table, so they are only counted. The
combinations for one transaction and client form a contiguous *run*: each *holder* (one version each
of card, account and client) is paired with the terminal's full version history. Alerts within a run
depend only on the dimensions; only its first and last rows interact with adjacent transactions.

A card linked to many clients appears in the sequence of each. Its transactions are sorted only once,
in a *base* sequence shared by all clients with the same set of such cards. Where a client's other
transactions are interleaved, only the few surrounding base rows are re-evaluated for that client.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import literal, seconds_between
from tillwatch.operators.enrichment import FULL_NAME, REPORTED_NAME, Reader, operations
from tillwatch.operators.joins import deduplicate_and_join, join_lookup
from tillwatch.operators.rules import (
    REPORT_INPUT_COLUMNS,
    RULE_INPUT_COLUMNS,
    AmountProbe,
    TwoCities,
)
from tillwatch.operators.sequences import TimeSlices, with_neighbours, with_run_numbers
from tillwatch.operators.timelines import by_day
from tillwatch.operators.traffic import TrafficProfile
from tillwatch.operators.versions import with_adjacent_versions
from tillwatch.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tillwatch.session import materialize, materialize_all, union_all

_TWO_CITIES = TwoCities()
# The literal amount-probe rule requires two rejections and allows repeated amounts.
_PROBE = AmountProbe(length=3, strict=False)
_COPIES_AT_A_TIME = 10_000

# Cards with more owners than this use a base sequence. The threshold does not affect results.
MANY_OWNERS = 32

_ORDER = ["trans_date", "trans_id"]
_NO_CLIENT = "no client"
_ALERTS_INSIDE = "NOT all_valid OR moves > 0 OR last_city <> first_city"

# Only a run's first combination follows the rejections, and a city change from it takes priority.
_PROBE_UNLESS = (
    "ends_probe AND (copies = 1 AND IF(chain_rows = 1, {}, moves_at_once)) IS NOT TRUE"
)
# Maps each alert cause to the number of alerts a run raises per affected holder.
_CAUSES = {
    "invalid": "IF(all_valid, 0, copies * chain_rows)",
    "move in chain": "moves",
    "move to next holder": "last_city <> first_city",
    "move to next transaction": "moves_on",
    "probe, copy follows": "ends_probe",
    "probe, holder follows": _PROBE_UNLESS.format("false"),
    "probe, only holder": _PROBE_UNLESS.format("moves_on"),
}


def _count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    projected = df.selectExpr(*columns)
    return projected.groupBy(*projected.columns).agg(*to_columns("count(1) AS copies"))


def _group_versions(versions: DataFrame, name: str, *columns: str) -> DataFrame:
    """Group versions by ``columns``, adding a struct ``name`` with their counts and first and last start dates."""
    version_counts = _count_duplicates(versions, *columns, "effective_from_dt AS start")
    summary = f"""struct(count(1) AS versions, sum(copies) AS copies, min_by(copies, start) AS first_copies,
                         min(start) AS first, max(start) AS last) AS {name}"""
    return version_counts.groupBy(*version_counts.columns[: len(columns)]).agg(
        *to_columns(summary)
    )


def _group_card_holders(read: Reader, run_date: date) -> DataFrame:
    """Group the holders of each card and ``owner`` that share the same report fields and ``invalid`` reason."""
    expired_expr = f"passport_valid_to < {literal(run_date)} AS is_expired"
    ended_expr = f"valid_to IS NULL OR valid_to < {literal(run_date)} AS has_ended"
    client_columns = (
        "client_id AS client",
        "client_id",
        "passport_num",
        f"{FULL_NAME} AS fio",
        "phone",
    )
    clients = _group_versions(
        read(CLIENTS.history), "clients", *client_columns, expired_expr
    )
    accounts = _group_versions(
        read(ACCOUNTS.history), "accounts", "account_num", "client", ended_expr
    )
    cards = _group_versions(
        read(CARDS.history), "cards", "trim(card_num) AS card_num", "account_num"
    )
    blacklist_counts = _count_duplicates(read(BLACKLIST), "passport_num").toDF(
        "passport_num", "listings"
    )
    account_clients = join_lookup(
        accounts,
        join_lookup(clients, blacklist_counts, "passport_num", "left"),
        "client",
        "left",
    )

    def product_expr(field: str) -> str:
        return f"cards.{field} * coalesce(accounts.{field}, 1) * coalesce(clients.{field}, 1)"

    def position_expr(bound: str) -> str:
        return f"struct(cards.{bound} AS card, accounts.{bound} AS account, clients.{bound} AS client) AS {bound}_place"

    return join_lookup(cards, account_clients, "account_num", "left").selectExpr(
        "card_num",
        f"coalesce(concat('client ', client_id), '{_NO_CLIENT}') AS owner",
        """CASE WHEN listings > 0 OR is_expired THEN 'PASSPORT'
                WHEN has_ended IS NOT FALSE THEN 'CONTRACT' END AS invalid""",
        *REPORT_INPUT_COLUMNS,
        f"{product_expr('versions')} AS holders",
        *(
            f"{product_expr(field)} * coalesce(listings, 1) AS {field}"
            for field in ("copies", "first_copies")
        ),
        position_expr("first"),
        position_expr("last"),
    )


def _summarize_terminal_versions(read: Reader) -> DataFrame:
    """Summarize each terminal's history: row count, first and last city, and city changes (``moves``)."""
    versions = _count_duplicates(
        read(TERMINALS.history),
        "terminal_id AS terminal",
        "effective_from_dt",
        "terminal_city AS city",
    )
    by_terminal = with_adjacent_versions(
        versions, ["terminal"], ["city"], after=1
    ).groupBy("terminal")
    return by_terminal.agg(
        *to_columns(
            "sum(copies) AS chain_rows",
            "min_by(city, effective_from_dt) AS first_city",
            "max_by(city, effective_from_dt) AS last_city",
            "count_if(city <> next1_city) AS moves",
            "min_by(copies = 1 AND city <> next1_city, effective_from_dt) AS moves_at_once",
        )
    )


def _aggregate_card_owners(holders: DataFrame) -> DataFrame:
    """Return one row per card and owner. ``several`` flags multiple holder combinations, and so multi-row runs."""
    return holders.groupBy("card_num", *to_columns("owner AS sequence")).agg(
        *to_columns(
            "sum(copies) > 1 AS several",
            "every(invalid IS NULL) AS all_valid",
            "min(first_place) AS earliest",
            "max(last_place) AS latest",
        )
    )


def _compute_holder_weights(holders: DataFrame) -> DataFrame:
    """Compute ``weight``, the number of affected holders, for each holder group and cause in ``_CAUSES``."""
    with_bounds = join_lookup(
        holders, _aggregate_card_owners(holders), "card_num", also="owner = sequence"
    )
    is_first = "CAST(first_place = earliest AS BIGINT)"
    is_last = "CAST(last_place = latest AS BIGINT)"
    probe_cause = """CASE WHEN first_copies > 1 THEN 'probe, copy follows' WHEN earliest = latest THEN 'probe, only holder'
                    ELSE 'probe, holder follows' END"""
    weights_expr = f"""stack(5, 'invalid', copies, 'move in chain', holders, 'move to next holder', holders - {is_last},
                           'move to next transaction', {is_last}, {probe_cause}, {is_first}) AS (reason, weight)"""
    event_type_expr = "coalesce(invalid, IF(reason LIKE 'move%', 'TWO_CITIES', 'AMOUNT_PROBE')) AS event_type"
    return (
        with_bounds.selectExpr("*", weights_expr)
        .filter("weight > 0 AND (reason = 'invalid') = (invalid IS NOT NULL)")
        .selectExpr(
            "card_num",
            "owner",
            "reason",
            event_type_expr,
            *REPORT_INPUT_COLUMNS,
            "weight",
        )
    )


def _build_runs(
    transactions: DataFrame,
    owners: DataFrame,
    terminals: DataFrame,
    traffic: TrafficProfile,
    timelines: Sequence[DataFrame],
) -> DataFrame:
    """Return one row per transaction and ``sequence`` it belongs to, enriched from the card ``timelines``."""
    df = operations(transactions, *RULE_INPUT_COLUMNS)
    card_lookups = [(owners, "true"), *map(by_day, timelines)]
    with_owners = deduplicate_and_join(
        df, card_lookups, "card_num", traffic.hot("card_num"), traffic.hot("trans_id")
    )
    with_owners = with_owners.drop("_from", "_to")
    runs = traffic.join(with_owners, terminals, "terminal", "left").selectExpr(
        "*", "sequence IS NULL AS is_unknown"
    )
    runs = runs.fillna(
        {
            "sequence": _NO_CLIENT,
            "several": False,
            "all_valid": False,
            "chain_rows": 1,
            "moves": 0,
        }
    )
    return runs.selectExpr(
        "*", "several OR greatest(copies, chain_rows) > 1 AS is_long"
    ).drop("several")


def _with_sequence_flags(
    runs: DataFrame, slices: TimeSlices, keep_lone: str = _ALERTS_INSIDE
) -> DataFrame:
    """Add ``moves_on`` (the next transaction soon follows in another city) and ``ends_probe`` (completes a probe)."""
    probe_columns = ["trans_date", "oper_result", "amt"]
    window_seconds = max(_TWO_CITIES.seconds, _PROBE.seconds)
    neighbour_columns = [*probe_columns, "first_city", "is_long"]
    sequences = with_neighbours(
        runs,
        ["sequence"],
        _ORDER,
        neighbour_columns,
        slices,
        2,
        1,
        window_seconds,
        keep_lone,
    )
    # If the previous run has multiple combinations, the row at lag 2 also belongs to the previous transaction.
    lag2_exprs = {
        f"prev2_{name}": f"IF(prev1_is_long, prev1_{name}, prev2_{name})"
        for name in probe_columns
    }
    gap = seconds_between("trans_date", "next1_trans_date")
    return sequences.withColumns(to_named_columns(**lag2_exprs)).selectExpr(
        *runs.columns,
        f"last_city <> next1_first_city AND {gap} < {_TWO_CITIES.seconds} AS moves_on",
        f"{_PROBE.condition} AS ends_probe",
    )


def _evaluate_runs(
    runs: DataFrame, weights: DataFrame, traffic: TrafficProfile, sign: str = "1"
) -> DataFrame:
    """Build report rows, joining each run only to the holders it raises alerts for to avoid needless fan-out."""
    causes = ", ".join(
        f"'{cause}', CAST({count_expr} AS BIGINT)"
        for cause, count_expr in _CAUSES.items()
    )
    alerts = runs.filter(f"{_ALERTS_INSIDE} OR moves_on OR ends_probe")
    alerts = alerts.selectExpr(
        "*", f"stack({len(_CAUSES)}, {causes}) AS (cause, times)"
    ).filter("times > 0")
    weighted_alerts = traffic.join(
        alerts, weights, "card_num", "left", "sequence = owner AND cause = reason"
    )
    return weighted_alerts.filter(
        "weight > 0 OR is_unknown AND cause = 'invalid'"
    ).selectExpr(
        "trans_id",
        "trans_date AS event_dt",
        "passport_num AS passport",
        REPORTED_NAME,
        "phone",
        "coalesce(event_type, 'CONTRACT') AS event_type",
        "trans_date + INTERVAL 1 DAY AS report_dt",
        f"{sign} * times * coalesce(weight, 1) AS copies",
    )


def _with_corrections(runs: DataFrame, slices: TimeSlices) -> DataFrame:
    """Apply ``_with_sequence_flags`` to base sequences and client-specific rows, adding a correction ``sign``.

    A client-specific row affects the preceding base row and the two following ones. Each of these is emitted
    twice more for that client: once to retract the base result, and once with its result in the client's
    sequence. Re-evaluating them requires two more preceding base rows and one more following row as context.
    """
    ranked = with_run_numbers(
        runs.filter("base IS NOT NULL"), "base", _ORDER, "in_base", slices
    )
    ranked = materialize(ranked.withColumnRenamed("run_no", "rank"))
    base = materialize(
        _with_sequence_flags(ranked.filter("in_base"), slices, keep_lone="true")
    )
    offsets = ranked.filter("NOT in_base").selectExpr(
        "*", "explode(sequence(-2, 3)) AS step"
    )
    context_keys = offsets.groupBy(
        "base", "sequence", *to_columns("rank + step AS rank")
    )
    context_keys = context_keys.agg(
        *to_columns("max(CAST(step BETWEEN 0 AND 2 AS INT)) AS sign")
    )
    context_runs = base.drop("sequence").join(context_keys, ["base", "rank"])
    client_runs = runs.filter("NOT in_base").selectExpr("*", "1 AS sign")
    signed_runs = [
        base.selectExpr("*", "1 AS sign"),
        context_runs.withColumns(to_named_columns(sign="-sign")),
        _with_sequence_flags(
            client_runs.unionByName(context_runs.select(*client_runs.columns)), slices
        ),
    ]
    return union_all(df.drop("rank") for df in signed_runs).filter("sign <> 0")


def compute_literal_verdicts(
    read: Reader, traffic: TrafficProfile, with_people: bool = True
) -> DataFrame:
    """Return report rows with a ``copies`` count. Here the two-cities rule flags the *earlier* row of a pair.

    If ``with_people`` is false, passport, name and phone are left blank so counts aggregate across a card's owners.
    """
    return compute_literal_verdicts_and_runs(read, traffic, with_people)[0]


def compute_literal_verdicts_and_runs(
    read: Reader,
    traffic: TrafficProfile,
    with_people: bool = True,
    timelines: Sequence[DataFrame] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the ``compute_literal_verdicts`` result and the runs, which include every transaction at least once.

    The card ``timelines`` are joined to the runs while they are already partitioned by card, which saves
    another report that shuffle.
    """
    holders, terminals = materialize_all(
        _group_card_holders(read, traffic.period.last),
        _summarize_terminal_versions(read),
    )
    owners = _aggregate_card_owners(holders)
    weights = _compute_holder_weights(holders)
    if not with_people:
        weights = _sum_by_other_columns(
            weights.withColumns(
                dict.fromkeys(REPORT_INPUT_COLUMNS, F.lit(None).cast("string"))
            ),
            "weight",
        )
    shared_cards = owners.groupBy("card_num").count().filter(f"count > {MANY_OWNERS}")
    if shared_cards.isEmpty():
        runs = _build_runs(
            read(TRANSACTIONS),
            owners.drop("earliest", "latest"),
            terminals,
            traffic,
            timelines,
        )
        return (
            _evaluate_runs(
                _with_sequence_flags(runs, traffic.slices), weights, traffic
            ),
            runs,
        )

    owners = join_lookup(owners, shared_cards, "card_num", "left").selectExpr(
        "*", "count IS NOT NULL AS in_base"
    )
    hashes = (f"hex(bit_xor(xxhash64({seed}, card_num, several)))" for seed in (1, 2))
    bases = (
        owners.filter("in_base")
        .groupBy("sequence")
        .agg(*to_columns(f"concat_ws(' ', {', '.join(hashes)}) AS base"))
    )
    owners = materialize(join_lookup(owners, bases, "sequence", "left"))
    sequences = owners.withColumns(
        to_named_columns(sequence="IF(in_base, base, sequence)")
    )
    sequences = sequences.groupBy("card_num", "sequence", "several", "base", "in_base")
    sequences = sequences.agg(*to_columns("every(all_valid) AS all_valid"))
    runs = _build_runs(read(TRANSACTIONS), sequences, terminals, traffic, timelines)
    [(unknown_base,)] = (
        owners.filter(f"sequence = '{_NO_CLIENT}'").selectExpr("max(base)").collect()
    )
    runs = runs.withColumn(
        "base", F.when(F.col("is_unknown"), unknown_base).otherwise(F.col("base"))
    )
    runs = materialize(runs.fillna({"in_base": False}))
    corrected = _with_corrections(runs, traffic.slices)

    base_members = owners.filter("in_base").selectExpr(
        "card_num", "sequence AS owner", "base"
    )
    base_weights = (
        weights.join(base_members, ["card_num", "owner"])
        .withColumns(to_named_columns(owner="base"))
        .drop("base")
    )
    weights = _sum_by_other_columns(weights.unionByName(base_weights), "weight")
    return (
        _sum_by_other_columns(
            _evaluate_runs(corrected, weights, traffic, "sign"), "copies"
        ).filter("copies > 0"),
        runs,
    )


def _sum_by_other_columns(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*df.drop(name).columns).agg(*to_columns(f"sum({name}) AS {name}"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into batches across tasks."""
    batch_size = _COPIES_AT_A_TIME
    return (
        df.selectExpr("*", f"explode(sequence(copies, 1, -{batch_size})) AS remaining")
        .repartition("trans_id", "remaining")
        .selectExpr(
            "*", f"explode(sequence(1, least(remaining, {batch_size}))) AS copy"
        )
        .drop("copies", "remaining", "copy")
    )
