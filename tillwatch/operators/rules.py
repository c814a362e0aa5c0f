"""The four fraud rules, evaluated against card, account, client and terminal data as of the transaction day."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from tillwatch.functions.dates import HOUR, MINUTE, seconds_between, time_bucket
from tillwatch.functions.money import SUCCEEDED
from tillwatch.operators.enrichment import REPORTED_NAME
from tillwatch.operators.joins import broadcast_if_small, join_lookup
from tillwatch.operators.sequences import TimeSlices, with_neighbours

# Event types in priority order, mapped to the descriptions used by investigators.
EVENT_TYPES = {
    "PASSPORT": "Совершение операции при просроченном или заблокированном паспорте",
    "CONTRACT": "Совершение операции при недействующем договоре",
    "TWO_CITIES": "Совершение операций в разных городах в течение одного часа",
    "AMOUNT_PROBE": "Попытка подборка суммы",
}
IS_SEQUENCE_ALERT = "event_type IN ('TWO_CITIES', 'AMOUNT_PROBE')"

# Columns required to evaluate the rules, and the additional columns required to report alerts.
VALIDITY_COLUMNS = ("client_id", "valid_to", "passport_valid_to", "listed_since")
RULE_INPUT_COLUMNS = ("amt", "oper_result", *VALIDITY_COLUMNS, "city")
REPORT_INPUT_COLUMNS = ("passport_num", "fio", "phone")

PASSPORT_EXPIRED = "passport_valid_to < trans_day"
PASSPORT_BLACKLISTED = "listed_since <= trans_day"
CONTRACT_INVALID = "coalesce(valid_to < trans_day, true)"
VALIDITY_VERDICT = f"""CASE WHEN {PASSPORT_EXPIRED} OR {PASSPORT_BLACKLISTED} THEN 'PASSPORT'
                            WHEN {CONTRACT_INVALID} THEN 'CONTRACT' END"""


def seconds_since(lag_offset: int) -> str:
    return seconds_between(f"prev{lag_offset}_trans_date", "trans_date")


@dataclass(frozen=True)
class TwoCities:
    """Flag a transaction if the client's previous one was in another city less than ``seconds`` earlier."""

    event_type: ClassVar[str] = "TWO_CITIES"
    inputs: ClassVar[tuple[str, ...]] = ("client_id", "city")
    length: ClassVar[int] = 2
    strict: ClassVar[bool] = True

    seconds: int = HOUR

    @property
    def condition(self) -> str:
        return f"city <> prev1_city AND {seconds_since(1)} < {self.seconds}"

    @property
    def evidence(self) -> list[str]:
        prev_columns = ["prev1_trans_id AS prev_trans_id", "prev1_city AS prev_city"]
        return ["city", *prev_columns, f"{seconds_since(1)} AS gap_seconds"]


@dataclass(frozen=True)
class AmountProbe:
    """Detect ``length`` transactions with decreasing amounts within ``seconds`` where only the last is approved.

    If ``strict`` is false, consecutive amounts may also be equal.
    """

    event_type: ClassVar[str] = "AMOUNT_PROBE"
    inputs: ClassVar[tuple[str, ...]] = ("client_id", "oper_result", "amt")

    seconds: int = 20 * MINUTE
    length: int = 4
    strict: bool = True

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("a probe takes at least one rejection and one success")

    @property
    def rejections(self) -> int:
        return self.length - 1

    @property
    def condition(self) -> str:
        comparison_op = "<" if self.strict else "<="
        predicates, next_amount_col = [SUCCEEDED], "amt"
        for n in range(1, self.length):
            predicates += [
                f"prev{n}_oper_result = 'REJECT'",
                f"{next_amount_col} {comparison_op} prev{n}_amt",
            ]
            next_amount_col = f"prev{n}_amt"
        return " AND ".join(
            [*predicates, f"{seconds_since(self.rejections)} < {self.seconds}"]
        )

    @property
    def evidence(self) -> list[str]:
        return [
            "amt",
            f"prev{self.rejections}_trans_id AS first_trans_id",
            f"prev{self.rejections}_amt AS first_amt",
        ]


SequenceRule = TwoCities | AmountProbe


@dataclass(frozen=True)
class Rules:
    """Threshold configuration for the two sequence rules."""

    two_cities: TwoCities = TwoCities()
    amount_probe: AmountProbe = AmountProbe()

    @property
    def look_back(self) -> int:
        """Lookback window in seconds. Transactions at least this old cannot affect a rule result."""
        return max(self.two_cities.seconds, self.amount_probe.seconds)


def build_client_sequences(
    df: DataFrame,
    slices: TimeSlices,
    before: int,
    after: int = 0,
    within: int | None = None,
    keep_lone: str = "false",
) -> DataFrame:
    """Return one row per transaction with lag/lead columns across the client's cards, ordered by time and ID.

    If ``within`` is set, a transaction with no neighbour in that interval may be dropped
    unless it matches ``keep_lone``.
    """
    order_columns = ["trans_date", "trans_id"]
    value_columns = [
        name
        for name in (*order_columns, "city", "oper_result", "amt", "is_new")
        if name in df.columns
    ]
    return with_neighbours(
        df,
        ["client_id"],
        order_columns,
        value_columns,
        slices,
        before,
        after,
        within,
        keep_lone,
    )


def filter_near_anchors(
    df: DataFrame,
    anchors_df: DataFrame,
    max_anchors: int,
    seconds: int,
    steps: Sequence[int],
    keep: str = "false",
) -> DataFrame:
    """Return rows that may be close in time to an anchor for the same client, or that match ``keep``.

    Timestamps are grouped into buckets of ``seconds``. A row matches if its bucket offset from an
    anchor is in ``steps``, so ``(-1, 0)`` covers a full lookback window of ``seconds``.
    Buckets are joined by hash; a collision only adds a row that no rule will use.
    ``max_anchors`` is an upper bound based on a row count. If it is small enough, the anchor
    buckets are broadcast and ``df`` is not shuffled.
    """

    def hash_bucket(offset: int) -> str:
        return f"xxhash64(client_id, {time_bucket('trans_date', seconds)} + {offset})"

    buckets_expr = f"explode(array({', '.join(map(hash_bucket, steps))})) AS _stretch"
    lookup_df = (
        anchors_df.filter("client_id IS NOT NULL").selectExpr(buckets_expr).distinct()
    )
    lookup_df = broadcast_if_small(
        lookup_df.selectExpr("*", "true AS _is_near"), max_anchors * len(steps)
    )
    keyed_df = df.selectExpr("*", f"{hash_bucket(0)} AS _stretch")
    return (
        join_lookup(keyed_df, lookup_df, "_stretch", "left")
        .filter(f"_is_near OR {keep}")
        .drop("_stretch", "_is_near")
    )


def union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union old and new transactions, adding an ``is_new`` flag."""
    return old_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )


def with_verdicts(
    df: DataFrame, rules: Rules, slices: TimeSlices, keep_lone: str = "true"
) -> DataFrame:
    """Return one row per transaction with the first matching rule as ``event_type``.

    ``df`` must contain ``RULE_INPUT_COLUMNS``.
    """
    validity_df = df.selectExpr("*", f"{VALIDITY_VERDICT} AS invalid")
    sequences_df = build_client_sequences(
        validity_df,
        slices,
        before=rules.amount_probe.rejections,
        within=rules.look_back,
        keep_lone=keep_lone,
    )
    return sequences_df.selectExpr(
        *df.columns,
        f"""CASE WHEN invalid IS NOT NULL OR client_id IS NULL THEN invalid
                 WHEN {rules.two_cities.condition} THEN 'TWO_CITIES'
                 WHEN {rules.amount_probe.condition} THEN 'AMOUNT_PROBE' END AS event_type""",
    )


def detect_alerts(df: DataFrame, rules: Rules, slices: TimeSlices) -> DataFrame:
    """Return the rows from ``with_verdicts`` that match a rule."""
    return with_verdicts(df, rules, slices, keep_lone="invalid IS NOT NULL").filter(
        "event_type IS NOT NULL"
    )


def to_report_rows(
    alerts_df: DataFrame, report_day: str = "trans_day + 1"
) -> DataFrame:
    """Project alerts to the report mart schema. ``alerts_df`` must contain ``REPORT_INPUT_COLUMNS``."""
    return alerts_df.selectExpr(
        "trans_id",
        "trans_date AS event_dt",
        "passport_num AS passport",
        REPORTED_NAME,
        "phone",
        "event_type",
        f"{report_day} AS report_dt",
    )


def get_hit_columns(rule: SequenceRule) -> list[str]:
    """Return the output column expressions for the last transaction in a sequence matching ``rule``."""
    return ["trans_id", "client_id", "trans_date AS event_dt", *rule.evidence]
