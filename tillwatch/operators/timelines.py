"""Point-in-time lookups on SCD Type 2 history tables.

A key's *effective* version on a day is the latest one covering that day, unless it is deleted.
Real histories contain overlaps, duplicates and gaps, so a plain range join would fan out the fact
rows and need a full shuffle to deduplicate them. Instead, a history is first flattened into a
*timeline* of non-overlapping date spans, so that each fact matches at most one span.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import OPEN_END, day_of, literal
from tillwatch.operators.joins import HotKeys, join_lookup
from tillwatch.session import discard, materialize

START_DAY = day_of("effective_from_dt")

# Keys with more versions than this are flattened in blocks of days. A period with fewer days already bounds the version count.
LONG_CHAIN = 100

# When a delete and a reinsert share a timestamp, the reinsert sorts last.
_VERSION_ORDER = "struct(effective_from_dt, deleted_flg = 0 AS is_live)"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = OPEN_END

    @classmethod
    def spanning(cls, days: Collection[date]) -> "Period":
        """Return the smallest period covering ``days``, or the single day ``OPEN_END`` if it is empty."""
        return cls(min(days, default=OPEN_END), max(days, default=OPEN_END))

    @classmethod
    def around(
        cls, earliest: datetime, latest: datetime, margin_seconds: int
    ) -> "Period":
        """Return the period covering both timestamps plus a margin, clamped to the supported date range."""
        margin = timedelta(seconds=margin_seconds)
        earliest -= min(margin, earliest - datetime.min)
        latest += min(margin, datetime.max - latest)
        return cls(earliest.date(), latest.date())

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, date_expr: str) -> str:
        return f"{date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)}"

    @property
    def overlaps_span(self) -> str:
        return f"from_day <= {literal(self.last)} AND to_day >= {literal(self.first)}"


def get_latest_versions(history_df: DataFrame, key: str) -> DataFrame:
    """Return the version with the latest start time for each key."""
    non_key_columns = ", ".join(name for name in history_df.columns if name != key)
    latest_df = history_df.groupBy(key).agg(
        *to_columns(f"max_by(struct({non_key_columns}), {_VERSION_ORDER}) AS version")
    )
    return latest_df.selectExpr(key, "version.*")


def get_versions_as_of(history_df: DataFrame, key: str, as_of_date: date) -> DataFrame:
    """Return the versions effective on ``as_of_date``."""
    candidates_df = history_df.filter(
        f"{literal(as_of_date)} BETWEEN {START_DAY} AND effective_to_dt"
    )
    return get_latest_versions(candidates_df, key).filter("deleted_flg = 0")


def build_timeline(
    history_df: DataFrame,
    key: str,
    link: str,
    attributes: Sequence[str],
    period: Period,
) -> DataFrame:
    """Flatten ``history_df`` into spans with columns ``link``, ``from_day``, ``to_day`` and the ``attributes``.

    ``link`` is the join key name that other tables use for the ``key`` expression. A key's spans
    cover each day of ``period`` exactly once, with null attributes where no version is effective.
    A key with no version in the period has no spans.
    """
    period_start = literal(period.first)
    period_end = literal(period.last)

    # Of the versions covering the same date range, only the latest can be effective. Deduplicating them
    # before the shuffle bounds a key's rows by the number of date ranges, however many versions it has.
    # The hash only speeds up the sorts.
    versions_df = (
        history_df.filter(f"effective_to_dt >= {period_start}")
        .selectExpr(
            f"hash({key}) AS link_hash",
            f"{key} AS link",
            f"greatest({START_DAY}, {period_start}) AS from_day",
            f"least(effective_to_dt, {period_end}) AS to_day",
            f"{_VERSION_ORDER} AS recency",
            f"IF(deleted_flg = 0, struct({', '.join(attributes)}), NULL) AS state",
        )
        .filter("from_day <= to_day")
        .groupBy("link_hash", "link", "from_day", "to_day")
        .agg(*to_columns("max_by(state, recency) AS state", "max(recency) AS recency"))
    )
    spans = _build_spans_by_window(versions_df, period)
    if (period.last - period.first).days > LONG_CHAIN:
        skewed_keys_df = materialize(
            versions_df.groupBy("link")
            .count()
            .filter(f"count > {LONG_CHAIN}")
            .select("link")
        )
        if skewed_keys_df.isEmpty():
            discard(skewed_keys_df)
        else:
            regular_df, skewed_df = (
                join_lookup(versions_df, skewed_keys_df, "link", how)
                for how in ("left_anti", "left_semi")
            )
            spans = _build_spans_by_window(regular_df, period).unionByName(
                _build_spans_by_blocks(materialize(skewed_df), period)
            )
    return spans.selectExpr(f"link AS {link}", "from_day", "to_day", "state.*")


def _build_spans_by_window(versions_df: DataFrame, period: Period) -> DataFrame:
    """Build spans with one window per key. Needs a single shuffle, but is quadratic in a key's overlaps.

    Each version produces the spans up to the start of the next one. If it ends earlier, the remaining days fall
    back to older versions that are still valid, going no further back than the latest open-ended version.
    """
    period_start = literal(period.first)
    period_end = literal(period.last)
    window = "OVER (PARTITION BY link_hash, link ORDER BY recency)"
    intervals_df = versions_df.selectExpr(
        "*",
        f"IF(row_number() {window} = 1, {period_start}, from_day) AS turn_start",
        f"coalesce(lead(from_day) {window} - 1, {period_end}) AS turn_end",
        f"count_if(to_day = {period_end}) {window} AS era",
    ).selectExpr(
        "*",
        """collect_list(IF(to_day > turn_end, struct(to_day, state), NULL)) OVER (
               PARTITION BY link_hash, link, era ORDER BY recency
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outlasting""",
    )

    null_state = "IF(false, state, NULL) AS state"
    last_span_end = "element_at(spans, -1).to_day"
    single_span_expr = "array(struct(from_day, turn_end AS to_day, state))"
    split_spans_expr = f"""aggregate(
        concat(array(struct(to_day, state)), reverse(outlasting),
               array(struct({period_end} AS to_day, {null_state}))),
        array(struct(turn_start AS from_day, from_day - 1 AS to_day, {null_state})),
        (spans, version) -> IF(
            least(version.to_day, turn_end) > {last_span_end},
            array_append(spans, struct({last_span_end} + 1 AS from_day,
                                       least(version.to_day, turn_end) AS to_day,
                                       version.state AS state)),
            spans))"""
    spans_expr = f"IF(from_day = turn_start AND to_day >= turn_end, {single_span_expr}, {split_spans_expr})"
    return intervals_df.selectExpr("link", f"inline({spans_expr})").filter(
        "from_day <= to_day"
    )


def _build_spans_by_blocks(versions_df: DataFrame, period: Period) -> DataFrame:
    """Build spans for keys with many versions, in O(n log n) work distributed across all tasks.

    Each version's date range is decomposed into aligned blocks of 1, 2, 4, ... days, and each block keeps the
    latest version covering it. The effective version changes only where a version starts or ends. On each
    such day it is the latest version among the blocks containing that day, one of each size.
    """
    period_start = literal(period.first)
    period_end = literal(period.last)
    block_sizes_expr = f"explode(sequence(0, {(period.last - period.first).days.bit_length()})) AS size"
    block_bounds = [
        "shiftright(unix_date(from_day) - 1, size) + 1 AS low",
        "shiftright(unix_date(to_day) + 1, size) AS high",
    ]
    blocks_df = (
        versions_df.selectExpr("*", block_sizes_expr)
        .selectExpr("*", *block_bounds)
        .selectExpr(
            "*",
            "stack(2, low, low % 2 <> 0, high - 1, high % 2 <> 0) AS (block, is_unpaired)",
        )
        .filter("low < high AND is_unpaired")
        .groupBy("block", "size", "link")
        .agg(*to_columns("max_by(state, recency) AS state", "max(recency) AS recency"))
    )
    boundaries_df = versions_df.selectExpr(
        "link", f"explode(array({period_start}, from_day, to_day + 1)) AS from_day"
    )
    boundaries_df = boundaries_df.filter(f"from_day <= {period_end}").distinct()
    effective_df = (
        boundaries_df.selectExpr("*", block_sizes_expr)
        .selectExpr("*", "shiftright(unix_date(from_day), size) AS block")
        .join(blocks_df, ["block", "size", "link"])
        .groupBy("from_day", "link")
        .agg(*to_columns("max_by(state, recency) AS state"))
    )
    to_day_expr = f"coalesce(lead(from_day) OVER (PARTITION BY link ORDER BY from_day) - 1, {period_end}) AS to_day"
    return boundaries_df.join(effective_df, ["from_day", "link"], "left").selectExpr(
        "link", "from_day", to_day_expr, "state"
    )


def _as_lookup(spans: DataFrame) -> DataFrame:
    return spans.withColumnsRenamed({"from_day": "_from", "to_day": "_to"})


def follow(spans: DataFrame, linked_spans: DataFrame, link: str) -> DataFrame:
    """Left join two timelines on ``link``, splitting spans wherever the linked timeline changes."""
    overlap_condition = "_from <= to_day AND from_day <= _to"
    return (
        join_lookup(spans, _as_lookup(linked_spans), link, "left", overlap_condition)
        .withColumns(
            to_named_columns(
                from_day="greatest(from_day, _from)", to_day="least(to_day, _to)"
            )
        )
        .drop("_from", "_to")
    )


def by_day(spans: DataFrame) -> tuple[DataFrame, str]:
    """Return a timeline as a lookup table, with the join condition that matches a transaction to its span."""
    return _as_lookup(spans), "trans_day BETWEEN _from AND _to"


def look_up(
    rows: DataFrame, spans: DataFrame, link: str, hot: HotKeys | None = None
) -> DataFrame:
    """Enrich each row with the attributes effective on its ``trans_day``. No rows are dropped or duplicated."""
    lookup_df, join_condition = by_day(spans)
    return join_lookup(rows, lookup_df, link, "left", join_condition, hot).drop(
        "_from", "_to"
    )
