"""Ordered window operations that stay parallel under heavy key skew.

``Window.partitionBy(key)`` sorts an entire key in one task, and a corporate card can account for a
third of all transactions. These operators split each key's rows into time slices, process the slices
in parallel, and pass only what the next slice needs across each boundary.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import DAY, epoch_seconds

# Number of rows that a single task can comfortably sort.
_ROWS_PER_TASK = 4_000_000
_SLICES_PER_CORE = 4
# Replicating boundary rows is cheaper than a second shuffle up to this fraction of rows.
_MAX_COPIED_SHARE = 0.25
# Fewer sampled rows than this can fall into one slice by chance.
_MIN_BURST_SIZE = 16


@dataclass(frozen=True)
class TimeSlices:
    """Slice boundaries for each key's rows: fixed intervals of ``seconds``, plus ``cuts`` that split bursts.

    Each cut is an (epoch second, id) split point, so it can separate rows within the same second.
    """

    seconds: int
    cuts: Sequence[tuple[int, str]] = ()

    def number(self, order_by: Sequence[str]) -> Column:
        """Return a row's slice number. ``order_by`` names its epoch second column and, if there are cuts, its id."""
        bucket_index = F.expr(f"floor({order_by[0]} / {self.seconds})")
        if not self.cuts:
            return bucket_index
        split_arrays = [F.lit(list(values)) for values in zip(*sorted(self.cuts))]

        def bisect(acc: Column, step: Column) -> Column:
            split_point = F.struct(
                *(
                    F.get(values, acc + step - 1).alias(name)
                    for name, values in zip(order_by, split_arrays)
                )
            )
            return F.when(split_point <= F.struct(*order_by), acc + step).otherwise(acc)

        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        return bucket_index + F.aggregate(F.lit(steps), F.lit(0), bisect)


def compute_slice_width(
    row_count: int, day_count: int, peak_daily_rows: int, cores: int
) -> int:
    """Return a slice width, in seconds, that one task can handle even if all rows share a key.

    A slice should be a small fraction of each core's workload. However, narrow slices enlarge the groups
    in the second pass of ``with_neighbours``, so the minimum width is the one that balances both passes.
    At that width both have groups of O(√row_count): millions of rows in a table of trillions.
    """
    rows_per_day = max(peak_daily_rows, 1)
    target_width_days = (
        min(row_count / (_SLICES_PER_CORE * cores), _ROWS_PER_TASK) / rows_per_day
    )
    balanced_width_days = 4 * math.sqrt(day_count / rows_per_day)
    return max(1, round(DAY * min(1, max(target_width_days, balanced_width_days))))


def find_burst_split_points(
    sample: Collection[tuple[int, str]], slice_seconds: int, cores: int
) -> list[tuple[int, str]]:
    """Return split points that rebalance oversized slices, based on a ``sample`` of (epoch second, id) pairs."""
    target_size = math.ceil(len(sample) / (_SLICES_PER_CORE * cores))
    slices = (
        list(rows)
        for _, rows in groupby(sorted(sample), key=lambda row: row[0] // slice_seconds)
    )
    return [
        split_point
        for rows in slices
        if len(rows) > max(4 * target_size, _MIN_BURST_SIZE)
        for split_point in rows[target_size::target_size]
    ]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    slices: TimeSlices,
    before: int = 0,
    after: int = 0,
    within: int | None = None,
    keep_lone: str = "true",
) -> DataFrame:
    """Add ``prev<n>_<column>`` and ``next<n>_<column>`` for each of the ``value_columns``.

    Equivalent to ``lag`` with offsets 1 to ``before`` and ``lead`` with offsets 1 to ``after`` over
    ``PARTITION BY keys ORDER BY order_by``. The sort columns must be non-null and start with a
    timestamp in whole seconds. Rows that tie on them are deduplicated.

    If ``within`` is set, neighbours more than that many seconds away may be skipped, which often saves
    a shuffle. A row with no neighbour in that range is then only guaranteed to be kept if it matches
    ``keep_lone``. Most rows are isolated, and dropping them avoids computing their lag/lead columns.
    """
    epoch_df = df.selectExpr("*", f"{epoch_seconds(order_by[0])} AS _second")
    order_by = ["_second", *order_by[1:]]
    look_back, look_ahead = (
        within if max_offset else 0 for max_offset in (before, after)
    )
    if (
        within is not None
        and not slices.cuts
        and look_back + look_ahead <= _MAX_COPIED_SHARE * slices.seconds
    ):
        blocks_df = assign_time_blocks(
            epoch_df, keys, "_second", slices.seconds, look_back, look_ahead
        )
    else:
        blocks_df = _assign_slice_blocks(
            epoch_df, keys, order_by, slices, before, after
        )

    window = (
        f"PARTITION BY {block_partition_columns(keys)} ORDER BY {', '.join(order_by)}"
    )
    if within is not None:
        gap = f"least(_second - lag(_second) OVER ({window}), lead(_second) OVER ({window}) - _second)"
        blocks_df = deduplicate_within_blocks(
            blocks_df, keys, order_by, f"{keep_lone} OR {gap} <= {within}"
        )
    neighbour_exprs = (
        f"{function}({column}, {offset}) OVER ({window}) AS {prefix}{offset}_{column}"
        for prefix, function, max_offset in (
            ("prev", "lag", before),
            ("next", "lead", after),
        )
        for offset in range(1, max_offset + 1)
        for column in value_columns
    )
    return (
        blocks_df.selectExpr(*df.columns, "is_own", *neighbour_exprs)
        .filter("is_own")
        .drop("is_own")
    )


def assign_time_blocks(
    df: DataFrame,
    keys: Sequence[str],
    epoch_column: str,
    block_seconds: int,
    look_back: int,
    look_ahead: int = 0,
) -> DataFrame:
    """Assign each key's rows to time blocks, replicating boundary rows into neighbouring blocks.

    A window over ``block_partition_columns(keys)`` whose frame stays within ``look_back`` and
    ``look_ahead`` seconds is exact for rows where ``is_own`` is true.
    """

    def block_index(offset_seconds: int) -> str:
        return f"floor(({epoch_column} + {offset_seconds}) / {block_seconds})"

    exploded_df = df.selectExpr(
        "*",
        f"explode(sequence({block_index(-look_ahead)}, {block_index(look_back)})) AS block",
    )
    return exploded_df.withColumns(
        to_named_columns(is_own=f"block = {block_index(0)}", _hash=_block_hash(keys))
    )


def _assign_slice_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: TimeSlices,
    before: int,
    after: int,
) -> DataFrame:
    """Assign blocks like ``assign_time_blocks``, but for a row-based window with no time bound.

    A row whose neighbours are all in its own time slice stays in that slice. The boundary rows of
    all of a key's slices go into one extra block. The largest block is therefore either one slice
    of a key or a few rows per slice.
    """
    sliced_df = df.withColumn("block", slices.number(order_by)).withColumns(
        to_named_columns(_hash=_block_hash(keys))
    )
    window = (
        f"PARTITION BY {block_partition_columns(keys)} ORDER BY {', '.join(order_by)}"
    )
    ranked_df = deduplicate_within_blocks(sliced_df, keys, order_by).selectExpr(
        *df.columns,
        "block AS _slice",
        f"row_number() OVER ({window}) AS _place",
        f"count(1) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _size",
    )
    neighbour_count = before + after
    is_interior = f"_place BETWEEN {before + 1} AND _size - {after}"
    assignments_expr = f"""stack(2, _slice, _size > {neighbour_count}, {is_interior},
                         NULL, _place NOT BETWEEN {neighbour_count + 1} AND _size - {neighbour_count}, NOT {is_interior}
                ) AS (block, _belongs, is_own)"""
    return (
        ranked_df.selectExpr(*df.columns, assignments_expr)
        .filter("_belongs")
        .withColumns(to_named_columns(_hash=_block_hash(keys)))
    )


def _block_hash(keys: Sequence[str]) -> str:
    return f"hash({', '.join(keys)}, block)"


def block_partition_columns(keys: Sequence[str]) -> str:
    """Return the ``PARTITION BY`` columns for a window over blocks.

    The hash comes first because Spark's sort is only fast when the eight-byte prefix determines
    the order, and ids tend to share a prefix.
    """
    return f"_hash, {', '.join(keys)}, block"


def deduplicate_within_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Deduplicate each block on ``order_by``, keeping the first occurrence if it matches ``condition``.

    A subsequent window with the same partitioning and ordering needs no additional shuffle or sort.
    """
    window = (
        f"PARTITION BY {block_partition_columns(keys)} ORDER BY {', '.join(order_by)}"
    )
    is_duplicate = " AND ".join(
        f"lag({column}) OVER ({window}) <=> {column}" for column in order_by
    )
    return (
        blocks_df.selectExpr("*", f"NOT ({is_duplicate}) AND ({condition}) AS _stays")
        .filter("_stays")
        .drop("_stays")
    )


def with_run_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_run_start: str,
    slices: TimeSlices,
) -> DataFrame:
    """Add ``run_no``, the running count per key of rows matching ``is_run_start``, including ties.

    Keys must be non-null, and ``order_by`` must start with a timestamp in whole seconds. ``df`` is read twice.
    """
    epoch_df = df.selectExpr("*", f"{epoch_seconds(order_by[0])} AS _second")
    order_by = ["_second", *order_by[1:]]
    sliced_df = epoch_df.withColumn("_slice", slices.number(order_by))
    offsets_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*to_columns(f"count_if({is_run_start}) AS runs"))
        .selectExpr(
            key,
            "_slice",
            f"sum(runs) OVER (PARTITION BY {key} ORDER BY _slice) - runs AS _earlier",
        )
    )
    runs_in_slice = f"count_if({is_run_start}) OVER (PARTITION BY {key}, _slice ORDER BY {', '.join(order_by)})"
    return sliced_df.join(offsets_df, [key, "_slice"]).selectExpr(
        *df.columns, f"_earlier + {runs_in_slice} AS run_no"
    )


def cumulative_sum(
    value_expr: str, partition_by: str, epoch_column: str, lag_seconds: int = 0
) -> str:
    """Return SQL that sums ``value_expr`` over the partition's rows at least ``lag_seconds`` before the current row."""
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_seconds} PRECEDING"
    return f"coalesce(sum({value_expr}) OVER (PARTITION BY {partition_by} ORDER BY {epoch_column} {frame}), 0)"


def trailing_sum(
    value_expr: str, partition_by: str, epoch_column: str, window_seconds: int
) -> str:
    """Return SQL that sums ``value_expr`` over the last ``window_seconds``, including the current second.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Subtracting
    two cumulative sums is linear.
    """
    return f"({cumulative_sum(value_expr, partition_by, epoch_column)} - {cumulative_sum(value_expr, partition_by, epoch_column, window_seconds)})"
