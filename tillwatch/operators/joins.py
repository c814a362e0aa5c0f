"""Skew-aware lookup joins for data where a single key may account for a third of the rows."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import get_shuffle_partitions

# Hot keys have at least this share of the rows, so there are at most 1,000. HotKeys maps each to its share.
HOT_SHARE = 0.001
HotKeys = Mapping[str | None, float]

# A key at the hot threshold appears about 50 times in a sample of this size, regardless of table size.
SAMPLE_ROWS = 50_000

# Use several salts per task's worth of rows to smooth out uneven hash partitioning.
_SALTS_PER_TASK = 8

# This many rows of two numeric columns fit in a hash table of less than 100 MB.
_MAX_BROADCAST_ROWS = 2_000_000


def sample_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Sample about ``SAMPLE_ROWS`` rows. The sample only guides partitioning and never affects results."""
    return df.sample(min(1.0, SAMPLE_ROWS / max(row_count, 1)), seed=0)


def frequent_items_expr(key: str) -> str:
    """Return a fixed-size sketch aggregate that counts the most frequent values of ``key``, including null."""
    return f"approx_top_k({key}, {round(1 / HOT_SHARE)})"


def select_hot_keys(
    frequent_keys: Iterable[tuple[str | None, int]], sample_size: int
) -> HotKeys:
    return {
        key: count / sample_size
        for key, count in frequent_keys
        if count >= HOT_SHARE * SAMPLE_ROWS
    }


def estimate_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate the hot values of column ``key`` in a materialized ``df``."""
    return select_hot_keys(
        *sample_rows(df, df.count())
        .selectExpr(frequent_items_expr(key), "count(1)")
        .collect()[0]
    )


def get_oversized_keys(df: DataFrame, hot: HotKeys) -> dict[str | None, float]:
    """Return the ``hot`` keys larger than half an average shuffle partition, with their sizes in partitions."""
    num_partitions = get_shuffle_partitions(df) if hot else 0
    return {
        key: share * num_partitions
        for key, share in hot.items()
        if share * num_partitions > 0.5
    }


def null_safe_isin(key: str, values: Collection[str | None]) -> Column:
    """Like ``isin``, but treats null as a value and never returns null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    also: str = "true",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``, with ``also`` as an additional join condition.

    Spark broadcasts the lookup if it is small enough. Otherwise, skew is handled in two ways:

    - Transactions with a ``hot`` key are salted by ``trans_id``, and only the lookup rows for
      those keys are replicated for each salt.
    - Adaptive execution splits any remaining skewed partitions, but only when both sides come directly
      from a shuffle, and a lookup that was just grouped by the key is not reshuffled. Also joining on
      the key's hash forces that shuffle and lets the sort compare numbers instead of strings.
    """
    key_sizes = get_oversized_keys(df, hot or {})
    (df, partition_expr), (lookup, lookup_partition_expr) = _add_salt(
        df, key, key_sizes
    ), _explode_salts(lookup, key, key_sizes)
    condition = F.expr(
        f"{partition_expr} = {lookup_partition_expr} AND {key} = _lookup_key AND ({also})"
    )
    return df.join(lookup, condition, how).drop("_lookup_key", "_salt", "_lookup_salt")


def deduplicate_and_join(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, str]],
    key: str,
    hot: HotKeys,
    hot_ids: HotKeys,
) -> DataFrame:
    """Deduplicate transactions, count their ``copies``, and left-join each (lookup, condition) pair on ``key``.

    Duplicates share a key and salt, so the count and all joins reuse a single shuffle and sort.
    Deduplication takes a separate shuffle only if one of the ``hot_ids`` is oversized.
    """
    key_sizes = get_oversized_keys(df, hot)
    other_columns = ", ".join(name for name in df.columns if name != key)
    if oversized_ids := get_oversized_keys(df, hot_ids):
        df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    df, partition_expr = _add_salt(df, key, key_sizes)
    df = (
        df.selectExpr("*", f"{partition_expr} AS _slot")
        .drop("_salt")
        .repartition("_slot", key)
    )
    if not oversized_ids:
        window_spec = f"PARTITION BY _slot, {key}, {other_columns} ORDER BY _slot"
        count_expr = f"count(1) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS copies"
        df = (
            df.selectExpr(
                "*", count_expr, f"row_number() OVER ({window_spec}) AS _copy"
            )
            .filter("_copy = 1")
            .drop("_copy")
        )
    for lookup, extra_condition in lookups:
        lookup, lookup_partition_expr = _explode_salts(lookup, key, key_sizes)
        condition = F.expr(
            f"_slot = {lookup_partition_expr} AND {key} = _lookup_key AND ({extra_condition})"
        )
        df = df.join(lookup, condition, "left").drop("_lookup_key", "_lookup_salt")
    return df.drop("_slot")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is within the limit. ``df`` should have one or two numeric columns.

    Spark does not know the size of a result it has not computed yet, and would shuffle the other side too.
    """
    return df.hint("broadcast") if max_rows <= _MAX_BROADCAST_ROWS else df


def held_keys(
    existing_df: DataFrame, new_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Return distinct keys of a large ``existing_df`` for an anti join with ``new_df`` (at most ``max_rows`` rows).

    An anti join could only broadcast the existing side. So if ``new_df`` is small, the existing keys are
    pre-filtered without a shuffle, using a broadcast semi join on the hashes of the new keys.
    """
    keys = existing_df.select(key)
    if max_rows <= _MAX_BROADCAST_ROWS:
        hashes = new_df.selectExpr(f"xxhash64({key}) AS _key_hash").hint("broadcast")
        keys = keys.join(hashes, F.expr(f"xxhash64({key}) = _key_hash"), "left_semi")
    return keys.distinct()


def _add_salt(
    df: DataFrame, key: str, key_sizes: Mapping[str | None, float]
) -> tuple[DataFrame, str]:
    """Return ``df``, salted if any key is oversized, and its partitioning expression."""
    if not key_sizes:
        return df, f"hash({key})"
    return (
        df.withColumn(
            "_salt", F.pmod(F.xxhash64("trans_id"), _salt_count(key, key_sizes)) + 1
        ),
        f"hash({key}) + _salt",
    )


def _explode_salts(
    lookup: DataFrame, key: str, key_sizes: Mapping[str | None, float]
) -> tuple[DataFrame, str]:
    """Return ``lookup``, replicated for each salt used by ``_add_salt``, and its partitioning expression."""
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    if not key_sizes:
        return lookup, "hash(_lookup_key)"
    all_salts = F.sequence(
        F.lit(1).cast("bigint"), _salt_count("_lookup_key", key_sizes)
    )
    return (
        lookup.withColumn("_lookup_salt", F.explode(all_salts)),
        "hash(_lookup_key) + _lookup_salt",
    )


def _salt_count(key: str, key_sizes: Mapping[str | None, float]) -> Column:
    """Return each key's salt count, rounded up to a power of two so that only a few set lookups are needed."""
    tiers = defaultdict(list)
    for value, size in key_sizes.items():
        tiers[2 ** math.ceil(math.log2(size * _SALTS_PER_TASK))].append(value)
    return F.coalesce(
        *(
            F.when(null_safe_isin(key, values), num_salts)
            for num_salts, values in tiers.items()
        ),
        F.lit(1),
    )
