"""Build word and n-gram count tables for a corpus, and sum their values per text.

These tables grow with the corpus, so they stay distributed. The most frequent keys, up to a fixed
limit, are broadcast for map-side lookup, and the rest are joined. This keeps the shuffle small and
avoids skew from hot keys. The limit does not affect the results.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    HASH_MULTIPLIER,
    SortedHashIndex,
    to_list_array,
    run_starts,
    slice_sums,
)
from tillwatch.llm.texts import BlockFunction, Words, map_blocks, map_texts, split_words
from tillwatch.session import materialize

# At 8 bytes per key and per value, this takes a few tens of megabytes per task.
MAX_BROADCAST_KEYS = 1_000_000
_KEYS_PER_MERGE = 1_200_000

# Returns the 64-bit keys for a block of texts, and each text's offsets into those keys.
KeyExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


class Lookup(NamedTuple):
    """A materialized ``table`` covering every corpus key, with ``key``, ``seen`` and the double columns ``values``."""

    name: str
    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``seen``) and in those where ``learn`` is true (``learned``).

    If given, ``prior_counts`` adds each key's ``learned`` count from earlier training data.
    """

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for block in blocks:
            keys, offsets = extract_keys(split_words(block["text"]))
            train_mask = np.repeat(
                block["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for is_train in (False, True):
                unique_keys, counts = np.unique(
                    keys[train_mask == is_train], return_counts=True
                )
                buffered.append(np.stack([unique_keys, counts, counts * is_train]))
            if sum(key_counts.shape[1] for key_counts in buffered) > _KEYS_PER_MERGE:
                buffered = [_merge_counts(buffered)]
                if buffered[0].shape[1] > 0.75 * _KEYS_PER_MERGE:
                    yield from _to_record_batches(buffered.pop())
        if buffered:
            yield from _to_record_batches(_merge_counts(buffered))

    partial_counts = map_blocks(
        texts.select("text", "learn"),
        count_partition,
        "key bigint, seen bigint, learned bigint",
    )
    if prior_counts is not None:
        partial_counts = partial_counts.union(
            prior_counts.selectExpr("key", "0L AS seen", "learned")
        )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    keys, seen_counts, train_counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return np.stack(
        [
            keys[order[starts]],
            *(
                np.add.reduceat(counts[order], starts)
                for counts in (seen_counts, train_counts)
            ),
        ]
    )


def _to_record_batches(key_counts: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table(list(key_counts), ["key", "seen", "learned"]).to_batches(100_000)


def sum_over_texts(
    texts: DataFrame, lookups: Sequence[Lookup], max_broadcast_keys: int
) -> DataFrame:
    """Replace ``text`` with each lookup's per-text key count and the per-text sums of its value columns."""
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(
        [_get_most_frequent_keys(lookup, max_broadcast_keys) for lookup in lookups]
    )
    key_extractors = [lookup.keys_of for lookup in lookups]

    def make_block_function() -> BlockFunction:
        indexes = [SortedHashIndex(hashes) for hashes, _ in hot_keys_bc.value]

        def sum_block(block: pa.Array) -> list:
            words, results = split_words(block), []
            for extract_keys, index, (_, columns) in zip(
                key_extractors, indexes, hot_keys_bc.value
            ):
                keys, offsets = extract_keys(words)
                positions = index.find(keys.view(np.uint64) * HASH_MULTIPLIER)
                misses = np.flatnonzero(positions == index.missing)
                results += [
                    np.diff(offsets),
                    to_list_array(keys[misses], np.searchsorted(misses, offsets)),
                ]
                results += [
                    slice_sums(values.take(positions), offsets) for values in columns
                ]
            return results

        return sum_block

    schema = ", ".join(
        f"{name} bigint, rare_{name} array<bigint>, "
        + ", ".join(f"{col} double" for col in value_cols)
        for name, _, _, value_cols in lookups
    )
    # Materialize the row IDs before joining on them so that a task retry cannot change them.
    partial_sums = materialize(
        map_texts(texts, schema, make_block_function).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    sums = partial_sums.drop(*(f"rare_{lookup.name}" for lookup in lookups))
    for name, _, table, value_cols in lookups:
        rare_values = partial_sums.select(
            "row", F.explode(f"rare_{name}").alias("key")
        ).join(table, "key")
        rare_sums = rare_values.groupBy("row").agg(
            F.struct(*(F.sum(col).alias(col) for col in value_cols)).alias("rest")
        )
        totals = {
            col: F.col(col) + F.coalesce(F.col("rest")[col], F.lit(0.0))
            for col in value_cols
        }
        sums = sums.join(rare_sums, "row", "left").withColumns(totals).drop("rest")
    return sums.drop("row")


def _get_most_frequent_keys(
    lookup: Lookup, max_keys: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return up to ``max_keys`` hot keys as sorted hashes, and their values with a trailing zero for lookup misses."""
    bucketed = lookup.table.withColumn("grade", F.floor(4 * F.log2("seen")))
    cumulative_keys, selected_buckets = 0, []
    for bucket, n_keys in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys <= max_keys:
            selected_buckets.append(bucket)
    hot_keys = (
        bucketed.filter(F.col("grade").isin(selected_buckets))
        .select("key", *lookup.values)
        .toArrow()
    )
    hashes = hot_keys["key"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(hashes)
    return hashes[order], [
        np.append(hot_keys[col].to_numpy()[order], 0.0) for col in lookup.values
    ]
