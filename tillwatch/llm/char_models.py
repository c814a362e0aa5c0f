"""Interpolated character n-gram models, one per label, stored in sorted hash arrays.

A character's probability is its discounted probability in a context, plus that context's backoff
weight times the next lower-order probability, down to a uniform distribution over Unicode. The two
smoothing methods differ only in the discounted probabilities and backoff weights.

Models are fitted on a bounded sample of each label's distinct texts, which limits the broadcast size.
The remaining labelled texts, roughly 20% or more, are held out for calibration.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    SortedHashIndex,
    sizes_to_offsets,
    row_hashes,
    slice_sums,
)
from tillwatch.llm.model_files import SavedModel, save_model
from tillwatch.llm.texts import flatten_bytes, pad_sequences, map_blocks
from tillwatch.session import create_small_df

MAX_LABELS = 1000
# Padding symbol before and after every text: one past the last Unicode code point.
BOUNDARY = 0x110000

_TRAIN_FRACTION = 0.8
_STEPS_PER_OCTAVE = 64
_LEVEL_ARRAYS = {
    "grams": np.uint64,
    "own": np.float32,
    "contexts": np.uint64,
    "passed_on": np.float32,
}
_LEVELS_SCHEMA = "label string, length bigint, " + ", ".join(
    f"{name} binary" for name in _LEVEL_ARRAYS
)

# The ``_LEVEL_ARRAYS`` of one order: n-gram hashes, discounted probabilities, context hashes, backoff weights.
Level = tuple[np.ndarray, ...]
# Takes the distinct highest-order n-grams and their counts; yields the levels, highest order first.
Smoothing = Callable[[np.ndarray, np.ndarray], Iterator[Level]]


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> Iterator[Level]:
    """Apply Kneser-Ney smoothing: absolute discounting, with continuation counts for the lower orders."""
    while grams.shape[1]:
        contexts, context_ids = np.unique(
            row_hashes(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        n_types = np.bincount(context_ids)
        n_singletons = np.sum(counts == 1) + 1
        n_doubletons = np.sum(counts == 2) + 1
        discount = n_singletons / (n_singletons + 2 * n_doubletons)
        yield _build_level(
            grams,
            (counts - discount) / totals[context_ids],
            contexts,
            discount * n_types / totals,
        )
        grams, counts = _marginalize_ngrams(grams, np.ones(len(grams)))


def witten_bell(grams: np.ndarray, counts: np.ndarray) -> Iterator[Level]:
    """Apply Witten-Bell smoothing: contexts with more distinct successors get a higher backoff weight.

    Contexts seen only once are pruned, so the effective order varies.
    """
    while grams.shape[1]:
        contexts, context_ids = np.unique(
            row_hashes(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        n_types = np.bincount(context_ids)
        probs = counts / (totals + n_types)[context_ids]
        backoffs = n_types / (totals + n_types)
        repeated = totals > 1
        yield _build_level(
            grams[repeated[context_ids]],
            probs[repeated[context_ids]],
            contexts[repeated],
            backoffs[repeated],
        )
        grams, counts = _marginalize_ngrams(grams, counts)


def _marginalize_ngrams(
    grams: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, first_indices, suffix_ids = np.unique(
        row_hashes(grams[:, 1:]), return_index=True, return_inverse=True
    )
    return grams[first_indices, 1:], np.bincount(suffix_ids, weights)


def _build_level(
    grams: np.ndarray, probs: np.ndarray, contexts: np.ndarray, backoffs: np.ndarray
) -> Level:
    hashes = row_hashes(grams)
    sort_order = np.argsort(hashes)
    return (
        hashes[sort_order],
        probs[sort_order].astype(np.float32),
        contexts,
        backoffs.astype(np.float32),
    )


def lower_case(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace").lower()
        for text in texts.to_numpy(zero_copy_only=False)
    ]


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each character or end marker, and text offsets."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    padded, is_valid = pad_sequences(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
        offsets,
        order - 1,
        BOUNDARY,
    )
    windows = sliding_window_view(padded, order)
    encoded = pa.array(row_hashes(windows)[is_valid]).dictionary_encode()
    gram_ids = encoded.indices.to_numpy().astype(np.int64)
    gram_positions = np.empty(len(encoded.dictionary), np.int64)
    gram_positions[gram_ids] = np.flatnonzero(is_valid)
    return windows[gram_positions], gram_ids, offsets + np.arange(len(offsets))


class CharModels(NamedTuple):
    labels: list[str]  # sorted
    levels: Broadcast  # each label's levels, lowest order first
    was_fitted: (
        Column  # whether a row's ``label`` and ``text`` are in the training sample
    )


def fit_char_models(
    examples: DataFrame, order: int, smoothing: Smoothing, max_bytes: int
) -> CharModels:
    """Fit one model per non-null ``label`` on the binary ``text`` column, sampling about ``max_bytes`` in total."""
    examples = examples.select("label", "text").filter("label IS NOT NULL")
    sample_filter = _build_sample_filter(examples, max_bytes)

    def count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for label in block["label"].unique():
                grams, gram_ids, _ = _extract_ngrams(
                    lower_case(block["text"].filter(pc.equal(block["label"], label))),
                    order,
                )
                packed = pa.Array.from_buffers(
                    pa.binary(4 * order),
                    len(grams),
                    [None, pa.py_buffer(grams.tobytes())],
                )
                columns = [
                    pa.repeat(label, len(grams)),
                    packed.cast(pa.binary()),
                    np.bincount(gram_ids),
                ]
                yield pa.record_batch(columns, ["label", "gram", "n"])

    def apply_smoothing(gram_counts: pa.Table) -> pa.Table:
        gram_bytes, _ = flatten_bytes(gram_counts["gram"].combine_chunks())
        levels = smoothing(
            gram_bytes.view("<u4").reshape(-1, order), gram_counts["n"].to_numpy()
        )
        label = gram_counts["label"][0].as_py()
        return pa.Table.from_pylist(
            [
                {"label": label, "length": order - i}
                | dict(zip(_LEVEL_ARRAYS, map(np.ndarray.tobytes, level)))
                for i, level in enumerate(levels)
            ]
        )

    counts = map_blocks(
        examples.filter(sample_filter).distinct(),
        count_ngrams,
        "label string, gram binary, n bigint",
    )
    counts = counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    level_rows = (
        counts.groupBy("label").applyInArrow(apply_smoothing, _LEVELS_SCHEMA).collect()
    )
    return CharModels(
        *_broadcast_models(examples.sparkSession, level_rows), sample_filter
    )


def save_char_models(
    spark: SparkSession, path: str, kind: str, models: CharModels, **calibration: Any
) -> None:
    """Save ``models`` and their ``calibration`` parameters to a new directory at ``path``."""
    rows = [
        (label, length, *(values.tobytes() for values in level))
        for label, levels in zip(models.labels, models.levels.value)
        for length, level in enumerate(levels, 1)
    ]
    save_model(
        spark,
        path,
        kind,
        calibration,
        levels=create_small_df(spark, rows, _LEVELS_SCHEMA),
    )


def load_char_models(saved_model: SavedModel) -> tuple[list[str], Broadcast]:
    """Load the saved ``labels`` and broadcast their ``levels``, whose size is bounded by the training sample."""
    return _broadcast_models(saved_model.spark, saved_model.table("levels").collect())


def _broadcast_models(
    spark: SparkSession, level_rows: Iterable[Row]
) -> tuple[list[str], Broadcast]:
    models = {}
    for row in sorted(level_rows, key=lambda row: (row.label, row.length)):
        level = tuple(
            np.frombuffer(row[name], dtype) for name, dtype in _LEVEL_ARRAYS.items()
        )
        models.setdefault(row.label, []).append(level)
    return list(models), spark.sparkContext.broadcast(list(models.values()))


def _build_sample_filter(examples: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that samples each label's texts in hash order, up to its share of ``max_bytes``.

    Sizes are summed in log-scale hash buckets about 1% wide, which avoids sorting the texts and makes
    the sample independent of partitioning. Texts longer than ``max_bytes`` are never sampled.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    within_limit = F.octet_length("text") <= max_bytes
    sizes = examples.filter(within_limit).select(
        "label", text_hash.alias("draw"), (F.octet_length("text") + 1).alias("size")
    )
    buckets = sizes.distinct().groupBy(
        "label", F.floor(_STEPS_PER_OCTAVE * F.log2("draw"))
    )
    buckets = buckets.agg(F.struct(F.max("draw"), F.sum("size")).alias("step"))
    label_rows = (
        buckets.groupBy("label")
        .agg(F.sort_array(F.collect_list("step")))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_rows) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    hash_thresholds = {}
    for label, label_buckets in label_rows:
        cumulative_bytes = np.cumsum([size for _, size in label_buckets])
        target_bytes = min(
            max_bytes / len(label_rows), _TRAIN_FRACTION * cumulative_bytes[-1]
        )
        hash_thresholds[label] = label_buckets[
            np.searchsorted(cumulative_bytes, target_bytes)
        ][0]
    return F.coalesce(
        within_limit
        & (text_hash <= lookup_by_label(hash_thresholds, "label", "bigint")),
        F.lit(False),
    )


def lookup_by_label(
    values: dict[str, float], label_col: str, value_type: str
) -> Column:
    """Map each label in ``label_col`` to its entry in ``values``, or to null if it has none."""
    literals = (F.lit(part) for pair in values.items() for part in pair)
    return F.try_element_at(
        F.create_map(*literals).cast(f"map<string, {value_type}>"), F.col(label_col)
    )


class CharModelScorer:
    """Scores texts against every label's model inside a Spark task."""

    def __init__(self, models: list[list[Level]]):
        self._models = [
            [
                (
                    SortedHashIndex(grams),
                    np.append(probs, 0.0),
                    SortedHashIndex(contexts),
                    np.append(backoffs, 1.0),
                )
                for grams, probs, contexts, backoffs in levels
            ]
            for levels in models
        ]

    def cross_entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Return bits per character with shape (texts, labels). The end marker counts as a character."""
        entropies = np.empty((len(texts), len(self._models)))
        if not self._models:
            return entropies
        order = len(self._models[0])
        grams, gram_ids, offsets = _extract_ngrams(texts, order)
        queries = [
            (row_hashes(grams[:, start:]), row_hashes(grams[:, start:-1]))
            for start in reversed(range(order))
        ]
        for label_id, levels in enumerate(self._models):
            interpolated = 1 / (BOUNDARY + 1)
            for (gram_index, probs, context_index, backoffs), (
                gram_keys,
                context_keys,
            ) in zip(levels, queries):
                interpolated = (
                    probs.take(gram_index.find(gram_keys))
                    + backoffs.take(context_index.find(context_keys)) * interpolated
                )
            entropies[:, label_id] = -slice_sums(
                np.log2(interpolated).take(gram_ids), offsets
            ) / np.diff(offsets)
        return entropies
