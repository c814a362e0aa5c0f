"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits,
has a tree of contexts: the previous byte, the previous two bytes, and so on. A node averages its own
Krichevsky-Trofimov (KT) estimate with the product of its children, which weights each depth by how
well it compresses the training texts.

The trees stay distributed. Spark counts the n-grams (a byte with its full context) and partitions
them by branch, meaning the most recent context bytes. A branch spans three levels, so it holds at
most 256^3 n-grams regardless of corpus size. Only the levels above the branches, with contexts of
at most two bytes, are broadcast.

An n-gram is packed into an integer, with the predicted byte most significant and the oldest context
byte least significant. A node key replaces the predicted byte with a leading one followed by the
bits decided so far. Its parent is ``node >> 8``.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import run_starts, rebatch_by_group
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.corpus_tables import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    Lookup,
    count_keys,
    sum_over_texts,
)
from tillwatch.llm.model_files import SavedModel, raise_if_exists, save_model
from tillwatch.llm.texts import Words, pad_sequences, map_distinct
from tillwatch.session import materialize

MAX_DEPTH = 5
# Padding byte before and after every text. It never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF
_END_TOKEN = 0
_MODEL_KIND = "context trees"
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 256))]
)


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
    depth: int = MAX_DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    save_to: str | None = None,
) -> DataFrame:
    """Train a model on the rows where ``learn_from`` is true (all rows by default) and score every text in full.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each word is followed by one space, and
    each text by an end marker. The model uses ``depth`` bytes of context and is frozen during scoring.

    - ``score``: the log10 probability of the text. ``bits_per_byte``: its code length divided by ``n_bytes``.
    - ``base_score``: the log10 probability under a unigram baseline with add-one smoothing. The text has
      ``n_tokens`` tokens (words and the end marker), of which ``n_known`` occur among the
      ``train_tokens`` training tokens. Words are identified by a 64-bit hash.

    A null text is treated as empty and has only the end marker. A null ``learn_from`` is treated as false.
    Training rows are not deduplicated. With no training data, every byte costs eight bits.
    ``save_to`` is a new directory in which to save all training counts for ``score_by_model``.
    Empty input returns no rows. Only ``keep`` columns are passed through, and result columns take
    precedence on a name collision.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")
    raise_if_exists(docs.sparkSession, save_to)
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts = pack_columns(docs, keep, text=to_utf8_bytes(text), learn=is_train)
    grams, tokens = (
        materialize(count_keys(texts, extractor))
        for extractor in (partial(_extract_ngrams, depth=depth), _hash_tokens)
    )
    if save_to:
        train_grams, train_tokens = (
            counts.filter("learned > 0").drop("seen") for counts in (grams, tokens)
        )
        settings = {"depth": depth}
        save_model(
            docs.sparkSession,
            save_to,
            _MODEL_KIND,
            settings,
            grams=train_grams,
            tokens=train_tokens,
        )
    return _compute_scores(texts, grams, tokens, depth, max_broadcast_keys)


def score_by_model(
    docs: DataFrame,
    model_path: str,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score texts as ``score_texts`` does, using the counts it saved at ``model_path`` without further training."""
    saved_model = SavedModel(docs.sparkSession, model_path, _MODEL_KIND)
    texts = pack_columns(docs, keep, text=to_utf8_bytes(text), learn=F.lit(False))
    depth = saved_model.settings["depth"]

    def build_counts(extractor: KeyExtractor, table_name: str) -> DataFrame:
        return materialize(count_keys(texts, extractor, saved_model.table(table_name)))

    grams = build_counts(partial(_extract_ngrams, depth=depth), "grams")
    tokens = build_counts(_hash_tokens, "tokens")
    return _compute_scores(texts, grams, tokens, depth, max_broadcast_keys)


def _compute_scores(
    texts: DataFrame,
    grams: DataFrame,
    tokens: DataFrame,
    depth: int,
    max_broadcast_keys: int,
) -> DataFrame:
    """Score ``texts`` using materialized n-gram and token counts, which must cover every key in ``texts``.

    Keys with ``seen = 0`` contribute to the model but are never looked up.
    """
    grams = materialize(code_lengths(grams, depth).filter("seen > 0"))
    n_train_tokens, vocab_size = tokens.selectExpr(
        "coalesce(sum(learned), 0)", "count_if(learned > 0)"
    ).first()
    tokens = tokens.selectExpr(
        "*", "log10(learned + 1) AS log_count", "CAST(learned > 0 AS DOUBLE) AS known"
    )

    lookups = [
        Lookup("n_bytes", partial(_extract_ngrams, depth=depth), grams, ["bits"]),
        Lookup(
            "n_tokens", _hash_tokens, tokens.filter("seen > 0"), ["log_count", "known"]
        ),
    ]
    scores = sum_over_texts(
        texts.drop("learn"), lookups, max_broadcast_keys
    ).selectExpr(
        "kept",
        "n_tokens",
        "CAST(known AS BIGINT) AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        f"log_count - n_tokens * log10({n_train_tokens + vocab_size + 1}) AS base_score",
        "-bits * log10(2) AS score",
        "n_bytes",
        "bits / n_bytes AS bits_per_byte",
    )
    return unpack_columns(scores)


def _hash_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes = map_distinct(words.strings(), xxhash.xxh3_64_intdigest, np.uint64).view(
        np.int64
    )
    offsets = words.text_bounds
    return np.insert(hashes, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))


def _extract_ngrams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.word_bounds[words.text_bounds]
    padded, is_valid = pad_sequences(words.spaced, offsets, depth, _BOUNDARY_BYTE)
    packed_windows = np.ndarray(
        len(is_valid), "<i8", padded.tobytes() + bytes(8), strides=1
    )
    return (packed_windows & (256 ** (depth + 1) - 1))[is_valid], offsets + np.arange(
        len(offsets)
    )


def code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``key`` and ``seen`` from materialized ``counts``, with each predicted byte's code length in ``bits``."""
    branch_depth = max(depth - 2, 1)
    height = depth - branch_depth
    branch_key = F.shiftright("key", 8 * height).bitwiseAND(256**branch_depth - 1)
    partitioned_counts = (
        counts.withColumn("branch", branch_key)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )

    def aggregate_branches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams in rebatch_by_group(batches, "branch"):
            for leaves, _, _ in _iter_bit_decisions(grams, depth):
                nodes, bit_counts, log_children = _aggregate_children(
                    _build_levels(leaves, height)[-1]
                )
                yield pa.record_batch(
                    [nodes, *bit_counts.T, log_children],
                    ["node", "zeros", "ones", "log_children"],
                )

    totals = partitioned_counts.mapInArrow(
        aggregate_branches,
        "node bigint, zeros double, ones double, log_children double",
    )
    totals = (
        totals.groupBy("node")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, log_children = (column.to_numpy() for column in totals.columns)
    top_levels = _build_levels(
        _build_weighted_level(nodes, np.stack([zeros, ones], axis=1), log_children),
        branch_depth - 1,
    )
    top_levels_bc = counts.sparkSession.sparkContext.broadcast(
        [tuple(level) for level in top_levels]
    )

    def compute_code_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        upper_levels = [_Level(*level) for level in top_levels_bc.value]
        for grams in rebatch_by_group(batches, "branch"):
            bits = np.zeros(len(grams))
            for leaves, leaf_indices, outcomes in _iter_bit_decisions(grams, depth):
                bits -= np.log2(
                    _weighted_probabilities(
                        _build_levels(leaves, height) + upper_levels
                    )[leaf_indices, outcomes]
                )
            yield from grams.select(["key", "seen"]).append_column(
                "bits", pa.array(bits)
            ).to_batches()

    return partitioned_counts.mapInArrow(
        compute_code_lengths, "key bigint, seen bigint, bits double"
    )


class _Level(NamedTuple):
    """The context-tree nodes at one depth, sorted by key."""

    nodes: np.ndarray
    tallies: np.ndarray  # training counts of zero and one bits
    log_weighted: np.ndarray  # log weighted probability of the node's training bits
    own_share: (
        np.ndarray
    )  # posterior weight of the node's KT estimate relative to its children


def _iter_bit_decisions(
    grams: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray]]:
    """For each bit of the predicted byte, yield the leaf level and every n-gram's leaf index and bit value."""
    keys = grams["key"].to_numpy()
    train_counts = grams["learned"].to_numpy()
    prefixed_byte = 256 | keys >> 8 * depth
    context = keys & (256**depth - 1)
    for bit_pos in reversed(range(8)):
        nodes, leaf_indices = np.unique(
            (prefixed_byte >> bit_pos + 1) << 8 * depth | context, return_inverse=True
        )
        outcomes = prefixed_byte >> bit_pos & 1
        bit_counts = np.bincount(
            2 * leaf_indices + outcomes, train_counts, 2 * len(nodes)
        ).reshape(-1, 2)
        yield _Level(
            nodes, bit_counts, _log_kt_estimate(bit_counts), np.ones(len(nodes))
        ), leaf_indices, outcomes


def _build_levels(base_level: _Level, height: int) -> list[_Level]:
    levels = [base_level]
    for _ in range(height):
        levels.append(_build_weighted_level(*_aggregate_children(levels[-1])))
    return levels


def _aggregate_children(children: _Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent nodes, their bit counts, and the sum of each parent's child log probabilities."""
    starts = run_starts(children.nodes >> 8)
    bit_counts, log_children = (
        np.add.reduceat(values, starts)
        for values in (children.tallies, children.log_weighted)
    )
    return children.nodes[starts] >> 8, bit_counts, log_children


def _build_weighted_level(
    nodes: np.ndarray, bit_counts: np.ndarray, log_children: np.ndarray
) -> _Level:
    log_kt = _log_kt_estimate(bit_counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return _Level(nodes, bit_counts, log_sum - math.log(2), np.exp(log_kt - log_sum))


def _weighted_probabilities(levels: list[_Level]) -> np.ndarray:
    """Return the probabilities of a zero and a one at each leaf, mixing the estimates along its path to the root."""
    path_nodes, probs = levels[0].nodes, 0.5
    for level in levels:
        indices = np.searchsorted(level.nodes, path_nodes)
        bit_counts = level.tallies.take(indices, axis=0)
        weight = level.own_share.take(indices)[:, None]
        probs = (
            weight * (bit_counts + 0.5) / (bit_counts[:, :1] + bit_counts[:, 1:] + 1)
            + (1 - weight) * probs
        )
        path_nodes = path_nodes >> 8
    return probs


def _log_kt_estimate(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = bit_counts.T
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5, using a lookup table for small values and Stirling's series otherwise."""
    result = _LOG_GAMMA_OF_HALVES.take((2 * values).astype(np.int64), mode="clip")
    is_large = 2 * values >= len(_LOG_GAMMA_OF_HALVES)
    x = values[is_large]
    result[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result
