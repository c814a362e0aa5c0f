"""Benchmark contamination detection using Wu-Manber multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark's vocabulary. A shift table maps the last block of words in the current
window to how far the cursor can advance without missing a match. When the shift is zero, the block's
hash selects a bucket of candidate patterns, which are verified word by word.

The corpus is searched map-side. The benchmark is split by size into bounded chunks for broadcast,
and each chunk costs one scan of the corpus.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_list_array, concat_ranges, row_hashes, run_starts
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.texts import map_texts, split_words
from tillwatch.operators.joins import join_lookup
from tillwatch.session import materialize, union_all

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)

_BLOCK_WORDS = 2
_MAX_SLOT_BITS = 24
_WORDS_PER_CURSOR = 128
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MERGED_SPANS = f"""aggregate(array_sort(spans), CAST(array() AS {_SPANS_TYPE}), (merged, span) -> IF(
    span.start <= try_element_at(merged, -1).stop,
    array_append(slice(merged, 1, size(merged) - 1), named_struct(
        'start', element_at(merged, -1).start, 'stop', greatest(span.stop, element_at(merged, -1).stop))),
    array_append(merged, span)))"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
    item_id: ColumnOrName = "item_id",
    item_text: ColumnOrName = "text",
    window: int = 10,
    portion_bytes: int = 16_000_000,
) -> DataFrame:
    """Search each full text for any ``window`` consecutive words of a benchmark item, ignoring ASCII case.

    Items shorter than ``window`` are matched whole; empty and null items are skipped. The result has each
    text's ``n_words``, the disjoint ``spans`` of matched words (zero-based ``start``, exclusive ``stop``),
    the matched word count ``n_hit``, and the distinct matched ``item_ids``, sorted as strings.

    A null text is treated as empty. Items are deduplicated. An item with a null ID still produces spans
    but is omitted from ``item_ids``. The benchmark is broadcast in chunks of about ``portion_bytes``,
    which does not affect the results. Empty input returns no rows. Only ``keep`` columns are passed
    through, and result columns take precedence on a name collision.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        to_column(item_id).cast("string").alias("id"),
        to_utf8_bytes(item_text).alias("text"),
    )
    items = materialize(items.distinct())
    total_bytes = items.selectExpr(
        "coalesce(sum(length(text) + coalesce(length(id), 0)), 0)"
    ).first()[0]
    n_chunks = max(math.ceil(total_bytes / portion_bytes), 1)

    def match_chunk(texts: DataFrame, chunk_id: int) -> DataFrame:
        chunk_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_chunks)) == chunk_id
        )
        # Build the matcher once on the driver. Spark broadcasts it as part of the task closure.
        matcher = _BenchmarkChunkMatcher(chunk_items.toArrow(), window)
        schema = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
        return map_texts(texts, schema, lambda: matcher.search, block_bytes=4 << 20)

    texts = pack_columns(docs, keep, text=to_utf8_bytes(text))
    if n_chunks == 1:
        results = match_chunk(texts, 0)
    else:
        texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        extra_hits = (
            match_chunk(texts.drop("kept"), chunk_id).filter("size(spans) > 0")
            for chunk_id in range(1, n_chunks)
        )
        results = _merge_hits(
            match_chunk(texts, 0),
            union_all(materialize(hits.distinct()) for hits in extra_hits),
        )
    n_hit = (
        "aggregate(spans, 0L, (words, span) -> words + span.stop - span.start) AS n_hit"
    )
    item_ids = "array_sort(array_distinct(array_compact(item_ids))) AS item_ids"
    return unpack_columns(
        results.selectExpr("kept", "n_words", n_hit, "spans", item_ids)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: ColumnOrName | int
) -> DataFrame:
    """Return the unmodified rows for which ``find_contamination``, called with ``options``, finds no match.

    Full rows pass through the search, so no second scan or join is needed however many are dropped.
    """
    results = find_contamination(
        docs, benchmark, keep=[F.struct("*").alias("doc")], **options
    )
    return results.filter("n_hit = 0").select("doc.*")


def _merge_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge other chunks' ``hits`` into ``results``. ``hits`` must have at most one row per text and chunk."""
    hits_by_digest = hits.groupBy("digest").agg(
        F.collect_list(F.struct("spans", "item_ids")).alias("more")
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, F.flatten(f"more.{name}")), name)
        for name in ("spans", "item_ids")
    }
    return (
        join_lookup(results, hits_by_digest, "digest", "left")
        .withColumns(merged_cols)
        .withColumn("spans", F.expr(_MERGED_SPANS))
    )


class WuManber:
    """Wu-Manber matcher for fixed-length patterns in a sequence of unsigned integers.

    Patterns are windows of ``source``, stored as start offsets. Identical windows are deduplicated into one
    pattern; its slice of ``merged``, delimited by ``merged_bounds``, holds their indices in the input ``starts``.
    """

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int):
        self._source = source
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        self._bits = min(len(starts).bit_length() + 5, _MAX_SLOT_BITS)
        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        slots = self._slots(sliding_window_view(source, self._block))
        for offset in range(max_shift):
            self._shifts[slots[starts + offset]] = max_shift - 1 - offset

        keys = self._bucket_keys(sliding_window_view(source, length))[starts]
        order = np.argsort(keys)
        starts, is_new = starts[order], np.zeros(len(starts), bool)
        for offset in range(length):
            is_new[run_starts(source[starts + offset])] = True
        self._keys = keys[order[is_new]]
        self._starts = starts[is_new].astype(np.int32)
        self.merged = order.astype(np.int32)
        self.merged_bounds = np.flatnonzero(np.append(is_new, True))

    def occurrences(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match."""
        if len(sequence) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(sequence, self.length)
        starts = self._stops(windows)
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        candidate_ids = concat_ranges(bucket_starts, bucket_sizes)
        patterns = sliding_window_view(self._source, self.length)[
            self._starts[candidate_ids]
        ]
        is_match = (windows[starts] == patterns).all(axis=1)
        return starts[is_match], candidate_ids[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of visited windows with zero shift. The scan is vectorized with one cursor per segment."""
        cursors = np.arange(0, len(windows), _WORDS_PER_CURSOR)
        ends = np.minimum(cursors + _WORDS_PER_CURSOR, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return row_hashes(blocks) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with a prefix hash that narrows the candidates."""
        suffixes = windows[:, -self._block :]
        prefixes = windows[:, : -self._block]
        return self._slots(suffixes) << np.uint64(64 - self._bits) | row_hashes(
            prefixes
        ) >> np.uint64(self._bits)


class _BenchmarkChunkMatcher:
    """Matcher for one benchmark chunk. Each pattern length is searched separately so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), SEPARATORS)
        self._vocabulary = words.strings().unique()
        token_ids = self._codes(words.strings())
        word_counts = np.diff(words.text_bounds)
        pattern_lengths = np.minimum(word_counts, window)
        self._searches = []
        for length in np.unique(pattern_lengths[pattern_lengths > 0]):
            item_indices = np.flatnonzero(pattern_lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            matcher = WuManber(
                token_ids,
                concat_ranges(words.text_bounds[item_indices], window_counts),
                length,
            )
            self._searches.append(
                (matcher, np.repeat(item_indices.astype(np.int32), window_counts))
            )

    def _codes(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
            .view(np.uint32)
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = split_words(texts, SEPARATORS)
        # Append an out-of-vocabulary token to each text so that matches and spans cannot cross text boundaries.
        token_ids = np.insert(
            self._codes(words.strings()), words.text_bounds[1:], len(self._vocabulary)
        )
        text_range = np.arange(len(texts) + 1)
        text_offsets = words.text_bounds + text_range
        is_hit = np.zeros(len(token_ids), bool)
        matches = [np.empty((2, 0), np.int64)]
        for matcher, window_to_item in self._searches:
            starts, pattern_ids = matcher.occurrences(token_ids)
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            text_indices, pattern_ids = _distinct_pairs(
                np.searchsorted(text_offsets, starts, "right") - 1, pattern_ids
            )
            group_starts = matcher.merged_bounds[pattern_ids]
            group_sizes = matcher.merged_bounds[pattern_ids + 1] - group_starts
            matches.append(
                np.stack(
                    [
                        np.repeat(text_indices, group_sizes),
                        window_to_item[
                            matcher.merged[concat_ranges(group_starts, group_sizes)]
                        ],
                    ]
                )
            )
        text_indices, item_indices = _distinct_pairs(*np.concatenate(matches, axis=1))
        item_ids = to_list_array(
            self._ids.take(item_indices), np.searchsorted(text_indices, text_range)
        )
        return (
            np.diff(words.text_bounds),
            _build_hit_spans(is_hit, text_offsets),
            item_ids,
        )


def _build_hit_spans(is_hit: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    starts, stops = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        ),
        span_offsets,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
