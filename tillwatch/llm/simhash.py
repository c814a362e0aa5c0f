"""SimHash near-duplicate detection with an anchor-point join (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

The anchors are the codewords of a Hamming code, which has covering radius one: every point has exactly
one home anchor at most one bit away. Each fingerprint is replicated to every anchor within that radius
plus the distance threshold. These include the home anchors of all its neighbours, so comparing the
replicas at each anchor with the fingerprints whose home it is finds every matching pair.

Fingerprints are XOR-folded to the code length, which never increases Hamming distance; comparisons use
all 64 bits. Five parity bits give 2²⁶ anchors, of which 156 lie within three bits. Six give 2⁵⁷ and 652,
and are used once five would leave hundreds of fingerprints per home anchor. Both find the same pairs.

Fingerprints are deduplicated first, and each has a bounded number of possible neighbours, so even a
very large group of duplicates cannot cause a hot join key or a quadratic number of pairs.
"""

from collections import defaultdict
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import sizes_to_offsets, concat_ranges, slice_sums
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.components import with_component_ids
from tillwatch.llm.selection import filter_by_keys, row_key
from tillwatch.llm.texts import map_texts, split_words
from tillwatch.operators.joins import join_lookup
from tillwatch.session import materialize, create_small_df

SEED = 42
COVERING_RADIUS = 1
# Each extra bit increases replication about sevenfold. This limit also bounds the broadcast table of flip masks.
MAX_DISTANCE = 3
_FIVE_PARITY_BITS_LIMIT = 256 * 2**26


def find_near_duplicates(
    docs: DataFrame,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Compute each full text's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more
    than half of the shingles' XXH64 hashes, so ties give zero. Fingerprints are connected if they differ
    in at most ``max_distance`` bits. ``root`` is the smallest fingerprint in the component.

    A text with fewer than ``shingle_words`` words is a single shingle. Null text, or text with no words, has
    fingerprint zero and is matched normally. Duplicate rows are all retained in the same component. Rows with
    null ids are matched too, but ``component_id`` is null only if every id in the component is null.
    Empty input returns no rows. Only ``keep`` columns pass through; output columns override any of the same name.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance is from 0 to {MAX_DISTANCE}"
        )
    texts = pack_columns(docs, keep, id=to_column(doc_id), text=to_utf8_bytes(text))
    fingerprints = materialize(
        map_texts(
            texts,
            "node bigint",
            lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("least_id")))
    parity_bits = 5 if nodes.count() <= _FIVE_PARITY_BITS_LIMIT else 6
    components = with_component_ids(
        nodes, find_close_pairs(nodes.select("node"), max_distance, parity_bits)
    )
    clustered_df = join_lookup(fingerprints, components, "node")
    return unpack_columns(
        clustered_df.selectExpr("kept", "node AS fingerprint", "component_id", "root")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    **options: int,
) -> DataFrame:
    """Keep one unmodified row per component found by ``find_near_duplicates`` with the given ``options``.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    key = row_key(doc_id, text)
    clustered_df = find_near_duplicates(
        docs, doc_id, text, [key, to_column(doc_id).alias("id")], **options
    )
    clustered_df = materialize(
        clustered_df.selectExpr("row_key", "root", "id <=> component_id AS is_first")
    )
    ties_df = (
        clustered_df.filter("is_first")
        .groupBy("root")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("rows"))
    )
    ties_df = materialize(ties_df.filter("rows > 1"))
    flagged_df = join_lookup(
        clustered_df, ties_df.select("root", "rows"), "root", "left"
    )
    deduplicated_df = filter_by_keys(
        docs, key, flagged_df.filter("NOT is_first OR rows > 1"), "left_anti"
    )
    if ties_df.isEmpty():
        return deduplicated_df
    tie_winners_df = filter_by_keys(docs, key, ties_df, "left_semi").select(
        F.struct("*").alias("doc"), key
    )
    return deduplicated_df.union(
        tie_winners_df.dropDuplicates(["row_key"]).select("doc.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    word_bytes, word_offsets, text_offsets = split_words(texts)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word_idx = concat_ranges(text_offsets[:-1], shingle_counts)
    end_offsets = (
        word_offsets[
            first_word_idx
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    data = word_bytes.tobytes()
    spans = zip(memoryview(word_offsets[first_word_idx]), memoryview(end_offsets))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:end], SEED) for start, end in spans),
        np.uint64,
        len(first_word_idx),
    )
    hashes = hashes.view(np.int64)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * slice_sums(hashes >> bit & 1, shingle_offsets) > shingle_counts
        ).astype(np.int64) << bit
    return [fingerprints]


def find_close_pairs(
    nodes: DataFrame, max_distance: int, parity_bits: int
) -> DataFrame:
    """Given distinct fingerprints in ``node``, return each pair within ``max_distance`` bits exactly once."""
    code_length = 2**parity_bits - 1
    chunks = (
        F.shiftrightunsigned("node", shift) for shift in range(0, 64, code_length)
    )
    points = nodes.withColumn(
        "point", reduce(Column.bitwiseXOR, chunks).bitwiseAND(2**code_length - 1)
    )
    points = points.withColumn("syndrome", _syndrome(F.col("point"), parity_bits))
    points = points.withColumn(
        "home", F.expr("IF(syndrome = 0, point, point ^ shiftleft(1L, syndrome - 1))")
    )

    flip_masks = _build_flip_masks(
        nodes.sparkSession, code_length, COVERING_RADIUS + max_distance
    )
    probe_df = points.join(flip_masks.hint("broadcast"), "syndrome").select(
        "*", F.explode("flips").alias("flip")
    )
    probe_df = probe_df.selectExpr("point ^ flip AS anchor", "node AS visitor", "home")
    # A pair matches at both of its home anchors. Keep only the greater one to avoid duplicates.
    probe_df = probe_df.filter("anchor >= home").selectExpr(
        "anchor", "visitor", "anchor = home AS is_home"
    )
    build_df = points.selectExpr("home AS anchor", "node AS resident")
    candidate_pairs = probe_df.join(build_df.hint("shuffle_hash"), "anchor").filter(
        "NOT is_home OR visitor < resident"
    )
    return candidate_pairs.filter(
        f"bit_count(visitor ^ resident) <= {max_distance}"
    ).select("visitor", "resident")


def _syndrome(point: Column, parity_bits: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is zero for codewords."""
    syndrome = F.lit(0)
    for parity_bit in range(parity_bits):
        parity_mask = sum(
            1 << position - 1
            for position in range(1, 2**parity_bits)
            if position >> parity_bit & 1
        )
        syndrome += F.bit_count(point.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    return syndrome


def _build_flip_masks(spark: SparkSession, code_length: int, radius: int) -> DataFrame:
    """For each syndrome, build the XOR masks of at most ``radius`` set bits that map its points to anchors."""
    masks_by_syndrome = defaultdict(list)
    for weight in range(radius + 1):
        for positions in combinations(range(1, code_length + 1), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    return create_small_df(
        spark, masks_by_syndrome.items(), "syndrome int, flips array<bigint>"
    )
