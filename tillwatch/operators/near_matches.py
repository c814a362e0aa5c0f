"""Similarity join that finds all pairs of texts within edit distance 2 without comparing every pair.

Texts are joined on signatures, and every matching pair is guaranteed to share one. There are two kinds.

- **Segments.** Split the shorter text of a pair into five segments. Two edits affect at most two, so
  the other three also appear in the longer text: those before the first edit at the same offset,
  those after the second at the same offset from the end, and those in between shifted by at most
  one. Based on Li et al., "Pass-Join" (2011), with longer signatures.
- **Deletions.** In a large block, many short texts share three of their five segments, such as the
  names of people who share both given names. These texts use their deletion neighbourhood instead:
  every string obtained by at most two deletions (Bocek et al., "Fast Similarity Search in Large
  Dictionaries", 2007). This yields more signatures, but only texts within four edits become candidates.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.operators.joins import join_lookup
from tillwatch.session import materialize, get_shuffle_partitions, union_all

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 2000
_NUM_SEGMENTS = 5
# Longer texts produce too many deletion signatures, and their segments are long enough to be selective.
_SHORT_TEXT_LENGTH = 64


def _enumerate_alignments() -> list[tuple[int, int, int, int]]:
    """List each alignment as the two edited segments, the length difference, and the shift of the text between them."""
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
    ]


def _build_segment_signatures(
    texts: DataFrame, alignments: list[tuple[int, int, int, int]]
) -> DataFrame:
    def offset_expr(segment: str) -> str:
        return f"CAST(({segment}) * (size - longer_by) DIV {_NUM_SEGMENTS} AS INT)"

    prefix = f"substr(text, 1, {offset_expr('first')})"
    middle = f"substr(text, {offset_expr('first + 1')} + shift + 1, {offset_expr('second')} - {offset_expr('first + 1')})"
    suffix = f"substr(text, {offset_expr('second + 1')} + longer_by + 1)"
    alignment_structs = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        texts.selectExpr(
            "*",
            f"inline(array({alignment_structs})) AS (first, second, longer_by, shift)",
        )
        .filter("size >= longer_by")
        .selectExpr(
            "text_id",
            f"xxhash64(block, size - longer_by, first, second, {prefix}, {middle}, {suffix})",
        )
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash every variant of each text with up to two deletions. A position past the end deletes nothing."""
    variant_expr = "concat(left(text, first - 1), substr(text, first + 1, second - first - 1), substr(text, second + 1))"
    return (
        texts.selectExpr("*", "explode(sequence(1, size + 1)) AS first")
        .selectExpr(
            "*", "explode(sequence(first + 1, greatest(first, size) + 1)) AS second"
        )
        .selectExpr("text_id", f"xxhash64(block, {variant_expr})")
    )


def _join_on_signature(
    left_signatures: DataFrame, right_signatures: DataFrame
) -> DataFrame:
    """Return pairs of different texts that share a signature.

    Spark estimates the signatures to be no larger than the texts, so force a sort-merge join to avoid a broadcast.
    """
    return (
        left_signatures.toDF("one_id", "signature")
        .join(right_signatures.toDF("other_id", "signature").hint("merge"), "signature")
        .filter("one_id <> other_id")
        .selectExpr(
            "least(one_id, other_id) AS one_id",
            "greatest(one_id, other_id) AS other_id",
        )
    )


def _find_candidate_pairs(texts: DataFrame, large_block_threshold: int) -> DataFrame:
    """Return candidate pairs among the distinct ``texts``, including each text paired with itself."""
    blocks = texts.groupBy("block").agg(
        *to_columns(f"count(1) > {large_block_threshold} AS is_crowded")
    )
    # Repartition first, since each text is about to be exploded into many rows.
    texts = materialize(join_lookup(texts, blocks, "block")).repartition(
        get_shuffle_partitions(texts), "text_id"
    )
    segmented = texts.filter(
        f"NOT is_crowded OR size > {_SHORT_TEXT_LENGTH - MAX_EDITS}"
    )
    unshifted = [
        alignment for alignment in _enumerate_alignments() if alignment[2:] == (0, 0)
    ]
    deletion_signatures = _build_deletion_signatures(
        texts.filter(f"is_crowded AND size <= {_SHORT_TEXT_LENGTH}")
    )
    pairs = (
        _join_on_signature(
            _build_segment_signatures(segmented, _enumerate_alignments()),
            _build_segment_signatures(segmented, unshifted),
        ),
        _join_on_signature(deletion_signatures, deletion_signatures),
        texts.selectExpr("text_id AS one_id", "text_id AS other_id"),
    )
    return union_all(pairs).distinct()


def find_near_matches(
    df: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return all pairs of rows in the same ``block`` whose ``text`` values are within edit distance 2.

    ``id`` must be unique, and ``id``, ``block`` and ``text`` must be non-null. The result has structs
    ``a`` and ``b`` with all columns of the two rows (smaller id first) and the distance as ``edits``.
    ``large_block_threshold`` does not affect the result.
    """
    keyed = materialize(
        df.selectExpr("xxhash64(block, text) AS text_id", "struct(*) AS row")
    )
    texts = keyed.selectExpr(
        "text_id", "row.block", "row.text", "length(row.text) AS size"
    ).distinct()
    return (
        _find_candidate_pairs(texts, large_block_threshold)
        .join(keyed.toDF("one_id", "one"), "one_id")
        .join(keyed.toDF("other_id", "other"), "other_id")
        .filter("one.block = other.block AND (one_id <> other_id OR one.id < other.id)")
        .selectExpr(
            "IF(one.id < other.id, one, other) AS a",
            "IF(one.id < other.id, other, one) AS b",
            f"levenshtein(one.text, other.text, {MAX_EDITS}) AS edits",
        )
        .filter("edits >= 0")
    )
