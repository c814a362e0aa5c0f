"""Near-duplicate vector detection with random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

In each of several hash tables, a vector's bucket is given by its sign bits against random hyperplanes.
Candidate generation shuffles only a 256-bit sketch to those buckets. The full vector is sent only to the few
buckets where its sketch forms a new candidate pair, and is verified there by exact cosine similarity. Pairs never
leave the task that compares them: it returns each vector's link count and a spanning forest.
Vectors are hashed before any shuffle and identified by a digest afterwards; only candidate vectors are materialized.

Every table shuffles the sketches once, and coarse buckets need fewer tables. A bucket therefore holds thousands
of sketches, and its task applies LSH banding to their bits locally, which needs no further shuffle.

Three measures keep a large group of duplicates from causing quadratic work or task skew:

- Identical vectors are deduplicated and carry a count.
- Vectors within half the threshold angle of the same pivot are all linked, by the triangle inequality.
  Links within such a clique are just counted, and its members are compared only with non-members.
- Buckets that are still oversized are split into blocks, and each pair of blocks (a tile) is one unit of work.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import to_columns
from tillwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    run_starts,
    rebatch_by_group,
)
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
)
from tillwatch.llm.components import with_component_ids, spanning_stars
from tillwatch.llm.texts import unflatten_bytes, flatten_bytes
from tillwatch.operators.joins import broadcast_if_small, join_lookup
from tillwatch.session import materialize, union_all

# Sample size for pivot selection. Pivots only save comparisons; every vector is still hashed.
PIVOT_SAMPLE_SIZE = 2000

_MIN_SAMPLED_CLIQUE_SIZE = 4
_NO_CLIQUE = 0
_SKETCH_BITS = 256
_MAX_BAND_BITS = 16
# Shares of the false-negative budget for the tables, the bands and each of the two Hamming distance limits.
_TABLE_MISSES = 0.45
_BAND_MISSES = 0.35
_DISTANCE_MISSES = 0.1
_VECTORS_PER_BUCKET = 16_384
# Number of sketches that count as one vector when sizing a block.
_SKETCHES_PER_VECTOR = 16
_PAIRS_PER_BATCH = 1 << 14
_HASH_COLUMNS = {
    "length": "bigint",
    "signatures": "array<bigint>",
    "sketch": "binary",
    "clique": "bigint",
}

# ``array_contains`` returns null if an element is null, so such vectors are filtered out too.
_IS_VALID_VECTOR = """NOT array_contains(vector, float('NaN'))
    AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('Infinity'))"""

# A block id combines the clique id and the block's index within it. A bucket that is not oversized is one block.
_OWN_BLOCK = """IF(parts IS NULL, 0L,
    shiftleft(clique, 32) + pmod(xxhash64(node), filter(parts, part -> part.clique = clique)[0].blocks))"""
_PARTNER_BLOCKS = f"""IF(parts IS NULL, array(0L), flatten(transform(
    filter(parts, part -> part.clique != clique OR clique = {_NO_CLIQUE}),
    part -> sequence(shiftleft(part.clique, 32), shiftleft(part.clique, 32) + part.blocks - 1))))"""


@dataclass(frozen=True)
class Hyperplanes:
    tables: int
    bits: int
    band_bits: int
    sketch_distance: (
        int  # maximum Hamming distance between the sketches of a candidate pair
    )
    word_distance: int  # maximum Hamming distance over their last 64 bits, used as a cheap prefilter
    seed: int
    _normals: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    @staticmethod
    def sized_for(
        num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits for a bucket to fit in a task, and enough tables to reach ``recall`` at the threshold."""
        bits = max(math.ceil(math.log2(max(num_vectors, 1) / _VECTORS_PER_BUCKET)), 4)
        flip_prob = math.acos(threshold) / math.pi
        tables = math.ceil(
            math.log((1 - recall) * _TABLE_MISSES)
            / math.log1p(-((1 - flip_prob) ** bits))
        )
        miss_probs = {
            n: (1 - (1 - flip_prob) ** n) ** (_SKETCH_BITS // n)
            for n in range(1, _MAX_BAND_BITS + 1)
        }
        band_bits = max(
            n
            for n, miss_prob in miss_probs.items()
            if miss_prob <= (1 - recall) * _BAND_MISSES
        )
        max_distances = (
            _max_hamming_distance(n, flip_prob, (1 - recall) * _DISTANCE_MISSES)
            for n in (_SKETCH_BITS, 64)
        )
        return Hyperplanes(tables, bits, band_bits, *max_distances, seed)

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of sign bits per vector. Tables use consecutive slices; the sketch reuses the leading bits."""
        dim = unit_vectors.shape[1]
        if dim not in self._normals:
            self._normals.clear()
            shape = (dim, max(self.tables * self.bits, _SKETCH_BITS))
            self._normals[dim] = np.random.default_rng(
                [self.seed, dim]
            ).standard_normal(shape)
        return unit_vectors @ self._normals[dim] > 0

    def signatures(self, signs: np.ndarray) -> np.ndarray:
        """Return bucket signatures, with one row per vector and one column per table covered by ``signs``."""
        tables = min(self.tables, signs.shape[1] // self.bits)
        return signs[:, : tables * self.bits].reshape(len(signs), tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def bands(self, signs: np.ndarray) -> np.ndarray:
        """Return one row of keys per sketch band. Bands use strided bits because a bucket fixes adjacent ones."""
        bit_rows = signs.T[: _SKETCH_BITS - _SKETCH_BITS % self.band_bits].astype(
            np.uint16, order="C"
        )
        return sum(
            chunk << bit for bit, chunk in enumerate(np.split(bit_rows, self.band_bits))
        ).astype(np.int64)


def _max_hamming_distance(num_bits: int, flip_prob: float, tail_prob: float) -> int:
    """Return the Hamming distance exceeded with at most ``tail_prob`` when each bit differs with ``flip_prob``."""
    distances = range(num_bits, -1, -1)
    pmf = [
        math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
        for n in distances
    ]
    return distances[np.searchsorted(np.cumsum(pmf), tail_prob)]


def find_similar_vectors(
    df: DataFrame,
    vec_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
    keep: KeepColumns = ("vec_id",),
    threshold: float = 0.9,
    recall: float = 0.999,
    block_vectors: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link similar vectors and return each row's ``n_links`` (the number of other rows linked to it) and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Every link has a cosine similarity of at
    least ``threshold``, in double precision. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and
    vectors of different dimensions are never linked. Duplicate rows are linked to each other. Rows with null ids
    are linked too, but ``component_id`` is null only if the component has no other id.
    Empty input returns no rows. Other columns are ignored, and a result column replaces a kept one of the same name.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie strictly between 0 and 1")
    df = pack_columns(df, keep, id=to_column(vec_id), vector=to_column(vector))
    digest = F.struct(
        F.xxhash64("vector").alias("low"),
        F.xxhash64(F.size("vector"), "vector").alias("high"),
    )
    vectors = df.filter(_IS_VALID_VECTOR).select(digest.alias("digest"), "id", "vector")
    df = materialize(
        df.select(
            "kept", "id", F.when(F.expr(_IS_VALID_VECTOR), digest).alias("digest")
        )
    )
    # An approximate count is enough: the number of tables meets the recall for any resulting number of bits.
    count = df.select(F.approx_count_distinct("digest.low")).first()[0]
    planes = Hyperplanes.sized_for(count, threshold, recall, seed)
    hashed = _build_nodes(
        _hash_vectors(
            vectors, planes, _select_pivots(vectors, count, threshold), threshold
        )
    )
    nodes = hashed.select("node", "digest", "least_id", "copies")

    with_tables = hashed.selectExpr("*", f"sequence(0L, {planes.tables - 1}) AS tables")
    block_sketches = _SKETCHES_PER_VECTOR * block_vectors
    candidates = _map_tiles(
        with_tables,
        ["sketch"],
        block_sketches,
        partial(_find_candidates, planes),
        ["node", "table"],
    )
    candidates = materialize(
        candidates.groupBy("node").agg(F.collect_set("table").alias("tables"))
    )
    candidates = materialize(_with_vectors(candidates, hashed, vectors))
    verify = partial(_link_within_tile, planes, threshold)
    verified = _map_tiles(
        candidates,
        ["vector", "copies"],
        block_vectors,
        verify,
        ["node", "links", "root"],
    )
    links = materialize(union_all([verified, _link_within_cliques(hashed)]))
    components = with_component_ids(
        nodes, links.filter("node != root").select("node", "root")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    results = components.join(link_counts, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    joined = join_lookup(df, results, "digest", "left")
    joined = joined.selectExpr(
        "kept",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return unpack_columns(joined)


def _build_nodes(hashed: DataFrame) -> DataFrame:
    """Materialize one row per ``digest``, with a ``node`` id, row count (``copies``) and minimum id (``least_id``)."""
    hash_aggs = (F.first(name).alias(name) for name in _HASH_COLUMNS)
    nodes = hashed.groupBy("digest").agg(
        *to_columns("min(id) AS least_id", "count(1) AS copies"), *hash_aggs
    )
    # Materialize the ids before use so that a task retry cannot change them.
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``digest``. Duplicates are combined map-side, before the shuffle."""
    return vectors.groupBy("digest").agg(F.first("vector").alias("vector"))


def _with_vectors(
    candidates: DataFrame, hashed: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Join hashes and vectors to the materialized ``candidates``. If they fit a broadcast, no other vector is shuffled."""
    count = candidates.count()
    hashed = hashed.drop("sketch").join(
        broadcast_if_small(candidates.select("node"), count), "node", "left_semi"
    )
    vectors = _deduplicate_vectors(vectors).join(
        broadcast_if_small(hashed.select("digest"), count), "digest", "left_semi"
    )
    return (
        candidates.join(hashed, "node")
        .join(vectors, "digest")
        .drop("digest", "least_id")
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return equal-length vectors as L2-normalized rows. Scaling first avoids overflow and underflow when squaring."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _batch_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the rows grouped by vector dimension, in chunks that keep the matrices small."""
    dims = batch["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        group = batch.filter(dims == dim)
        for offset in range(0, len(group), PIVOT_SAMPLE_SIZE):
            yield int(dim), group.slice(offset, PIVOT_SAMPLE_SIZE)


def _clique_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _select_pivots(
    vectors: DataFrame, count: int, threshold: float
) -> list[np.ndarray]:
    """Return the centroids of the dense clusters that are large enough to appear in a sample."""
    sampled_df = _deduplicate_vectors(
        vectors.filter(
            F.pmod("digest.low", F.lit(max(count // PIVOT_SAMPLE_SIZE, 1))) == 0
        )
    )
    sample = (
        sampled_df.orderBy("digest").limit(PIVOT_SAMPLE_SIZE).select("vector").toArrow()
    )
    pivots = []
    for batch in sample.combine_chunks().to_batches():
        for _, chunk in _batch_by_dimension(batch):
            unit_vectors = _normalize_vectors(chunk["vector"])
            adjacency = unit_vectors @ unit_vectors.T >= threshold
            while (sizes := adjacency.sum(axis=1)).max() >= _MIN_SAMPLED_CLIQUE_SIZE:
                members = adjacency[sizes.argmax()].copy()
                centroid = unit_vectors[members].sum(axis=0)
                pivots.append(centroid / np.linalg.norm(centroid))
                adjacency[:, members] = False
    return pivots


def _hash_vectors(
    vectors: DataFrame, planes: Hyperplanes, pivots: list[np.ndarray], threshold: float
) -> DataFrame:
    """Replace each vector with its ``_HASH_COLUMNS``. ``clique`` is the 1-based index of the first nearby pivot."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, chunk in _batch_by_dimension(batch):
                unit_vectors = _normalize_vectors(chunk["vector"])
                offsets = np.arange(len(chunk) + 1)
                signs = planes.signs(unit_vectors)
                signatures = to_list_array(
                    planes.signatures(signs).ravel(), offsets * planes.tables
                )
                sketches = unflatten_bytes(
                    np.packbits(signs[:, :_SKETCH_BITS]), offsets * _SKETCH_BITS // 8
                )
                centroids = np.array(
                    [
                        pivot if len(pivot) == dim else np.zeros(dim)
                        for pivot in [(), *pivots]
                    ]
                )
                cliques = (
                    unit_vectors @ centroids.T >= _clique_cosine(threshold)
                ).argmax(axis=1)
                hash_arrays = [
                    np.full(len(chunk), dim),
                    signatures,
                    sketches.cast(pa.binary()),
                    cliques,
                ]
                yield pa.record_batch(
                    [chunk["digest"], chunk["id"], *hash_arrays],
                    ["digest", "id", *_HASH_COLUMNS],
                )

    columns = [*vectors.select("digest", "id").dtypes, *_HASH_COLUMNS.items()]
    return vectors.mapInArrow(
        hash_partition, ", ".join(f"{name} {dtype}" for name, dtype in columns)
    )


def _link_within_cliques(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(F.col("clique") != _NO_CLIQUE).select(
        "clique", "node", "copies"
    )
    cliques = members.groupBy("clique").agg(
        *to_columns("min(node) AS root", "sum(copies) AS size")
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    return members.join(cliques.hint("broadcast"), "clique").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _assign_tiles(
    hashed: DataFrame, payload: list[str], block_vectors: int
) -> DataFrame:
    """Replicate each row to every ``tile`` of its ``tables``. A tile is one block, or a pair of blocks from one bucket."""
    bucket = (
        "struct(table, signatures[CAST(table AS INT)] AS signature, length) AS bucket"
    )
    bucketed = hashed.selectExpr("*", "explode(tables) AS table").selectExpr(
        "node", "clique", "table", bucket, *payload
    )
    clique_counts = bucketed.groupBy("bucket", "clique").count()
    part_expr = (
        f"struct(clique, CAST(ceil(count / {block_vectors}) AS BIGINT) AS blocks)"
    )
    buckets = clique_counts.groupBy("bucket").agg(
        *to_columns(f"collect_list({part_expr}) AS parts", "sum(count) AS size")
    )
    oversized_buckets = materialize(
        buckets.filter(F.col("size") > block_vectors).drop("size")
    )

    blocked = join_lookup(bucketed, oversized_buckets, "bucket", "left")
    blocked = blocked.selectExpr(
        "*", f"{_OWN_BLOCK} AS own", f"explode({_PARTNER_BLOCKS}) AS partner"
    )
    tile = "xxhash64(bucket, least(own, partner), greatest(own, partner)) AS tile"
    side_flags = ["own != partner AS is_pair", "own > partner AS is_second"]
    return blocked.selectExpr(tile, *side_flags, "table", "node", "clique", *payload)


def _map_tiles(
    hashed: DataFrame,
    payload: list[str],
    block_vectors: int,
    tile_fn: Callable[[pa.RecordBatch], np.ndarray],
    output_columns: list[str],
) -> DataFrame:
    """Apply ``tile_fn`` to each tile. It must return one row of integers for each of the ``output_columns``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "tile"):
            (batch,) = table.combine_chunks().to_batches()
            bounds = pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)])
            results = np.concatenate(
                [tile_fn(batch.slice(start, end - start)) for start, end in bounds],
                axis=1,
            )
            yield pa.record_batch(list(results), output_columns)

    tiles = (
        _assign_tiles(hashed, payload, block_vectors)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_second")
    )
    return tiles.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_columns)
    )


def _find_candidates(planes: Hyperplanes, tile: pa.RecordBatch) -> np.ndarray:
    """Return each ``node`` whose sketch is close to another in the tile, along with the tile's ``table``."""
    sketches = flatten_bytes(tile["sketch"])[0].reshape(len(tile), -1)
    signs = np.unpackbits(sketches, axis=1)
    words = sketches.view(np.uint64).T.copy()
    signatures = planes.signatures(signs)
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_band_collisions(
        planes.bands(signs), _comparison_group_ids(tile)
    ):
        matches = np.flatnonzero(
            np.bitwise_count(words[-1].take(left) ^ words[-1].take(right))
            <= planes.word_distance
        )
        pairs = np.stack([left[matches], right[matches]])
        distances = np.bitwise_count(
            words.take(pairs[0], axis=1) ^ words.take(pairs[1], axis=1)
        ).sum(axis=0)
        if (is_close := distances <= planes.sketch_distance).any():
            is_candidate[
                _filter_first_collision(tile, pairs[:, is_close], signatures)
            ] = True
    return np.stack([tile["node"].to_numpy(), tile["table"].to_numpy()])[
        :, is_candidate
    ]


def _comparison_group_ids(tile: pa.RecordBatch) -> np.ndarray:
    """Return a group id per row. Rows in one group (same side of the tile, or same clique) need no comparison here."""
    if tile["is_pair"][0].as_py():
        return tile["is_second"].cast(pa.int64()).to_numpy()
    cliques = tile["clique"].to_numpy()
    return np.where(cliques == _NO_CLIQUE, np.arange(len(tile)), len(tile) + cliques)


def _iter_band_collisions(
    bands: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that collide in a band and have different ``group_ids``.

    Very similar rows collide in many bands, so fall back to yielding every cross-group pair once if that is cheaper.
    """

    def find_match_ranges(
        keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys << 32 | group_ids)
        keys, composite_keys = keys[order], keys[order] << 32 | group_ids[order]
        starts = np.searchsorted(composite_keys, composite_keys, "right")
        return order, starts, np.searchsorted(keys, keys, "right") - starts

    plans = [find_match_ranges(keys) for keys in bands], [
        find_match_ranges(np.zeros_like(group_ids))
    ]
    for order, starts, counts in min(
        plans, key=lambda plan: sum(counts.sum() for _, _, counts in plan)
    ):
        for start, stop in pairwise(
            [*run_starts(sizes_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH), len(order)]
        ):
            rows = slice(start, stop)
            yield np.repeat(order[rows], counts[rows]), order.take(
                concat_ranges(starts[rows], counts[rows])
            )


def _link_within_tile(
    planes: Hyperplanes, threshold: float, tile: pa.RecordBatch
) -> np.ndarray:
    """Return each linked ``node`` with its number of ``links`` and the ``root`` of its component within the tile."""
    vectors = _normalize_vectors(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = _filter_first_collision(
        tile,
        _find_similar_pairs(tile, vectors, threshold),
        planes.signatures(planes.signs(vectors)),
    )
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    members, member_roots = spanning_stars(left, right)
    roots = nodes.copy()
    roots[members] = nodes[member_roots]
    return np.stack([nodes, link_counts.astype(np.int64), roots])[:, link_counts > 0]


def _find_similar_pairs(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row index pairs from different comparison groups whose cosine similarity is at least ``threshold``."""
    split_index = tile["is_second"].false_count if tile["is_pair"][0].as_py() else None
    is_close = unit_vectors[:split_index] @ unit_vectors[split_index:].T >= threshold
    left, right = np.divmod(np.flatnonzero(is_close), max(is_close.shape[1], 1))
    right = right + (split_index or 0)
    group_ids = _comparison_group_ids(tile)
    return np.stack([left, right])[
        :, (left < right) & (group_ids[left] != group_ids[right])
    ]


def _filter_first_collision(
    tile: pa.RecordBatch, pairs: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Drop pairs that share a bucket in an earlier table, so that each pair is counted only once."""
    for earlier_signatures in signatures.T[: tile["table"][0].as_py()]:
        pairs = pairs[:, earlier_signatures[pairs[0]] != earlier_signatures[pairs[1]]]
    return pairs
