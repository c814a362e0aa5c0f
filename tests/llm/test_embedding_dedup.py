import math

import numpy as np
import pytest

from tests.llm.support import (
    collect_sorted_by_id,
    min_connected_nodes,
    read_sorted_records,
)
from tillwatch.llm.embedding_dedup import Hyperplanes, find_similar_vectors
from tillwatch.llm.jobs import embedding_components
from tillwatch.session import create_small_df


def embeddings(spark, vectors, element_type="float"):
    return create_small_df(
        spark, enumerate(vectors), f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_similar_vectors(vectors):
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    return list(
        zip(
            adjacency.sum(axis=1) - 1,
            min_connected_nodes(len(unit_vectors), np.argwhere(np.triu(adjacency, 1))),
        )
    )


@pytest.mark.parametrize("block_vectors", [1024, 40, 8])
def test_matches_brute_force_on_duplicates_clusters_and_chain(spark, block_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(3, 24))
    angles = np.arange(12) * 0.4
    groups = [
        rng.normal(size=(200, 24)),
        np.repeat(centroids[:1], 100, axis=0),
        centroids[0] + 0.02 * rng.normal(size=(200, 24)),
        np.repeat(centroids[1] + 0.25 * rng.normal(size=(100, 24)), 2, axis=0),
        centroids[2] * np.array([[1e-20], [3], [1e20]]),
        np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 22)]),
    ]
    vectors = rng.permutation(np.concatenate(groups)).astype(np.float32).tolist()
    rows = collect_sorted_by_id(
        find_similar_vectors(
            embeddings(spark, vectors), recall=1 - 1e-7, block_vectors=block_vectors
        )
    )
    assert [row[1:] for row in rows] == brute_force_similar_vectors(vectors)


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9001] * 1000 + [0.8999] * 500:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    neighbor_counts = [
        row.n_links
        for row in collect_sorted_by_id(
            find_similar_vectors(embeddings(spark, vectors, "double"))
        )
    ]
    assert np.mean(neighbor_counts[:2000]) > 0.99
    assert max(neighbor_counts) == 1 and not any(neighbor_counts[2000:])


@pytest.mark.parametrize("corpus, most_tables", [(10**6, 16), (10**10, 170)])
def test_lsh_maintains_recall_on_large_corpus_with_few_tables(corpus, most_tables):
    planes = Hyperplanes.sized_for(corpus, 0.9, 0.999, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(2).normal(size=(5000, 64, 2))
    )[0].transpose(2, 0, 1)
    left = planes.signs(base)
    right = planes.signs(0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal)
    share_bucket = (planes.signatures(left) == planes.signatures(right)).any(axis=1)
    share_band = (planes.bands(left) == planes.bands(right)).any(axis=0)
    within_distance = (left != right)[:, :256].sum(axis=1) <= planes.sketch_distance
    within_distance &= (left != right)[:, 192:256].sum(axis=1) <= planes.word_distance
    assert (
        planes.tables <= most_tables
        and np.mean(share_bucket & share_band & within_distance) > 0.997
    )


def test_invalid_vectors_and_mismatched_dimensions_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    vectors = [
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-320, 0.0],
        [1.0],
        [1.0, 0.0, 0.0],
        *invalid_vectors,
    ]
    rows = collect_sorted_by_id(
        find_similar_vectors(embeddings(spark, vectors, "double"))
    )
    assert [row[1:] for row in rows] == [(2, 0)] * 3 + [
        (0, vec_id) for vec_id in range(3, len(vectors))
    ]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_non_positive_vectors_are_valid_unless_zero(spark, kind):
    vectors = [
        [-1.0, 0.0],
        [-2.0, -0.1],
        *[[-0.0, -0.0], [0.0, 0.0], [None, None], [-1.0, None]] * 2,
    ]
    rows = collect_sorted_by_id(find_similar_vectors(embeddings(spark, vectors, kind)))
    assert [row.n_links for row in rows] == [1, 1] + [0] * 8


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_by_id(embedding_components(spark, sample_dir))
    assert [row[1:3] for row in rows] == brute_force_similar_vectors(
        [row["embedding"] for row in read_sorted_records(sample_dir, "embeddings")]
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
