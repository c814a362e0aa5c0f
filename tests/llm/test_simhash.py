import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    min_connected_nodes,
    generate_text,
    read_sorted_records,
    tokenize_words,
)
from tillwatch.llm.components import with_component_ids
from tillwatch.llm.jobs import simhash_components
from tillwatch.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.session import create_small_df


def fingerprint(text) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance, parity_bits", [(2, 5), (2, 6), (3, 4), (1, 3)])
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, distance, parity_bits
):
    rng = random.Random(parity_bits)
    fingerprints = [
        0,
        2**64 - 1,
        1 | 1 << 31,
        1 << 63 | 1,
        *(rng.getrandbits(64) for _ in range(20)),
    ]
    while len(fingerprints) < 900:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    fingerprints = sorted(set(fingerprints))
    nodes = create_small_df(
        spark, [[value - (value >> 63 << 64)] for value in fingerprints], "node bigint"
    )
    actual = [
        sorted(node % 2**64 for node in pair)
        for pair in find_close_pairs(nodes, distance, parity_bits).collect()
    ]
    assert sorted(actual) == [
        [fingerprints[a], fingerprints[b]]
        for a, b in brute_force_close_pairs(fingerprints, distance)
    ]


def test_matches_brute_force_on_edge_cases_and_large_near_duplicate_cluster(spark):
    base_text = generate_text(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *(f"{base_text} {generate_text(seed, 3)}" for seed in range(60)),
        generate_text(1, 300_000),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    rows = collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == min_connected_nodes(
        len(texts), brute_force_close_pairs(fingerprints, 2)
    )
    assert len({row.component_id for row in rows}) < len(set(fingerprints))


def test_job_matches_brute_force(spark, sample_dir):
    fingerprints = [
        fingerprint(doc["text"]) for doc in read_sorted_records(sample_dir, "documents")
    ]
    expected = zip(
        map("{:016x}".format, fingerprints),
        min_connected_nodes(
            len(fingerprints), brute_force_close_pairs(fingerprints, 2)
        ),
    )
    assert [
        row[1:] for row in collect_sorted_by_id(simhash_components(spark, sample_dir))
    ] == list(expected)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c, d = (generate_text(seed, 30) for seed in range(4))
    rows = [
        (5, a),
        (2, a),
        (None, a),
        (3, b),
        (3, b),
        (3, b.upper()),
        (3, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id bigint, text string")
    ).collect()
    actual = [(row.doc_id, row.text and row.text.lower()) for row in deduplicated_rows]
    assert len(actual) == 5 and set(actual) == {
        (2, a),
        (3, b),
        (3, c),
        (None, d),
        (8, None),
    }


def test_long_chain_across_partitions_forms_one_component(spark):
    node_ids = random.Random(0).sample(range(2000), 2000)
    edges = create_small_df(
        spark, zip(node_ids, node_ids[1:]), "one bigint, other bigint"
    ).repartition(8)
    nodes = spark.range(2001).selectExpr("id AS node", "5000 - id AS least_id")
    component_sizes = with_component_ids(nodes, edges).groupBy("component_id").count()
    assert dict(component_sizes.collect()) == {3001: 2000, 3000: 1}
