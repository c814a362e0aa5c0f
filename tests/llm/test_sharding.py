import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_records,
)
from tillwatch.llm.jobs import balanced_shards
from tillwatch.llm.sharding import (
    assign_shards,
    rebalance_slots,
    read_slot_map,
    write_shards,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 5 + seed % 40) for seed in range(1500)),
]


def get_shard_sizes(rows) -> list[int]:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return [totals[shard] for shard in range(len(totals))]


def assert_contiguous_positions(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_job_balances_bytes_and_colocates_identical_texts(spark, sample_dir):
    texts = [
        doc["text"].encode() for doc in read_sorted_records(sample_dir, "documents")
    ]
    rows = collect_sorted_by_id(balanced_shards(spark, sample_dir))
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 24 and max(sizes) < 1.02 * min(sizes)
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    assert_contiguous_positions(rows, "slot")


def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark, tmp_path):
    rows = collect_sorted_by_id(
        assign_shards(
            documents(spark, TEXTS + [generate_text(0, 30)] * 800), str(tmp_path), 8
        )
    )
    assert max(get_shard_sizes(rows)) < 1.02 * min(get_shard_sizes(rows))
    assert len(read_slot_map(spark, str(tmp_path)).spread_texts) == 1
    assert_contiguous_positions(rows, "position")


def test_oversized_text_is_not_split_and_other_shards_are_balanced(spark, tmp_path):
    rows = collect_sorted_by_id(
        assign_shards(documents(spark, ["é" * 1_000_000, *TEXTS]), str(tmp_path), 5)
    )
    assert [row.size for row in rows[:3]] == [2_000_008, 8, 8]
    *other_sizes, max_size = sorted(get_shard_sizes(rows))
    assert (
        max_size < 2_002_000
        and len(other_sizes) == 4
        and max(other_sizes) < 1.02 * min(other_sizes)
    )


def test_rebalancing_updates_slot_map_with_limited_data_movement(spark, tmp_path):
    map_dir = str(tmp_path / "map")
    initial = collect_sorted_by_id(assign_shards(documents(spark, TEXTS), map_dir, 8))
    assert (
        collect_sorted_by_id(
            assign_shards(documents(spark, TEXTS, partitions=7), map_dir, 8)
        )
        == initial
    )
    rebalanced = collect_sorted_by_id(
        assign_shards(documents(spark, TEXTS), map_dir, 9)
    )
    assert (initial[0].map_version, rebalanced[0].map_version) == (1, 2)
    assert [row.virtual_slot for row in rebalanced] == [
        row.virtual_slot for row in initial
    ]
    assert max(get_shard_sizes(rebalanced)) < 1.02 * min(get_shard_sizes(rebalanced))
    assert sum(
        new.size for old, new in zip(initial, rebalanced) if old.shard != new.shard
    ) < 0.13 * sum(get_shard_sizes(rebalanced))

    write_shards(
        documents(spark, TEXTS),
        read_slot_map(spark, map_dir, version=1),
        str(tmp_path / "shards"),
    )
    written = collect_sorted_by_id(spark.read.parquet(str(tmp_path / "shards")))
    assert [(row.text, row.shard) for row in written] == [
        (text, row.shard) for text, row in zip(TEXTS, initial)
    ]
    with pytest.raises(ValueError, match="fixed at 4096"):
        assign_shards(documents(spark, TEXTS), map_dir, 9, slots=512)


def test_scaling_down_moves_only_slots_of_removed_shard():
    assert rebalance_slots([0, 1, 2, 2], [10, 10, 5, 5], 2, 0.01) == [0, 1, 0, 1]


def test_oversized_slot_does_not_prevent_balancing_other_shards():
    assert rebalance_slots([0, 1, 1, 1, 1], [100, 3, 3, 3, 3], 3, 0.01) == [
        0,
        2,
        2,
        1,
        1,
    ]


def test_empty_slots_are_distributed_evenly():
    assert Counter(rebalance_slots([4] * 16, [0] * 16, 4, 0.01)) == {
        0: 4,
        1: 4,
        2: 4,
        3: 4,
    }
