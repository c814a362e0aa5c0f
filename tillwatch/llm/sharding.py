"""Partition a corpus into shards of nearly equal byte size using a fixed number of virtual slots.

Each record is hashed to a slot, and a persisted, versioned map assigns slots to shards. Rebalancing
updates the map, so only records in reassigned slots change shard. Records are processed with built-in
functions only, and the map is computed from the total size of each slot.

Identical texts share a slot, and therefore a shard. The exception is a skewed text whose duplicates
exceed the target shard size: those records are salted by id to spread them across all slots.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.numbering import with_position
from tillwatch.session import materialize
from tillwatch.sources.files import FileSystemClient

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8
_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    owners: list[int]  # shard assigned to each slot
    spread_texts: list[int]  # hashes of skewed texts that are salted across slots

    def slot(self, record_id: Column, text_hash: Column) -> Column:
        return _slot(record_id, text_hash, len(self.owners), self.spread_texts)

    def shard(self, slot: Column) -> Column:
        return _json_literal(self.owners, "array<int>")[slot]


def assign_shards(
    docs: DataFrame,
    map_dir: str,
    num_shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
    record_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Compute each record's ``size``, ``virtual_slot``, ``shard``, ``position`` in the shard and ``map_version``.

    The first call writes version 1 of the slot map to ``map_dir``. Later calls load the latest version and
    reassign slots until shard sizes differ by at most ``tolerance`` times their mean, or no move improves the
    balance. A new version is written only if the map changed. Positions are contiguous from 0, in a
    pseudo-random order that is independent of the input partitioning.

    Null text is treated as empty, a null id is treated like any other id, and duplicate rows get consecutive
    positions. Texts are never split, so one larger than the target shard size produces an oversized shard.
    Empty input returns no rows. Only ``keep`` columns pass through; output columns override any of the same name.
    """
    if not 1 <= num_shards <= slots:
        raise ValueError("there must be at least one shard, and at least as many slots")
    previous_map = read_slot_map(docs.sparkSession, map_dir) or SlotMap(
        0, 0, [num_shards] * slots, []
    )
    if len(previous_map.owners) != slots:
        raise ValueError(
            f"the map in {map_dir} is fixed at {len(previous_map.owners)} slots"
        )
    size = F.octet_length(to_utf8_bytes(text)).cast("bigint") + RECORD_OVERHEAD
    records = materialize(
        pack_columns(
            docs,
            keep,
            id=to_column(record_id),
            text_hash=F.xxhash64(to_utf8_bytes(text)),
            size=size,
        )
    )

    skewed_hashes, slot_bytes = _compute_slot_sizes(
        records, slots, num_shards, previous_map.spread_texts
    )
    updated_fields = (
        num_shards,
        rebalance_slots(previous_map.owners, slot_bytes, num_shards, tolerance),
        skewed_hashes,
    )
    slot_map = previous_map
    if SlotMap(previous_map.version, *updated_fields) != previous_map:
        slot_map = SlotMap(previous_map.version + 1, *updated_fields)
        _write_slot_map(docs.sparkSession, map_dir, slot_map, slot_bytes)

    assigned_df = records.withColumn(
        "virtual_slot", slot_map.slot(F.col("id"), F.col("text_hash"))
    )
    assigned_df = assigned_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    assigned_df = with_position(
        assigned_df,
        "shard",
        F.pmod(F.xxhash64("id", "text_hash"), F.lit(slots)),
        "id",
        "text_hash",
    )
    return unpack_columns(
        assigned_df.drop("id", "text_hash").withColumn(
            "map_version", F.lit(slot_map.version)
        )
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    output_dir: str,
    record_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> None:
    """Write full rows to a new ``output_dir`` as Parquet, partitioned by ``shard``. Large shards span multiple tasks."""
    shard = slot_map.shard(
        slot_map.slot(to_column(record_id), F.xxhash64(to_utf8_bytes(text)))
    )
    docs.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read the given version of the slot map. By default, return the latest, or None if there is no map."""
    if version is None:
        version_dirs = [
            entry.name
            for entry in FileSystemClient(spark).entries(map_dir)
            if entry.name.startswith(_VERSION_PREFIX)
        ]
        if not version_dirs:
            return None
        version = max(int(name.removeprefix(_VERSION_PREFIX)) for name in version_dirs)
    row = spark.read.parquet(f"{map_dir}/{_VERSION_PREFIX}{version}").first()
    return SlotMap(version, row.shards, row.owners, row.spread_texts)


def rebalance_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Assign slots that have no valid shard, largest first, then move slots from larger to smaller shards."""
    owners, shard_bytes, shard_slots = (
        list(owners),
        [0] * num_shards,
        [set() for _ in range(num_shards)],
    )

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        shard_bytes[shard] += slot_bytes[slot]
        shard_slots[shard].add(slot)

    for slot in sorted(
        range(len(owners)),
        key=lambda slot: (owners[slot] >= num_shards, -slot_bytes[slot]),
    ):
        # Balance empty slots by slot count so that future records are also distributed evenly.
        loads = (
            shard_bytes if slot_bytes[slot] else [len(slots) for slots in shard_slots]
        )
        assign_slot(
            slot, owners[slot] if owners[slot] < num_shards else loads.index(min(loads))
        )

    allowed_gap = tolerance * sum(shard_bytes) / num_shards
    while True:
        target_shard = shard_bytes.index(min(shard_bytes))
        for source_shard in sorted(
            range(num_shards), key=shard_bytes.__getitem__, reverse=True
        ):
            gap = shard_bytes[source_shard] - shard_bytes[target_shard]
            if gap <= allowed_gap:
                return owners
            if movable_slots := [
                slot for slot in shard_slots[source_shard] if 0 < slot_bytes[slot] < gap
            ]:
                slot = min(
                    movable_slots,
                    key=lambda slot: (abs(2 * slot_bytes[slot] - gap), slot),
                )
                shard_slots[source_shard].remove(slot)
                shard_bytes[source_shard] -= slot_bytes[slot]
                assign_slot(slot, target_shard)
                break


def _compute_slot_sizes(
    records: DataFrame, slots: int, num_shards: int, skewed_hashes: list[int]
) -> tuple[list[int], list[int]]:
    """Return the text hashes to salt (fewer than ``num_shards`` can be new) and each slot's size in bytes."""
    slot = _slot(F.col("id"), F.col("text_hash"), slots, skewed_hashes)
    bytes_by_slot = dict(records.groupBy(slot).sum("size").collect())
    target_bytes = sum(bytes_by_slot.values()) / num_shards
    if oversized_slots := [
        slot_id for slot_id, size in bytes_by_slot.items() if size > target_bytes
    ]:
        candidates = records.filter(
            slot.isin(oversized_slots) & ~F.col("text_hash").isin(skewed_hashes)
        )
        text_sizes = candidates.groupBy("text_hash").agg(F.sum("size").alias("size"))
        if new_skewed_hashes := [
            row.text_hash
            for row in text_sizes.filter(F.col("size") > target_bytes).collect()
        ]:
            return _compute_slot_sizes(
                records, slots, num_shards, sorted(skewed_hashes + new_skewed_hashes)
            )
    return skewed_hashes, [bytes_by_slot.get(slot_id, 0) for slot_id in range(slots)]


def _slot(
    record_id: Column, text_hash: Column, slots: int, skewed_hashes: list[int]
) -> Column:
    key = F.when(
        text_hash.isin(skewed_hashes), F.xxhash64(text_hash, record_id)
    ).otherwise(text_hash)
    return F.pmod(key, F.lit(slots)).cast("int")


def _json_literal(values: list[int], data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _write_slot_map(
    spark: SparkSession, map_dir: str, slot_map: SlotMap, slot_bytes: list[int]
) -> None:
    """Write a slot map version atomically. Existing versions are never overwritten."""
    fs = FileSystemClient(spark)
    staging_path = fs.draft_in(map_dir)
    spark.range(1, numPartitions=1).select(
        F.lit(slot_map.shards).alias("shards"),
        _json_literal(slot_map.owners, "array<int>").alias("owners"),
        _json_literal(slot_bytes, "array<bigint>").alias("slot_bytes"),
        _json_literal(slot_map.spread_texts, "array<bigint>").alias("spread_texts"),
    ).write.parquet(staging_path)
    fs.move(staging_path, f"{map_dir}/{_VERSION_PREFIX}{slot_map.version}")
