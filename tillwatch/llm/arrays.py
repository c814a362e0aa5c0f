"""Small numpy tools for the work inside a task. ``bounds`` are the n + 1 offsets of n adjoining slices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Odd, so multiplying by it permutes the 64-bit numbers, and it stirs every bit into the top ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def slice_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each slice; zero for an empty one."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each row of unsigned numbers."""
    hashes = np.zeros(len(rows), np.uint64)
    for values in rows.T:
        hashes += values
        hashes *= HASH_MULTIPLIER
    return hashes


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` anew, so that no group is split. Groups must be of bounded size."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last = run_starts(keys)[-1]
        if last or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


class SortedHashIndex:
    """Finds many values at once in a sorted array of 64-bit hashes.

    A directory of the top bits leads to within a step or two of each value, in place of a binary search.
    """

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        sizes = np.bincount((hashes >> self._shift).view(np.int64), minlength=1 << bits)
        self._directory = (np.cumsum(sizes) - sizes).astype(np.int32)
        self._hashes = np.append(hashes, ~np.uint64(0))
        self.missing = len(hashes)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash, or ``missing``, which is one past the last."""
        places = self._directory.take((wanted >> self._shift).view(np.int64)).astype(
            np.int64
        )
        found = self._hashes.take(places)
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            places[behind] += 1
            found[behind] = self._hashes.take(places[behind])
            behind = behind[found[behind] < wanted[behind]]
        places[found != wanted] = self.missing
        return places
