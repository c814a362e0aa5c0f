"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.graphs import contract_to_stars
from tillwatch.operators.joins import join_lookup
from tillwatch.session import materialize

_EDGES_PER_FOREST = 1_000_000


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each component's ``root`` node and ``component_id`` (its minimum ``least_id``) to materialized ``nodes``.

    ``edges`` has two columns of ``node`` IDs. Each task reduces its edges to a spanning forest, both
    before and after materialization, so a dense component shuffles about one edge per node.
    """
    roots = contract_to_stars(
        _contract_edges(materialize(_contract_edges(edges)))
    ).toDF("node", "root")
    nodes_with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    return join_lookup(
        nodes_with_roots,
        nodes_with_roots.groupBy("root").agg(F.min("least_id").alias("component_id")),
        "root",
    )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of these edges and their roots. A root is the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (left, right), parents = node_indices.reshape(2, -1), np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    non_root = nodes != nodes[parents]
    return nodes[non_root], nodes[parents[non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    def build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return pa.record_batch(list(spanning_stars(*endpoints)), ["member", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _EDGES_PER_FOREST:
                yield build_forest(buffered)
                buffered = []
        if buffered:
            yield build_forest(buffered)

    return edges.mapInArrow(contract_partition, "member bigint, root bigint")
