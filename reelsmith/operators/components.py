"""Connected components of an edge table. Each iteration is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from reelsmith.runtime import materialize, allow_skew_join

# Approximate limit on the number of edges a task buffers in memory.
MAX_LOCAL_EDGES = 1_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _label_edge_nodes(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Label each node with the connected node that has the lowest hash (``lot``), using only the given edges."""
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    root = find_component_roots(
        *np.split(np.argsort(hash_order)[codes], 2), len(hashes)
    )
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {"node": nodes, "label": nodes.take(root), "lot": hashes[hash_order][root]}
    )


def _compute_local_labels(
    edges: DataFrame, seed: int, max_local_edges: int
) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_local_edges:
                yield _label_edge_nodes(buffer)
                buffer = []
        if buffer:
            yield _label_edge_nodes(buffer)

    id_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_lot", f"xxhash64({seed}, b) AS b_lot"
    )
    return hashed_edges.mapInArrow(
        label_partition, f"node {id_type}, label {id_type}, lot bigint"
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to a representative node, its ``component``.

    Each task contracts the subgraph in its partition. When tasks assign different labels to the same
    node, those labels are connected in the next, smaller graph. Labels are chosen by a seeded hash, so
    the graph shrinks by a constant factor per iteration even on long paths. Once the edge count is at
    most ``max_local_edges``, a single task labels the remaining graph.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings = []
    while edges.count() > max_local_edges:
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        labels = materialize(
            _compute_local_labels(symmetric_edges, len(mappings), max_local_edges),
            "labels",
        )
        mapping = allow_skew_join(
            labels.groupBy("node").agg(
                expr("min(struct(lot, label)).label AS component")
            )
        )
        mappings.append(mapping)
        contracted = (
            labels.join(mapping, "node")
            .filter("label != component")
            .selectExpr("label AS a", "component AS b")
        )
        edges = materialize(contracted.distinct(), "edges")

    final_labels = _compute_local_labels(
        edges.coalesce(1), len(mappings), max_local_edges
    )
    components = materialize(
        final_labels.selectExpr("node", "label AS component"), "components"
    )
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "outer"), "component", "left"
        )
        components = materialize(
            joined.selectExpr("node", "nvl(outer, component) AS component"),
            "components",
        )
    return allow_skew_join(components)


def assign_group_ids(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``group_id``, the smallest id in a member's component, and ``group_size`` to rows with a ``node``."""
    labeled = members.join(connected_components(edges), "node", "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "node")).drop("node"),
        "placed",
    )
    groups = labeled.groupBy("component").agg(
        F.min(id_column).alias("group_id"), count("*").alias("group_size")
    )
    return labeled.join(allow_skew_join(groups), "component").drop("component")
