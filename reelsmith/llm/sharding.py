"""Co-locate linked documents in equal-sized shards by balanced label propagation (Ugander and Backstrom, WSDM 2013).

Propagation shuffles only ids. Linked documents start in equal-sized ranges and then move towards their
neighbours, subject to quotas. Unlinked documents fill each shard's remaining capacity at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelsmith.llm.columns import (
    fingerprint,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.llm.lookups import join_lookup_table
from reelsmith.llm.ranks import number_rows
from reelsmith.operators.ranges import range_index
from reelsmith.runtime import (
    broadcast_if_small,
    materialize,
    materialize_result,
    get_shuffle_partitions,
)

# Propagation stops after an iteration that moves at most this fraction of the linked documents.
CONVERGENCE_THRESHOLD = 0.0001


@dataclass(frozen=True)
class _Graph:
    """Edges from ``node`` to ``neighbour``, and the number of ``salts`` for each hub.

    A hub has more edges than an average shuffle partition, so the partition count bounds the hub broadcast.
    """

    edges: DataFrame
    hubs: DataFrame

    def joined(self, join_key: str, node_attrs: DataFrame) -> _Graph:
        """Join a table with one row per node to the ``join_key`` endpoint of the edges, salting hubs to avoid skew."""

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_salt_counts = df.join(
                broadcast(self.hubs.toDF(join_key, "salts")), join_key, "left"
            )
            return with_salt_counts.withColumn("salt", expr(salt_sql)).drop("salts")

        salted_edges = add_salt(
            self.edges, "pmod(xxhash64(node, neighbour), nvl(salts, 1))"
        )
        salted_attrs = add_salt(node_attrs, "explode(sequence(0, nvl(salts, 1) - 1))")
        return _Graph(
            salted_edges.join(salted_attrs, [join_key, "salt"]).drop("salt"), self.hubs
        )


def link_by_keys(docs: DataFrame, keys: Column) -> DataFrame:
    """Link documents that share a string in the array ``keys``, as a star from each id ``a`` to the smallest, ``b``."""
    members = docs.select(
        col("doc_id").alias("a"), explode(transform(keys, fingerprint)).alias("key")
    )
    members = materialize(members, "members")
    hubs = (
        members.groupBy("key")
        .agg(F.min("a").alias("b"), F.count("*").alias("load"))
        .filter("load > 1")
    )
    return (
        join_lookup_table(members, materialize(hubs, "hubs"), "key")
        .filter("a != b")
        .select("a", "b")
    )


def link_equal_texts(docs: DataFrame) -> DataFrame:
    """Link documents with identical text, treating null as empty."""
    return link_by_keys(docs, array(text_or_empty()))


def link_shared_paragraphs(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Link documents that share a line of at least ``min_bytes`` bytes."""
    return link_by_keys(
        docs,
        F.filter(
            split(text_or_empty(), "\n"), lambda line: octet_length(line) >= min_bytes
        ),
    )


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _distribute_nodes(nodes: DataFrame, shard_sizes: list[int]) -> DataFrame:
    """Assign nodes to shards of the given sizes, ordered by the sort key ``lot``."""
    upper_bounds = [total - 1 for total in accumulate(shard_sizes)]
    numbered = number_rows(materialize(nodes, "nodes"), [], "lot", "node")
    return numbered.select("node", range_index("number", upper_bounds).alias("shard"))


def _build_sort_key(prefix: Column) -> Column:
    """Build the sort key ``lot`` from the low 40 bits of ``prefix``, with a node hash as the tie-breaker."""
    return (shiftleft(prefix, 24) + shiftrightunsigned(xxhash64("node"), 40)).alias(
        "lot"
    )


def _propose_moves(graph: _Graph, assignments: DataFrame, iteration: int) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in ``home``. Larger gains sort first by ``lot``."""
    votes = graph.joined(
        "neighbour", assignments.toDF("neighbour", "shard")
    ).edges.selectExpr("node", "shard", "1 AS vote")
    votes = votes.union(assignments.withColumn("vote", lit(0))).groupBy("node", "shard")
    votes = votes.agg(
        F.sum("vote").alias("votes"), (F.min("vote") == 0).alias("at_home")
    )
    score = struct("votes", xxhash64(lit(iteration), "shard").alias("draw"), "shard")
    current_score = when(col("at_home"), score)
    node_scores = votes.groupBy("node").agg(
        F.max(score).alias("best"), F.max(current_score).alias("own")
    )
    return node_scores.filter("best.votes > own.votes").select(
        "node",
        col("own.shard").alias("home"),
        col("best.shard").alias("target"),
        _build_sort_key(col("own.votes") - col("best.votes")),
    )


def _drop_conflicting_moves(proposals: DataFrame, graph: _Graph) -> DataFrame:
    """Drop a move if a neighbour is leaving its target shard for a larger gain, to prevent oscillation."""
    neighbour_moves = proposals.selectExpr(
        "node AS neighbour", "home AS vacated", "lot AS rival"
    )
    conflicts = (
        graph.joined("node", proposals)
        .joined("neighbour", neighbour_moves)
        .edges.filter("vacated = target AND rival < lot")
    )
    return proposals.join(conflicts.select("node").distinct(), "node", "left_anti")


def _allocate_move_quotas(
    demand: dict[tuple[int, int], int], free_slots: list[int]
) -> dict[tuple[int, int], int]:
    """Return move quotas per shard pair: balanced swaps plus what ``free_slots`` allows. Mutates ``free_slots``."""
    quotas = {}
    for (source, target), requested in sorted(demand.items()):
        swaps = min(requested, demand.get((target, source), 0))
        extra = min(requested - swaps, free_slots[target])
        free_slots[target] -= extra
        free_slots[source] += extra
        if swaps + extra:
            quotas[source, target] = swaps + extra
    return quotas


def _select_moves_within_quotas(
    proposals: DataFrame, quotas: dict[tuple[int, int], int]
) -> DataFrame:
    """Select the highest-gain moves for each shard pair, up to its quota."""
    quota_table = pa.Table.from_pylist(
        [{"home": a, "target": b, "quota": quota} for (a, b), quota in quotas.items()]
    )
    ranked = number_rows(proposals, ["home", "target"], "lot", "node")
    ranked = ranked.join(
        broadcast(proposals.sparkSession.createDataFrame(quota_table)),
        ["home", "target"],
    )
    return ranked.filter("number < quota")


def _propagate_shard_labels(
    graph: _Graph,
    assignments: DataFrame,
    free_slots: list[int],
    max_iterations: int,
    tolerance: float,
) -> DataFrame:
    """Reassign nodes until at most ``tolerance`` move per iteration. The driver collects one count per shard pair."""
    for iteration in range(max_iterations):
        proposals = materialize(_propose_moves(graph, assignments, iteration), "wishes")
        if proposals.isEmpty():
            break
        proposals = materialize(_drop_conflicting_moves(proposals, graph), "wishes")
        demand = {
            (source, target): count
            for source, target, count in proposals.groupBy("home", "target")
            .count()
            .collect()
        }
        quotas = _allocate_move_quotas(demand, free_slots)
        if quotas:
            moves = (
                proposals
                if quotas == demand
                else _select_moves_within_quotas(proposals, quotas)
            )
            with_targets = assignments.join(
                moves.select("node", "target"), "node", "left"
            )
            assignments = materialize(
                with_targets.selectExpr("node", "nvl(target, shard) AS shard"), "placed"
            )
        if sum(quotas.values()) <= tolerance:
            break
    return assignments


def _build_node_key(doc_id: str, occurrence: str = "0L") -> Column:
    return expr(f"named_struct('id', {doc_id}, 'repeat', {occurrence})")


def _assign_node_keys(docs: DataFrame) -> DataFrame:
    """Stash the input columns and add a unique ``node`` key: the id and the row number within that id."""
    df = stash_columns(docs, first=_build_node_key("doc_id"))
    duplicate_ids = materialize(
        df.groupBy("first").count().filter("count > 1").select("first"), "reused"
    )
    if duplicate_ids.isEmpty():
        return df.withColumnRenamed("first", "node")

    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = df.join(duplicate_ids, "first", "left_semi").withColumn(
        "node", monotonically_increasing_id()
    )
    row_hash = xxhash64(struct(*df.columns).cast("string"))
    duplicates = number_rows(
        materialize(duplicates.select("*", _build_sort_key(row_hash)), "sharing"),
        ["first"],
        "lot",
        "node",
    )
    duplicates = duplicates.withColumn(
        "first", _build_node_key("first.id", "number")
    ).select(df.columns)
    return (
        df.join(duplicate_ids, "first", "left_anti")
        .unionByName(duplicates)
        .withColumnRenamed("first", "node")
    )


def _build_link_graph(nodes: DataFrame, links: DataFrame) -> _Graph:
    """Build bidirectional edges for links between existing ids, and between an id's first row and its duplicates."""
    duplicate_links = nodes.filter("node.repeat > 0 AND node.id IS NOT NULL").select(
        "node", _build_node_key("node.id")
    )
    pairs = (
        links.filter("a != b")
        .select(_build_node_key("a"), _build_node_key("b"))
        .union(duplicate_links)
        .toDF("a", "b")
    )
    bidirectional_sql = "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    edges = materialize(pairs.selectExpr(bidirectional_sql).distinct(), "pairs")

    partition_size = edges.count() // get_shuffle_partitions(nodes.sparkSession) + 1
    hubs = materialize(
        edges.groupBy("node")
        .agg(ceil(F.count("*") / partition_size).alias("salts"))
        .filter("salts > 1"),
        "hubs",
    )
    subgraph = (
        _Graph(edges, hubs)
        .joined("node", nodes)
        .joined("neighbour", nodes.toDF("neighbour"))
    )
    return _Graph(materialize(subgraph.edges, "edges"), hubs)


def _partition_graph(
    nodes: DataFrame, links: DataFrame, num_shards: int, max_iterations: int
) -> DataFrame:
    nodes = materialize(nodes.select("node"), "nodes")
    graph = _build_link_graph(nodes, links)

    # Sort nodes with the same smallest neighbour together initially, which saves the first few iterations.
    linked = graph.edges.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("hub")
    )
    shard_sizes = _split_evenly(linked.count(), num_shards)
    free_slots = [
        capacity - size
        for capacity, size in zip(_split_evenly(nodes.count(), num_shards), shard_sizes)
    ]
    assignments = materialize(
        _distribute_nodes(
            linked.select("node", _build_sort_key(xxhash64("hub"))), shard_sizes
        ),
        "placed",
    )
    assignments = _propagate_shard_labels(
        graph,
        assignments,
        free_slots,
        max_iterations,
        CONVERGENCE_THRESHOLD * sum(shard_sizes),
    )

    unlinked = nodes.join(assignments, "node", "left_anti").withColumn(
        "lot", xxhash64("node")
    )
    assignments = assignments.union(_distribute_nodes(unlinked, free_slots)).withColumn(
        "lot", xxhash64(lit("slot"), "node")
    )
    return number_rows(
        materialize(assignments, "placed"), ["shard"], "lot", "node"
    ).select("node", "shard", "number")


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int = 24, max_iterations: int = 10
) -> DataFrame:
    """Add a zero-based ``shard`` and a shuffled, gapless ``slot`` within it, keeping few ``links`` across shards.

    Shard row counts differ by at most one, so a connected component larger than a shard is split.
    Ties are broken by hash, and the result does not depend on partitioning. Every row gets its own slot,
    including duplicates. Rows that share a non-null ``doc_id`` count as linked. Links (``a``, ``b``) are
    undirected and deduplicated, and those to null or missing ids are ignored. No text column is required.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    nodes = _assign_node_keys(docs)
    assignments = materialize_result(
        docs.sparkSession,
        "places",
        lambda: _partition_graph(nodes, links, num_shards, max_iterations),
    )
    return restore_columns(
        nodes.join(assignments.toDF("node", "shard", "slot"), "node"),
        docs,
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
