"""Graph algorithms on the bipartite person-work graph: breadth-first search (BFS) and PageRank.

Traversals go from person to work to person, so cost is linear in cast size rather than quadratic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from reelsmith.model import union_all
from reelsmith.operators.components import MAX_LOCAL_EDGES, connected_components
from reelsmith.runtime import (
    PARTITIONS_SETTING,
    materialize,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
    allow_skew_join,
)

# Nodes with more links than this are sharded across tasks to limit skew.
LINKS_PER_SHARD = 25_000

# BFS on a collaboration network rarely exceeds this depth.
EXPECTED_DEPTH = 10

_LEVEL_SCHEMA = "node bigint, distance int"


class _NodeSet(NamedTuple):
    """One side of the graph (people or works), with a ``node`` ID and ``degree`` per row."""

    nodes: DataFrame
    size: int
    links: int
    max_degree: int


def _index_nodes(links: DataFrame, side: str) -> _NodeSet:
    nodes = links.groupBy(side).agg(F.count("*").alias("degree"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()), side)
    return _NodeSet(
        nodes,
        *nodes.selectExpr(
            "count(*)", "nvl(sum(degree), 0)", "nvl(max(degree), 0)"
        ).first(),
    )


def _cache_directed_edges(
    links: DataFrame, source: str, target: str, shards_expr: str | None
) -> DataFrame:
    """Cache the edges in one direction, partitioned and sorted by the join keys."""
    edges = links.selectExpr(
        f"{source}.*", f"{target}.node AS target", f"{target}.degree AS target_degree"
    )
    join_keys = ["node"]
    if shards_expr:
        edges = edges.withColumn("shard", expr(f"pmod(hash(target), {shards_expr})"))
        join_keys = ["node", "shard"]
    num_partitions = get_shuffle_partitions(links.sparkSession)
    return (
        edges.drop("degree")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )


@contextmanager
def open_network(
    links: DataFrame, shard_links: int = LINKS_PER_SHARD
) -> Iterator[Network]:
    """Yield a network of distinct ``person``-``work`` links, cached so that traversals do not reshuffle them."""
    spark = links.sparkSession
    links = materialize(links, "links")
    people, works = run_concurrently(
        spark, (partial(_index_nodes, links, side) for side in ("person", "work"))
    )
    for side, nodes in (("person", people.nodes), ("work", works.nodes)):
        links = (
            links.join(nodes, side)
            .withColumn(side, struct("node", "degree"))
            .drop("node", "degree")
        )
    links = materialize(links, "numbered-links")

    shards_expr = (
        f"int(ceil(degree / {shard_links}))"
        if max(people.max_degree, works.max_degree) > shard_links
        else None
    )
    # Spark cannot coalesce small partitions in a join with cached data, so scale the partition count to the input.
    with session_settings(
        spark,
        {
            PARTITIONS_SETTING: min(
                get_shuffle_partitions(spark), 3 + people.links // shard_links
            )
        },
    ):
        cached_edges = _cache_directed_edges(
            links, "person", "work", shards_expr
        ), _cache_directed_edges(links, "work", "person", shards_expr)
        try:
            yield Network(people.nodes, people.size, links, *cached_edges, shards_expr)
        finally:
            for edges in cached_edges:
                edges.unpersist()


def _run_local_bfs(links: pd.DataFrame) -> pd.DataFrame:
    """Continue BFS in memory on a small component, starting from the nodes with a known distance."""
    works_by_person = defaultdict(list)
    people_by_work = defaultdict(list)
    for node, work in zip(links["node"], links["work"]):
        works_by_person[node].append(work)
        people_by_work[work].append(node)
    frontier = links.dropna().drop_duplicates("node")
    queue = list(zip(frontier["node"], frontier["distance"].astype(int)))
    visited = set(frontier["node"])
    for node, distance in queue:
        discovered = {
            neighbor
            for work in works_by_person[node]
            for neighbor in people_by_work.pop(work, ())
        } - visited
        visited |= discovered
        queue += [(neighbor, distance + 1) for neighbor in discovered]
    return pd.DataFrame(queue[len(frontier) :], columns=["node", "distance"])


@dataclass(frozen=True)
class Network:
    """Graph built by :func:`open_network`. Results are materialized and stay valid after the context exits."""

    people: DataFrame
    person_count: int
    links: DataFrame
    to_works: DataFrame
    to_people: DataFrame
    shards: str | None

    def _hop(self, nodes: DataFrame, edges: DataFrame) -> DataFrame:
        """Split each node's ``score`` evenly among its neighbors and sum the contributions per neighbor."""
        if self.shards:
            nodes = nodes.selectExpr(
                "*", f"explode(sequence(0, {self.shards} - 1)) AS shard"
            )
        return (
            edges.join(
                nodes.hint("merge"), ["node", "shard"] if self.shards else "node"
            )
            .groupBy(expr("target AS node"))
            .agg(
                expr("max(target_degree) AS degree"),
                expr("sum(score / degree) AS score"),
            )
        )

    def _step(self, people: DataFrame) -> DataFrame:
        return self._hop(self._hop(people, self.to_works), self.to_people)

    def _search_remainder(
        self, levels: DataFrame, distance: int, max_local_edges: int
    ) -> DataFrame | None:
        """Finish BFS with one task per remaining reachable component, or return None if any is too large."""
        remaining_edges = (
            self.links.selectExpr("person.node", "-1 - work.node AS work")
            .join(levels, "node", "left")
            .where(f"distance IS NULL OR distance = {distance}")
        )
        remaining_edges = materialize(remaining_edges, "unsearched")
        components = materialize(
            remaining_edges.join(
                connected_components(remaining_edges.toDF("a", "b", "distance")), "node"
            ),
            "branches",
        )
        reachable = components.groupBy("component").agg(
            F.count("*").alias("links"), F.count("distance").alias("entries")
        )
        reachable = reachable.where("entries > 0")
        if not reachable.where(f"links > {max_local_edges}").isEmpty():
            return None
        grouped_edges = allow_skew_join(
            components.join(allow_skew_join(reachable), "component", "left_semi")
        ).groupBy("component")
        return materialize(
            grouped_edges.applyInPandas(_run_local_bfs, _LEVEL_SCHEMA), "levels"
        )

    def distances(
        self, sources: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
    ) -> DataFrame:
        """Return the shortest ``distance``, in shared works, to each ``person`` reachable from the sources.

        BFS advances one level per job. Only long, sparse branches exceed ``EXPECTED_DEPTH`` levels,
        and those are then traversed in a single pass.
        """
        reached = self.people.join(sources, "person", "left_semi")
        levels, next_local_bfs_depth = [], EXPECTED_DEPTH
        for distance in count():
            frontier = materialize(reached.select("node", "degree"), "frontier")
            levels.append(frontier.selectExpr("node", f"{distance} AS distance"))
            if frontier.isEmpty():
                break
            # A step can only revisit the last two levels, so the anti-join skips older ones.
            neighbors = self._step(frontier.withColumn("score", lit(1.0)))
            reached = neighbors.join(union_all(levels[-2:]), "node", "left_anti")
            if distance == next_local_bfs_depth:
                levels = [materialize(union_all(levels[:-1]), "levels"), levels[-1]]
                next_local_bfs_depth = 2 * distance
                if (
                    remaining_levels := self._search_remainder(
                        union_all(levels), distance, max_local_edges
                    )
                ) is not None:
                    levels.append(remaining_levels)
                    break
        non_sources = self.people.join(
            union_all(levels).where("distance > 0"), "node"
        ).select("person", "distance")
        return non_sources.union(sources.selectExpr("person", "0"))

    def influence(
        self, iterations: int, damping: float, checkpoint_interval: int = 4
    ) -> DataFrame:
        """Return the PageRank ``score`` of each ``person`` after a fixed number of iterations. Scores sum to 1."""
        initial_score = 1 / max(self.person_count, 1)
        damped_score = lit((1 - damping) * initial_score) + col("score") * damping
        scores = self.people.select("node", "degree", lit(initial_score).alias("score"))
        for iteration in range(1, iterations + 1):
            scores = self._step(scores).withColumn("score", damped_score)
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
        return self.people.join(scores, "node").select("person", "score")
