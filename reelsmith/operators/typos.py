"""Fuzzy matching of strings at edit distance 1 (one insertion, deletion or substitution).

Two such strings become equal when a character is deleted from the longer one, or from both at the same
position. Each string is therefore keyed by all its single-character deletions, and strings are joined
only on keys that imply a single edit. Sharing a year, length or prefix alone never triggers a comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, lag, monotonically_increasing_id

from reelsmith.operators.components import assign_group_ids
from reelsmith.runtime import materialize, ensure_parallelism

MIN_SEGMENT_LENGTH = 64

_KEY_COLUMNS = ["key", "key_check"]


def _assign_text_ids(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``block`` and ``text``, and assign each pair a unique ``node`` id."""
    texts = rows.select("block", "text").distinct()
    return materialize(texts.withColumn("node", monotonically_increasing_id()), "texts")


def _build_deletion_keys(texts: DataFrame) -> DataFrame:
    """Build a 96-bit join key for each ``node`` and deletion position (``place``).

    Position 0 means no deletion, and represents the text as the shorter one of a pair.

    Long texts are split into segments, and the text outside each segment is hashed once per segment.
    This keeps the cost well below quadratic in the text length.
    """
    return (
        ensure_parallelism(texts)
        .selectExpr("*", "explode(array(0, 1)) AS lacking")
        .selectExpr("*", "length(text) + lacking AS size")
        .filter("size > 0")
        .selectExpr("*", f"greatest({MIN_SEGMENT_LENGTH}, int(sqrt(size))) AS stride")
        .selectExpr("*", "explode(sequence(0, size - 1, stride)) AS start")
        .selectExpr("*", "least(stride, size - start) AS width")
        .selectExpr(
            "node",
            "xxhash64(block, size, start, left(text, start), right(text, size - start - width)) AS outside",
            "substr(text, start + 1, width - lacking) AS segment",
            "if(lacking = 1, 0, width) AS last_place",
        )
        .selectExpr("*", "explode(sequence(least(last_place, 1), last_place)) AS place")
        .selectExpr(
            "*", "left(segment, place - 1) || substr(segment, place + 1) AS rest"
        )
        .selectExpr(
            "node",
            "place",
            "xxhash64(outside, rest) AS key",
            "hash(outside, rest) AS key_check",
        )
    )


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the distinct node pairs (``a``, ``b``) whose texts are in the same block and at edit distance 1."""
    deletion_keys = _build_deletion_keys(texts)
    return (
        deletion_keys.toDF("a", "a_place", *_KEY_COLUMNS)
        .join(
            deletion_keys.toDF("b", "b_place", *_KEY_COLUMNS).hint("merge"),
            _KEY_COLUMNS,
        )
        .filter("if(a_place = 0, b_place > 0, a_place = b_place AND a < b)")
        .select("a", "b")
        .distinct()
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as :func:`find_single_edit_pairs`.

    At most one edge is emitted per text and key.
    """
    key_window = (
        Window.partitionBy(*_KEY_COLUMNS)
        .orderBy("place", "node")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    neighbour_columns = {
        "first_place": first("place").over(key_window),
        "first_node": first("node").over(key_window),
        "last_place": lag("place").over(key_window.rowsBetween(-1, -1)),
        "last_node": lag("node").over(key_window.rowsBetween(-1, -1)),
    }
    target_node_sql = "CASE WHEN first_place = 0 THEN first_node WHEN last_place = place THEN last_node END"
    return (
        _build_deletion_keys(texts)
        .withColumns(neighbour_columns)
        .selectExpr("node AS a", f"{target_node_sql} AS b")
        .filter("a != b")
    )


def near_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return pairs of movies with the same known year whose lowercased titles are at edit distance 1."""
    movies_with_year = movies.selectExpr(
        "year_start AS block", "lower(title) AS text", "movie_id", "title"
    ).filter("block > 0")
    texts = _assign_text_ids(movies_with_year)
    movie_nodes = movies_with_year.join(texts, ["block", "text"]).selectExpr(
        "node", "struct(movie_id, title, block) AS movie"
    )
    return (
        find_single_edit_pairs(texts)
        .join(movie_nodes.toDF("a", "one"), "a")
        .join(movie_nodes.toDF("b", "other"), "b")
        .selectExpr("least(one, other) AS first", "greatest(one, other) AS second")
        .selectExpr(
            "first.movie_id AS first_id",
            "second.movie_id AS second_id",
            "first.title AS first_title",
            "second.title AS second_title",
            "first.block AS year_start",
        )
    )


def find_spelling_clusters(entities: DataFrame, id_column: str) -> DataFrame:
    """Cluster entities whose names are case variants or linked by a chain of single edits, omitting singletons."""
    normalized_names = entities.selectExpr(
        "0 AS block", "lower(name) AS text", id_column, "name"
    )
    texts = _assign_text_ids(normalized_names)
    entity_nodes = normalized_names.join(texts, ["block", "text"]).select(
        "node", id_column, "name"
    )
    return (
        assign_group_ids(entity_nodes, build_single_edit_edges(texts), id_column)
        .filter("group_size > 1")
        .selectExpr(
            id_column, "name", "group_id AS cluster_id", "group_size AS cluster_size"
        )
    )
