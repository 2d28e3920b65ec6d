"""Test shard balance, slot assignment and edge cuts."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from reelsmith.llm.sharding import (
    assign_shards,
    link_equal_texts,
    link_shared_paragraphs,
    write_shards,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, make_docs, make_df, prose

LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def check_shard_assignments(sharded_df, num_shards):
    """Assert that shards are balanced and slots are contiguous from zero, then return a doc_id-to-shard mapping."""
    assignments = sharded_df.select("doc_id", "shard", "slot").collect()
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(assignments)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {row.doc_id: row.shard for row in assignments}


def test_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(4)
    links = [(a, rng.randrange(a % 12, 480, 12)) for a in range(480) for _ in range(3)]
    docs = make_docs(spark, [""] * 480)
    links_df = make_df(spark, LINK_SCHEMA, [*links, (1, None), (2, 999)])
    before, after = (
        check_shard_assignments(assign_shards(docs, links_df, 4, iterations), 4)
        for iterations in (0, 8)
    )
    assert sum(after[a] != after[b] for a, b in links) < 0.6 * sum(
        before[a] != before[b] for a, b in links
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    texts = (
        [f"copy {n % 20}" for n in range(130)]
        + [None, ""] * 100
        + [f"single {n}" for n in range(273)]
    )
    results = []
    for num_partitions in (1, 4):
        docs = make_docs(spark, texts, num_partitions)
        results.append(
            check_shard_assignments(assign_shards(docs, link_equal_texts(docs), 6), 6)
        )
    assert results[0] == results[1] and len(results[0]) == len(texts)
    assert all(results[0][n] == results[0][n % 20] for n in range(130))
    assert max(Counter(results[0][n] for n in range(130, 330)).values()) > 55


def test_rows_with_null_or_duplicate_ids_get_unique_slots(spark):
    records = (
        [(None, f"unnamed {n % 7}") for n in range(40)]
        + [(1, "again")] * 3
        + [(1, "other")]
    )
    records += [(n, f"single {n}") for n in range(2, 60)]
    results = []
    for num_partitions in (1, 4):
        sharded_df = assign_shards(
            make_df(spark, DOCUMENT_SCHEMA, records, num_partitions),
            make_df(spark, LINK_SCHEMA, [(2, 1)]),
            4,
        )
        shard_by_doc_id = check_shard_assignments(sharded_df, 4)
        results.append(
            Counter(sharded_df.select("doc_id", "text", "shard", "slot").collect())
        )
        assert {row.shard for row in results[-1] if row.doc_id == 1} == {
            shard_by_doc_id[2]
        }
    assert results[0] == results[1] and Counter(
        row[:2] for row in results[0]
    ) == Counter(records)


def test_salting_high_degree_node_preserves_shard_assignments(spark, settings):
    docs = make_docs(spark, [""] * 90)
    links_df = make_df(
        spark, LINK_SCHEMA, [*((n, 0) for n in range(1, 30)), (40, 41), (42, 999)]
    )
    results = []
    for num_partitions in (1, 16):
        settings("spark.sql.shuffle.partitions", num_partitions)
        results.append(check_shard_assignments(assign_shards(docs, links_df, 2), 2))
    assert results[0] == results[1] and len({results[0][n] for n in range(30)}) == 1


def test_only_long_shared_lines_create_links(spark):
    shared_paragraph = prose("shared", 60)
    docs = make_docs(
        spark,
        [
            f"menu\n{shared_paragraph}",
            f"{shared_paragraph}\n{prose(1, 60)}",
            f"menu\n{prose(2, 60)}",
            None,
        ],
    )
    assert list(map(tuple, link_shared_paragraphs(docs).collect())) == [(1, 0)]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_docs(spark, ["text"] * 50), make_df(spark, LINK_SCHEMA, []), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))
