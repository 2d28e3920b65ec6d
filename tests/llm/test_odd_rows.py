"""Test every operator and stage on nulls, empty and very long texts, duplicate rows, column conflicts and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from reelsmith.llm.decontamination import find_contamination
from reelsmith.llm.importance import resample
from reelsmith.llm.mixing import add_tokens_and_topics, mix_to_targets
from reelsmith.llm.near_duplicates import classify_near_duplicates
from reelsmith.llm.personal_data import find_personal_data
from reelsmith.llm.quality_rules import apply_quality_rules
from reelsmith.llm.repeats import remove_repeats
from reelsmith.llm.sharding import assign_shards, link_equal_texts
from reelsmith.llm.url_filter import apply_url_rules
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    LABEL_SCHEMA,
    make_arrow_table,
    make_df,
    prose,
)

ITEM = prose("item", 20)
# The email address is synthetic.
DUPLICATED_ROW = (3, f"{prose(3, 120)} ann@example.org {ITEM}", "en", "web")
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    DUPLICATED_ROW,
    DUPLICATED_ROW,
    (3, prose("same id", 120), "en", "web"),
    (None, prose("no id", 120), None, "web"),
    (-(2**63), prose("long", 150_000), "de", "books"),
]
# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "key print data value count id node group cell spans items scores KEPT selected topic Shard a.b _given0".split()
CONFLICTING_COLUMNS += "load salt salts lot repeat number".split()


def judge_as_urls(docs):
    rules = docs.sparkSession.sql(
        "SELECT 'web' AS host, '/' AS path, 'block' AS verdict"
    )
    return apply_url_rules(
        docs.withColumn("url", concat(lit("http://"), "source", lit("/"), "text")),
        rules,
    )


# Each case is (operator, SQL expression over its output, expected values for EDGE_CASE_ROWS).
CASES = {
    "personal data": (find_personal_data, "size(personal_data)", [0, 0, 1, 1, 0, 0, 0]),
    "near duplicates": (
        classify_near_duplicates,
        "class_id",
        [1, 1, 3, 3, 3, None, -(2**63)],
    ),
    "resampling": (
        lambda docs: resample(docs, docs, 1.0),
        "int(selected)",
        [0, 0, 1, 1, 1, 1, 1],
    ),
    "urls": (judge_as_urls, "int(verdict = 'block')", [0, 0, 1, 1, 1, 1, 0]),
    "repeats": (remove_repeats, "size(removed_spans)", [0, 0, 1, 1, 0, 0, 0]),
    "quality rules": (apply_quality_rules, "int(kept)", [0, 0, 1, 1, 1, 1, 1]),
    "contamination": (
        lambda docs: find_contamination(
            docs, make_df(docs.sparkSession, ITEM_SCHEMA, [(1, ITEM), (None, None)])
        ),
        "size(benchmark_items)",
        [0, 0, 1, 1, 0, 0, 0],
    ),
    "shards": (
        lambda docs: assign_shards(docs, link_equal_texts(docs)),
        "int(shard < 7) + slot",
        [1] * 7,
    ),
    "mixing": (
        lambda docs: mix_to_targets(
            add_tokens_and_topics(docs), {"source": 1.0, "lang": 1.0}, 1.0
        ),
        "int(sampled)",
        [0, 0, 1, 1, 1, 1, 1],
    ),
}


def make_docs_with_conflicting_columns(spark, records):
    return make_df(spark, DOCUMENT_SCHEMA, records).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("side")
    pq.write_table(
        make_arrow_table(ITEM_SCHEMA, [(1, ITEM), (1, ITEM), (2, None)]),
        table_dir / "benchmark.parquet",
    )
    labels = [(3, 1, None), (3, 1, None), (1, None, 0), (None, 0, 1)]
    pq.write_table(make_arrow_table(LABEL_SCHEMA, labels), table_dir / "labels.parquet")
    return str(table_dir)


@pytest.mark.parametrize("case", CASES)
def test_operator_handles_edge_case_rows(spark, case):
    operator, expression, expected = CASES[case]
    result_df = operator(make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS))
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    passthrough_columns = [
        f"`{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in ("kept", "selected", "topic", "shard")
    ]
    actual = result_df.selectExpr(
        *DOCUMENT_SCHEMA.names, expression, *passthrough_columns
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, value, *["mine"] * len(passthrough_columns))
        for row, value in zip(EDGE_CASE_ROWS, expected)
    )


@pytest.mark.parametrize("case", CASES)
def test_operator_handles_empty_table(spark, case):
    operator, expression, _ = CASES[case]
    assert (
        operator(make_df(spark, DOCUMENT_SCHEMA, [])).selectExpr(expression).collect()
        == []
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [2, 3, 4, 5, 6]),
        ("near_dedup", [0, 2, 4, 5, 6]),
        ("decontamination", [0, 1, 4, 5, 6]),
        ("source_mixing", None),
        ("sharding", range(7)),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, side_tables, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs, side_tables)
    if name == "sharding":
        result_df = result_df.drop("shard", "slot")
        docs = docs.drop("shard")
    assert result_df.dtypes == docs.dtypes
    actual = result_df.collect()
    assert {value for row in actual for value in row[4:]} == {"mine"}
    row_counts = Counter(row[:4] for row in actual)
    if kept is None:
        assert row_counts <= Counter(EDGE_CASE_ROWS[2:]) and row_counts[
            DUPLICATED_ROW
        ] in (0, 2)
    else:
        assert row_counts == Counter(EDGE_CASE_ROWS[i] for i in kept)
    assert (
        stage(
            spark, make_docs_with_conflicting_columns(spark, []), side_tables
        ).collect()
        == []
    )
