"""Tests that salted lookup joins spread a skewed key across partitions and match broadcast join results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reelsmith.llm import lookups
from tests.llm.test_odd_rows import (
    CASES,
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def without_broadcasts(monkeypatch, settings):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


def test_skewed_key_is_spread_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", 60)
    df = spark.range(9000, numPartitions=40).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = (
        df.filter("key != 1")
        .groupBy("key")
        .agg(count("*").alias("load"), F.max("id").alias("last"))
    )

    result = (
        lookups.join_lookup_table(df, lookup_df, "key")
        .select("id", "last", spark_partition_id().alias("task"))
        .collect()
    )
    expected = [(n, 8997 if n % 3 == 0 else None if n == 1 else n) for n in range(9000)]
    assert sorted(row[:2] for row in result) == expected
    assert max(Counter(row.task for row in result).values()) < 900


@pytest.mark.parametrize("case", ["near duplicates", "quality rules", "mixing"])
def test_salting_does_not_change_operator_results(spark, case):
    operator, expression, expected = CASES[case]
    result = (
        operator(make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS))
        .selectExpr("doc_id", expression)
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (row[0], value) for row, value in zip(EDGE_CASE_ROWS, expected)
    )
