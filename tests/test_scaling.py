"""Test the scalability of query plans and runtime helpers, and the sort order of reports."""

import re
from bisect import bisect_left
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelsmith import runtime
from reelsmith.jobs import JOBS
from reelsmith.operators import history, ranges, reports, staging
from reelsmith.sources.parquet import read_table
from reelsmith.statements import get_statement
from tests.helpers import assert_same_rows, make_cast_catalog, make_table, rows, run_sql


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        *(
            "clean_feed",
            "feed_links",
            "row_snapshots",
            "repair_encoding",
            "read_csv_files",
            "drop_repeated_records",
        ),
        *(
            "upsert_preview",
            "snapshot_mismatches",
            "catalog_plausibility",
            "similar_movies",
            "near_duplicate_titles",
        ),
    ],
)
def test_plans_stay_in_compiled_jvm_code_without_cross_joins(
    spark, settings, plan, awkward_dir, job
):
    settings("spark.sql.adaptive.enabled", "false")
    result = JOBS[job](spark, awkward_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan(result))
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))))
        < 8000
    )


def test_staging_has_no_shuffle_and_fits_jit_method_size_limit(
    spark, plan, awkward_dir
):
    staged_df = staging.stage_for_load(read_table(spark, awkward_dir, "movie_feed"))
    assert "Exchange" not in plan(staged_df)
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(staged_df, "codegen")))
        )
        < 8000
    )


@pytest.mark.parametrize(
    "job, unread",
    [
        ("director_total_gross", "raw_row"),
        ("stale_overwrites", "stars"),
        ("feed_links", "one_line"),
    ],
)
def test_scans_prune_unused_columns(spark, plan, awkward_dir, job, unread):
    schemas = re.findall(
        "ReadSchema: .*", plan(JOBS[job](spark, awkward_dir), "formatted")
    )
    assert schemas and not any(unread in schema for schema in schemas)


def test_top_grossing_reports_apply_limit_before_shuffle(spark, plan, awkward_dir):
    assert "TakeOrderedAndProject" in plan(
        JOBS["top_comedies_by_gross"](spark, awkward_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan(JOBS["top_grossing_per_genre"](spark, awkward_dir)),
    )


def test_skewed_partition_is_split_in_join_with_aggregate(spark, settings, plan):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id < 1000, id, 0) AS key", "id"
    )
    joined_df = facts_df.join(
        runtime.allow_skew_join(facts_df.groupBy("key").agg(F.max("id").alias("top"))),
        "key",
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan(joined_df)


def test_materialize_result_enables_skew_join_and_restores_session_config(
    spark, settings, plan
):
    for setting in runtime.SKEW_SETTINGS:
        settings(setting, "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")

    def compute_totals():
        facts_df = spark.range(50_000, numPartitions=8).selectExpr(
            "if(id < 1000, id, 0) AS key", "id"
        )
        totals_df = (
            facts_df.join(spark.range(1000).toDF("key"), "key")
            .groupBy("key")
            .agg(F.sum("id").alias("total"))
        )
        assert len(totals_df.collect()) == 1000 and "skew=true" in plan(totals_df)
        return totals_df

    runtime.materialize_result(spark, "totals", compute_totals)
    assert {spark.conf.get(setting) for setting in runtime.SKEW_SETTINGS} == {"false"}


def test_only_small_dataframes_are_broadcast(spark, settings, plan):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = [
        plan(
            spark.range(99).join(
                runtime.broadcast_if_small(spark.range(size), 10), "id"
            )
        )
        for size in (10, 11)
    ]
    assert ["Broadcast" in text for text in plans] == [True, False]


@pytest.mark.parametrize("cuts", [[], [5], list(range(-3, 20_000, 3))], ids=len)
def test_range_index_matches_bisect_left(spark, cuts):
    indexed_rows = rows(
        spark.range(-10, 20_010, 5).select("id", ranges.range_index("id", cuts))
    )
    assert all(index == bisect_left(cuts, value) for value, index in indexed_rows)


@pytest.mark.parametrize("every", [1, 7, 1000])
def test_movie_versions_are_independent_of_range_boundaries(
    spark, awkward, awkward_dir, every
):
    boundaries = sorted(record["src_seq"] for record in awkward["movie_feed"])[
        every::every
    ]
    versions = history.build_movie_versions(
        staging.stage(read_table(spark, awkward_dir, "movie_feed")), boundaries
    )
    assert_same_rows(
        rows(versions), run_sql(awkward_dir, get_statement("movie_history"))[1]
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, settings, tmp_path
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings(runtime.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "of another job").touch()
    with runtime.scratch_scope(spark):
        (scratch_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(3), "numbers")]
        )
        assert all(str(tmp_path) in uri for uri in scratch_df.inputFiles())
    assert [path.name for path in Path(tmp_path).iterdir()] == ["of another job"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_reports_sort_nulls_last_and_replace_existing_views(spark):
    movies = [
        ("a", "a", None, 0, 1.0, None),
        ("b", "b", 2001, 0, 1.0, Decimal(-5)),
        ("c", "c", 0, 0, 1.0, Decimal(9)),
    ]
    catalog = make_cast_catalog(
        spark, dict.fromkeys("abc", ["Bo"]), {movie: ["Ada", movie] for movie in "abc"}
    )
    tables = {
        "movie": movies,
        "genre": [("g", "Noir")],
        "movie_genre": [(movie, "g") for movie in "abc"],
    }
    catalog = catalog.with_tables(
        {table: make_table(spark, table, records) for table, records in tables.items()}
    )
    params = reports.ReportSubjects(
        actor="BO", genre="noir", director="ada", directed_actor="bo"
    )

    def collect_first_column(view: str) -> list:
        return [row[0] for row in rows(reports.publish_view(catalog, view, params))]

    for view in ("v_films_with_actor", "v_top_grossing", "v_director_actor_films"):
        assert collect_first_column(view) == ["c", "b", "a"]
    assert collect_first_column("v_director_total_gross") == ["c", "Ada", "b", "a"]
    reports.publish_view(
        catalog, "v_films_with_actor", reports.ReportSubjects("nobody", "", "", "")
    )
    assert spark.sql("SELECT * FROM v_films_with_actor").isEmpty()
