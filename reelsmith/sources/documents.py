"""Read and write movies as denormalized JSON Lines documents, partitioned by decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsmith.functions.numbers import nan_to_null
from reelsmith.model import (
    CATALOG_SCHEMAS,
    FIRST_RECORD_COLUMNS,
    KINDS,
    MEASURE_COLUMNS,
    Catalog,
    EntityKind,
    schema_to_ddl,
    deduplicate_links,
    union_by_kind,
)

DOCUMENT_SCHEMA = {
    **{
        name: CATALOG_SCHEMAS["movie"][name]
        for name in ("movie_id", *FIRST_RECORD_COLUMNS, *MEASURE_COLUMNS)
    },
    "decade": "int",
    **{kind.list_column: "array<string>" for kind in KINDS},
}


def _get_linked_names(catalog: Catalog, kind: EntityKind) -> DataFrame:
    links = deduplicate_links(catalog.links(kind), kind)
    return links.join(catalog.entities(kind), kind.id_column).select("movie_id", "name")


def build_movie_documents(catalog: Catalog) -> DataFrame:
    """Return each movie with its decade and sorted genre, director and actor names. Entities sharing a name are all kept."""
    names = (
        union_by_kind(lambda kind: _get_linked_names(catalog, kind))
        .groupBy("movie_id")
        .agg(
            *(
                expr(
                    f"collect_list(if(kind = '{kind.name}', name, NULL)) AS {kind.list_column}"
                )
                for kind in KINDS
            )
        )
    )
    return (
        catalog.movie.join(names, "movie_id", "left")
        .withColumns(
            {
                "rating": nan_to_null("rating"),
                "decade": expr("if(year_start > 0, int(year_start DIV 10) * 10, 0)"),
                **{
                    kind.list_column: expr(
                        f"sort_array(nvl({kind.list_column}, array()))"
                    )
                    for kind in KINDS
                },
            }
        )
        .select(*DOCUMENT_SCHEMA)
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents to a new folder. Rebalancing splits skewed decades across tasks and coalesces small ones."""
    writer = documents.hint("rebalance", "decade").write.partitionBy("decade")
    writer.json(path, lineSep="\n", ignoreNullFields=False)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with its declared schema. Filtering on ``decade`` enables partition pruning."""
    return spark.read.json(
        path, schema_to_ddl(DOCUMENT_SCHEMA), mode="FAILFAST", lineSep="\n"
    ).select(*DOCUMENT_SCHEMA)
