"""Set up a film catalog, load CSV listings into it, check it and report on it."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsmith import loader
from reelsmith.functions.credits import SINGULAR_AND_PLURAL_LABELS, CreditLabels
from reelsmith.jobs import JOBS
from reelsmith.model import Catalog, MissingTableError
from reelsmith.operators import constraints, quality, reports
from reelsmith.operators.cleaning import CleaningOptions
from reelsmith.runtime import build_session, scratch_scope
from reelsmith.sources.csv_files import read_delivery
from reelsmith.sources.database import Database
from reelsmith.sources.parquet import read_catalog
from reelsmith.sources.store import TableStore
from reelsmith.sources.warehouse import Warehouse

METASTORE_PREFIX = "metastore:"


def _is_database(args: argparse.Namespace) -> bool:
    return args.catalog.startswith("jdbc:")


def _is_metastore(args: argparse.Namespace) -> bool:
    return args.catalog.startswith(METASTORE_PREFIX)


def _create_database_client(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, args.catalog, args.schema, connections=args.connections)


def _open_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if _is_metastore(args):
        return Warehouse(spark, args.schema).catalog()
    return (
        _create_database_client(spark, args)
        if _is_database(args)
        else TableStore(spark, args.catalog)
    ).catalog()


def _show_results(heading: str, rows: DataFrame, args: argparse.Namespace) -> None:
    print(heading)
    rows.show(args.rows, truncate=60)


def setup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Create the catalog tables that are absent."""
    if _is_database(args):
        database = _create_database_client(spark, args).create()
        if args.take_over:
            database.copy_from(read_catalog(spark, args.take_over))
    elif _is_metastore(args):
        warehouse = Warehouse(spark, args.schema).create(
            args.catalog.removeprefix(METASTORE_PREFIX)
        )
        if args.take_over:
            warehouse.fill(read_catalog(spark, args.take_over))
    else:
        store = loader.create_catalog(spark, args.catalog)
        if args.take_over:
            loader.import_catalog(store, read_catalog(spark, args.take_over))
    print("The catalog is ready.")
    return 0


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean CSV listings and merge them into the catalog."""
    cleaning = CleaningOptions(
        repair_shift=not args.no_shift_repair,
        missing_number=None if args.keep_nulls else 0,
        labels=SINGULAR_AND_PLURAL_LABELS if args.plural_labels else CreditLabels(),
        repair_encoding=args.repair_encoding,
    )
    options = loader.LoadOptions(cleaning, args.on_repeat)
    if _is_database(args):
        feed, refused = read_delivery(spark, args.input)
        report = loader.load_into_database(
            _create_database_client(spark, args), feed, args.ledger, options, refused
        )
    elif _is_metastore(args):
        feed, refused = read_delivery(spark, args.input)
        report = loader.load_into_warehouse(
            Warehouse(spark, args.schema), feed, options, refused
        )
    else:
        report = loader.load_csv(spark, args.input, args.catalog, options)
    print(
        f"successful={report.successful} errors={report.errors} refused_files={report.refused_files}"
    )
    return 0


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the quality counts, and fail if a key, required column or foreign key is violated."""
    catalog = _open_catalog(spark, args)
    _show_results("Quality counts", quality.quality_counts(catalog), args)
    _show_results("Names and links", quality.plausibility(catalog), args)
    findings = {
        "Duplicate keys": constraints.find_duplicate_keys(catalog),
        "Nulls in required columns": constraints.count_required_nulls(catalog).filter(
            "null_count > 0"
        ),
        "Dangling links": constraints.find_orphaned_ids(catalog),
    }
    violated = {
        heading: rows for heading, rows in findings.items() if not rows.isEmpty()
    }
    for heading, rows in violated.items():
        _show_results(heading, rows, args)
    return 1 if violated else 0


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the standard reports. Those about a person or genre appear when it is named."""
    catalog = _open_catalog(spark, args)
    _show_results("Unique titles", reports.count_unique_titles(catalog), args)
    _show_results("Gross by director", reports.gross_by_director(catalog), args)
    if args.actor:
        _show_results(
            f"Films with {args.actor}",
            reports.films_with_actor(catalog, args.actor),
            args,
        )
    if args.genre:
        _show_results(
            f"Top {args.genre} films",
            reports.top_grossing(catalog, args.genre, args.top),
            args,
        )
    if args.together:
        _show_results(
            "Films by {} with {}".format(*args.together),
            reports.collaborations(catalog, *args.together),
            args,
        )
    return 0


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the standard reports as views of a metastore schema, where they show every later load."""
    warehouse = Warehouse(spark, args.schema)
    warehouse.catalog()
    about = reports.ReportSubjects(args.actor, args.genre, *args.together, args.top)
    views = reports.build_report_queries(warehouse.qualified, about)
    warehouse.store_views(views)
    print("\n".join(f"{args.schema}.{view}" for view in views))
    return 0


def sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a Spark SQL query over the seven tables."""
    for table, rows in _open_catalog(spark, args).tables().items():
        rows.createOrReplaceTempView(table)
    _show_results("Result", spark.sql(args.query), args)
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of Parquet tables."""
    result = JOBS[args.job](
        spark, args.data, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_results(args.job, result, args)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsmith", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, on so many cores",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(dest="name", required=True)

    def command(action, on_catalog: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        if on_catalog:
            sub.add_argument(
                "catalog",
                help="a folder, metastore:FOLDER, or the JDBC address of a database",
            )
            sub.add_argument(
                "--schema",
                default="films",
                help="the catalog's schema in a metastore or database",
            )
            sub.add_argument(
                "--connections",
                type=int,
                default=4,
                help="database connections per table",
            )
        return sub

    command(setup).add_argument(
        "--take-over",
        metavar="FOLDER",
        help="start from the Parquet tables in a folder",
    )

    sub = command(load)
    sub.add_argument("input", help="a CSV file or a folder of them")
    sub.add_argument(
        "--ledger",
        metavar="FOLDER",
        help="where a database load keeps rejected rows and its trail",
    )
    sub.add_argument("--on-repeat", choices=loader.DUPLICATE_POLICIES, default="merge")
    sub.add_argument(
        "--no-shift-repair",
        action="store_true",
        help="never treat votes as shifted columns",
    )
    sub.add_argument(
        "--keep-nulls", action="store_true", help="do not store 0 for missing numbers"
    )
    sub.add_argument(
        "--plural-labels",
        action="store_true",
        help="also read 'Directors:' and 'Star:'",
    )
    sub.add_argument(
        "--repair-encoding",
        action="store_true",
        help="repair UTF-8 misread as Windows-1252",
    )

    command(check)

    publishing = command(publish, on_catalog=False)
    publishing.add_argument(
        "--schema", default="films", help="the catalog's schema in the metastore"
    )
    for sub, required in ((command(report), False), (publishing, True)):
        sub.add_argument("--actor", required=required)
        sub.add_argument("--genre", required=required)
        sub.add_argument(
            "--top", type=int, default=5, help="how many films of the genre to list"
        )
        sub.add_argument(
            "--together", nargs=2, metavar=("DIRECTOR", "ACTOR"), required=required
        )

    command(sql).add_argument("query")

    sub = command(run, on_catalog=False)
    sub.add_argument(
        "job",
        choices=sorted(JOBS),
        metavar="job",
        help="one of those that 'jobs' lists",
    )
    sub.add_argument("data", help="a folder with one <table>.parquet per table")
    sub.add_argument(
        "--output",
        metavar="FOLDER",
        help="keep the tables that the job writes in this folder",
    )
    sub.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet instead of printing it",
    )

    commands.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name == "jobs":
        print(
            "\n".join(
                f"{name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return 0
    if args.name == "load" and _is_database(args) and not args.ledger:
        parser.error("a load into a database needs --ledger")
    if (
        args.name == "run"
        and args.output
        and "output" not in JOBS[args.job].__annotations__
    ):
        parser.error(f"{args.job} writes no tables; use --save for its result")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelsmith").setLevel(logging.INFO)
    spark = build_session(args.local)
    try:
        with scratch_scope(spark):
            return args.action(spark, args)
    except (FileNotFoundError, FileExistsError, MissingTableError) as error:
        print(f"reelsmith: {error}", file=sys.stderr)
        return 2
