"""The command line: one command per stage, one for all of them, and one for any other job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline import plans, streaming
from touchline.ml.families import QUICK_FAMILIES, FAMILIES
from touchline.ml.persistence import load_stage
from touchline.plans import (
    databases,
    features,
    own_features,
    preprocessing,
    raw_tables,
    scoring,
    split_files,
    training,
    tuning,
    workflow,
)
from touchline.session import build_session
from touchline.sources.tables import read_table, store_table

MAX_DISPLAY_ROWS = 40


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The library's jobs by name: the functions that need only a session and a source folder."""
    modules = (
        importlib.import_module(f"{package.__name__}.{found.name}")
        for package in (plans, streaming)
        for found in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "source_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every table of a folder as CSV, or those of a catalog database in either format."""
    if args.catalog:
        databases.export_database(
            spark, args.source_dir, args.out_dir, args.catalog, args.exclude
        )
    else:
        raw_tables.export_tables(spark, args.source_dir, args.out_dir, args.exclude)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store every table of a SQLite file as Parquet and as CSV."""
    options = args.exclude, args.fractional
    return databases.extract_database(spark, args.source_dir, args.out_dir, *options)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the seven source tables from CSV into typed tables."""
    load = raw_tables.import_dump if args.dump else raw_tables.load_tables
    load(spark, args.source_dir, args.out_dir)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table from the source tables."""
    features.write_feature_table(spark, args.source_dir, args.out_dir, args.csv)


def _matrices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split and fill a stored feature table."""
    if args.from_csv:
        split_files.import_feature_csv(spark, args.source_dir, args.out_dir)
    stored_in = args.out_dir if args.from_csv else args.source_dir
    preprocessing.write_matrices(spark, stored_in, args.out_dir, args.csv)


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split and fill a feature table in CSV into the data sets X_train to y_test."""
    return split_files.split_feature_csv(
        spark, args.source_dir, args.out_dir, args.drop
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill, scale and fit the regression to whatever features a CSV holds."""
    return own_features.train_from_feature_csv(
        spark, args.source_dir, args.out_dir, args.drop
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune five model families on stored matrices and choose the best."""
    if args.from_csv:
        split_files.import_split_csv(spark, args.source_dir, args.out_dir)
    stored_in = args.out_dir if args.from_csv else args.source_dir
    return tuning.select_model(spark, stored_in, args.out_dir, args.families)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure a saved model on the matrices stored beside it."""
    model = load_stage(spark, training.model_path(args.source_dir, args.model))
    matrices = read_table(spark, args.source_dir, preprocessing.MATRICES_TABLE)
    return scoring.evaluate_model(model, matrices, args.out_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all stages from export to evaluation, resuming an unfinished run."""
    return workflow.run_end_to_end(spark, args.source_dir, args.out_dir, args.families)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job by name and store what it returns as the table 'result'."""
    job = discover_jobs()[args.name]
    stores_output = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.source_dir, **({"out_dir": args.out_dir} if stores_output else {})
    )
    return store_table(result, args.out_dir, "result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        summary = handler.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        if handler is _job:
            subparser.add_argument(
                "name", choices=sorted(discover_jobs()), metavar="name"
            )
        if handler in (_matrices, _train):
            subparser.add_argument(
                "--from-csv", action="store_true", help="the input is CSV"
            )
        subparser.add_argument(
            "source_dir", help="folder, file or database to read from"
        )
        subparser.add_argument("out_dir", help="folder to write to")
        return subparser

    export = command(_export)
    extract = command(_extract)
    for subparser in (export, extract):
        subparser.add_argument("--exclude", nargs="+", default=(), metavar="TABLE")
    export.add_argument(
        "--catalog",
        choices=databases.FORMATS,
        help="the source is a database; write this format",
    )
    extract.add_argument(
        "--fractional",
        nargs="+",
        default=(),
        metavar="TABLE.COLUMN",
        help="columns that are declared as whole numbers but hold fractions",
    )
    command(_fit).add_argument(
        "--drop", nargs="*", default=features.CONTEXT_COLUMNS, metavar="COLUMN"
    )
    command(_load).add_argument(
        "--dump",
        action="store_true",
        help="the files use the source database's own names",
    )
    for handler in (_features, _matrices):
        command(handler).add_argument(
            "--csv", action="store_true", help="also write CSV"
        )
    command(_split).add_argument(
        "--drop", nargs="*", default=("id", *features.CONTEXT_COLUMNS), metavar="COLUMN"
    )
    for handler in (_train, _run):
        command(handler).add_argument(
            "--brief",
            dest="families",
            action="store_const",
            const=QUICK_FAMILIES,
            default=FAMILIES,
            help="try only a few small tree models instead of the full search",
        )
    command(_evaluate).add_argument(
        "--model", required=True, choices=[f.name for f in FAMILIES]
    )
    command(_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.handler(build_session(args.master), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
