"""Command-line interface: ``python -m lumbung <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lumbung.jobs import JOBS, Job
from lumbung.plans.database_import import DATABASES, import_database
from lumbung.session import build_session
from lumbung.sources.exports import export_names, export_path, read_export, write_csv
from lumbung.sources.keyed import compact_bucketed, get_bucketed_layout, read_bucketed
from lumbung.sources.raw import register_views
from lumbung.sources.warehouse import Warehouse
from lumbung.streaming import STREAMS

_log = logging.getLogger("lumbung")

_DATA_HELP = "folder of raw tables"
_WAREHOUSE_HELP = "warehouse folder"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args, extra_args = parser.parse_known_args(argv)
    if args.handler is _run:
        try:
            args.settings = parse_settings(
                JOBS[args.job], [*args.settings, *extra_args]
            )
        except ValueError as error:
            parser.error(str(error))
    elif extra_args:
        parser.error(f"unrecognized arguments: {' '.join(extra_args)}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.handler(args)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def parse_settings(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments for a job."""
    parameters, kwargs = _get_job_parameters(job), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"unknown parameter {name}; the job takes {list(parameters)}"
            )
        try:
            kwargs[name] = _parse_value(raw_value, parameters[name].annotation)
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"cannot read {setting}") from error
    return kwargs


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _parse_value(text: str, annotation: type) -> object:
    """Parse a string by type annotation. Lists are comma-separated and tuples colon-separated."""
    origin = get_origin(annotation)
    type_args = [arg for arg in get_args(annotation) if arg is not NoneType]
    if origin is UnionType:
        return _parse_value(text, type_args[0])
    if origin is Sequence:
        return [_parse_value(item, type_args[0]) for item in text.split(",")]
    if origin is tuple:
        return tuple(
            _parse_value(*pair) for pair in zip(text.split(":"), type_args, strict=True)
        )
    if annotation is date:
        return date.today() if text == "today" else date.fromisoformat(text)
    return annotation(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lumbung", description="Run business data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("jobs", _describe).add_argument(
        "job", nargs="?", choices=JOBS, metavar="JOB"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    run_parser.add_argument(
        "--data", required=True, help=f"{_DATA_HELP}, or the store that a job takes"
    )
    run_parser.add_argument(
        "--out", help=f"{_WAREHOUSE_HELP} for the job's tables, or for its result"
    )

    sql_parser = add_command("sql", _query)
    sql_parser.add_argument("statement")
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument("--warehouse", help=_WAREHOUSE_HELP)

    for command_parser in (run_parser, sql_parser):
        command_parser.add_argument(
            "--csv", help="write the result to this new folder instead"
        )
        command_parser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("table", choices=STREAMS)
    follow_parser.add_argument("--data", required=True, help=_DATA_HELP)
    follow_parser.add_argument("--out", required=True, help=_WAREHOUSE_HELP)
    follow_parser.add_argument(
        "--inbox", help="folder to watch, if not the raw table's own"
    )
    follow_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    import_parser = add_command("import", _import)
    import_parser.add_argument("database", choices=DATABASES)
    import_parser.add_argument(
        "--csv", required=True, help="folder with one CSV export per table"
    )
    import_parser.add_argument(
        "--data", required=True, help=f"{_DATA_HELP} to write to"
    )

    add_command("where", _where).add_argument("warehouse", help=_WAREHOUSE_HELP)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
    compact_parser.add_argument("tables", nargs="+", metavar="TABLE")
    compact_parser.add_argument(
        "--buckets", type=int, help="new number of buckets for keyed tables"
    )
    return parser


def _describe(args: Namespace) -> None:
    """List the jobs, or describe one."""
    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name:40}{inspect.getdoc(job).splitlines()[0]}")
        return
    print(inspect.getdoc(JOBS[args.job]))
    for parameter in _get_job_parameters(JOBS[args.job]).values():
        print(f"  {parameter.name} (default: {parameter.default})")


def _run(args: Namespace) -> None:
    """Run a job and show its result."""
    spark, job = build_session(), JOBS[args.job]
    if "out_dir" in inspect.signature(job).parameters:
        root = Warehouse(spark, args.out).root
        _log.info("writing to %s", root)
        result = job(spark, args.data, root, **args.settings)
    else:
        result = job(spark, args.data, **args.settings)
        if args.out:
            result = (
                Warehouse(spark, args.out)
                .publish({job.__name__: result})
                .read(job.__name__)
            )
    _output_result(result, args)


def _query(args: Namespace) -> None:
    """Run Spark SQL on raw tables, or on a warehouse's tables and exports."""
    spark = build_session()
    if args.data:
        register_views(spark, args.data)
    else:
        release = Warehouse(spark, args.warehouse).current()
        for table in release.tables:
            read_bucketed(release, table).createOrReplaceTempView(table)
        for name in export_names(release):
            read_export(release, name).createOrReplaceTempView(name)
        for name, stream in STREAMS.items():
            if stream.has_run(release):
                stream.read(release).createOrReplaceTempView(name)
    _output_result(spark.sql(args.statement), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(result, args.csv)
    elif args.show:
        result.show(args.show, truncate=40)


def _follow(args: Namespace) -> None:
    """Run a streaming query that updates a table as new files arrive."""
    warehouse = Warehouse(build_session(), args.out)
    STREAMS[args.table].start(
        warehouse, args.data, args.inbox, every=args.every
    ).awaitTermination()


def _import(args: Namespace) -> None:
    """Import a database's CSV exports as raw tables."""
    print(
        *import_database(build_session(), args.database, args.csv, args.data), sep="\n"
    )


def _where(args: Namespace) -> None:
    """List the table and export paths in a warehouse's current release."""
    release = Warehouse(build_session(), args.warehouse).current()
    for table in sorted(release.tables):
        for path in release.paths(table):
            print(f"{table}\t{path}")
    for name in export_names(release):
        print(f"{name}\t{export_path(release, name)}")


def _compact(args: Namespace) -> None:
    """Compact tables that have accumulated many small files."""
    with Warehouse(build_session(), args.warehouse).release() as release:
        for table in args.tables:
            if table not in release.tables:
                raise ValueError(f"{args.warehouse} has no table {table}")
            if get_bucketed_layout(release, table):
                compact_bucketed(release, table, args.buckets)
            else:
                release.compact(table)
