"""Command-line entry point: ``python -m lumbung.llm <query> --data <folder>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lumbung.llm import queries
from lumbung.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, and show its result or write it to a new Parquet directory."""
    parser = ArgumentParser(
        prog="lumbung.llm", description="Run a corpus query on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name in queries.__all__:
        summary = inspect.getdoc(getattr(queries, name))
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--data", required=True, help="folder of corpus tables")
        subparser.add_argument("--out", help="new folder for the result")
    args = parser.parse_args(argv)

    result = getattr(queries, args.query)(build_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
