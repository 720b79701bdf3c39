"""Apply one corpus operator to a folder of stored tables: `python -m cdrwatch.llm QUERY DATA_DIR OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from cdrwatch.llm import queries
from cdrwatch.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("cdrwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, function in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with the table that the query reads, as <name>.parquet",
        )
        subparser.add_argument("output", help="a new Parquet table")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
