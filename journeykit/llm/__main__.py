"""Run a predefined corpus query and write its result to a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from journeykit.llm import queries
from journeykit.runtime import get_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m journeykit.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    QUERIES[args.query](get_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
