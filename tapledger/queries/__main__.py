"""Run a predefined query: ``python -m tapledger.queries NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tapledger.queries
from tapledger.session import build_session


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(
        tapledger.queries.__path__, "tapledger.queries."
    ):
        for name, member in vars(importlib.import_module(module.name)).items():
            if inspect.isfunction(member) and member.__module__ == module.name:
                hints = inspect.get_annotations(member)
                if (
                    "data_dir" in hints
                    and hints["return"] == "DataFrame"
                    and name[0] != "_"
                ):
                    queries[name] = member
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="python -m tapledger.queries",
        epilog="\n".join(
            f"{name:29}{q.__doc__.splitlines()[0]}" for name, q in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of the Parquet tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result; without it, print some rows"
    )
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("tapledger").setLevel(logging.INFO)
    result = queries[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
