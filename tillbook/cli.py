"""Command-line interface: `python -m tillbook <query> <input folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tillbook.queries.index import QUERIES
from tillbook.session import build_session


def day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def day_or_clock(text: str) -> date | None:
    """Parse a date, returning None for 'today' so published views use the current date at query time."""
    return None if text == "today" else day(text)


_CONVERTERS = {
    date: day,
    date | None: day_or_clock,
    int: int,
    int | None: int,
    float: float,
}

_OPTION_HELP = {
    "output": "the warehouse folder for the job's tables; without it they are temporary",
    "as_of": "the day that stands in for today, or 'today' to follow the clock (default: %(default)s)",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "database": "the catalog database in which to register the tables (default: %(default)s)",
    "jdbc_url": "the JDBC address of the database",
    **{
        table: f"how many {table} to generate"
        for table in ("customers", "products", "orders")
    },
}


def build_parser(queries: Mapping[str, Callable] = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing its optional parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("folder", help="the folder that holds the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="without --save, how many rows to print",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_CONVERTERS.get(parameter.annotation, str),
                    default=parameter.default,
                    help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> int:
    """Run a query. Return exit code 1 if any `passed` value is false, so schedulers can detect failed checks."""
    options = vars(build_parser(queries).parse_args(argv))
    query = queries[options.pop("query")]
    save_path = options.pop("save")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    result = query(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
    return int("passed" in result.columns and not result.filter("NOT passed").isEmpty())
