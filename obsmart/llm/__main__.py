"""Run a corpus report on a data folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from obsmart.llm import queries
from obsmart.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named report to Parquet, or show its first rows."""
    parser = ArgumentParser(prog="python -m obsmart.llm", description=__doc__)
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder (default: show the first rows)",
    )
    args = parser.parse_args(argv)
    report_df = REPORTS[args.name](build_session(), args.data)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=60)


if __name__ == "__main__":
    main()
