"""Run one plan: ``python -m lakeward.plans NAME FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from lakeward.folders import leaving_nothing
from lakeward.plans import ingest, logs, merges, messages, repairs, reports
from lakeward.session import build_session

PLANS = {
    name: plan
    for module in (repairs, ingest, merges, messages, logs, reports)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lakeward.plans", description="Run one ready-made plan."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="NAME")
    for name, plan in PLANS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument("folder", help="the folder of the lake's Parquet tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"lakeward-{args.plan}")
    with leaving_nothing(spark):
        result = PLANS[args.plan](spark, args.folder)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
