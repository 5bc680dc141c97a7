"""Command-line interface: ``python -m lakeward JOB SETTINGS.json``."""

from __future__ import annotations

import argparse
import dataclasses
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from lakeward.jobs import feeds, tables
from lakeward.jobs.redrive import Redrive
from lakeward.jobs.snapshot import SnapshotLoad
from lakeward.session import build_session
from lakeward.settings import SettingsError, build
from lakeward.streaming import monitors, relay, views
from lakeward.streaming.ingest import IngestJob
from lakeward.streaming.repair import RepairJob
from lakeward.streaming.runner import StreamJob
from lakeward.streaming.snapshots import BootstrapJob, SnapshotWatch

JOBS = {
    "create-table": tables.CreateTable,
    "compact-table": tables.CompactTable,
    "ingest": IngestJob,
    "load-snapshot": SnapshotLoad,
    "repair": RepairJob,
    "backfill": tables.Backfill,
    "daily-merge": tables.DailyMerge,
    "history": tables.BuildHistory,
    "bulk-repair": tables.BulkRepair,
    "rotate-key": tables.RotateKey,
    "redrive": Redrive,
    "split-feed": feeds.SplitFeed,
    "clean-feed": feeds.CleanFeed,
    "bootstrap": BootstrapJob,
    "watch-snapshots": SnapshotWatch,
    "copy": relay.CopyJob,
    "forward": relay.ForwardJob,
    "drop-resends": relay.DropResendsJob,
    "commit-deltas": views.CommitDeltasJob,
    "control-totals": views.ControlTotalsJob,
    "late-changes": monitors.LateChangesJob,
    "stalls": monitors.StallsJob,
    "window-counts": monitors.WindowCountsJob,
    "reject-alerts": monitors.RejectAlertsJob,
    "transactions": monitors.TransactionsJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        settings = json.loads(args.settings.read_text(encoding="utf-8"))
        spark = build_session(f"lakeward-{args.job}")
        job = build(spark, JOBS[args.job], settings)
    except (OSError, json.JSONDecodeError, SettingsError) as error:
        print(f"lakeward: {args.settings}: {error}", file=sys.stderr)
        return 2
    if isinstance(job, StreamJob):
        job.start(spark, args.until_caught_up).awaitTermination()
    else:
        job.run(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeward", description="Run one job from its settings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job_class.__doc__.splitlines()[0],
            description=job_class.__doc__,
            epilog=_format_settings_help(job_class),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "settings", type=Path, help="a JSON file of the job's attributes"
        )
        if issubclass(job_class, StreamJob):
            subparser.add_argument(
                "--until-caught-up",
                action="store_true",
                help="stop at the end of the input",
            )
    return parser


def _format_settings_help(kind: type) -> str:
    lines = ["settings:"]
    for field in dataclasses.fields(kind):
        default = (
            "" if field.default is dataclasses.MISSING else f" = {field.default!r}"
        )
        lines.append(f"  {field.name}: {field.type}{default}")
    return "\n".join(lines)
