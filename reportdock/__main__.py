"""Command-line entry point: `python -m reportdock JOB --source FOLDER`."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from reportdock.jobs import JOBS
from reportdock.session import build_session
from reportdock.settings import Settings
from reportdock.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or SQL query, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    settings_json = args.settings.read_text(encoding="utf-8") if args.settings else "{}"
    settings = Settings.from_json(settings_json, as_of=datetime.now(UTC).date())
    if args.workspace:
        settings = replace(settings, workspace=args.workspace)

    if args.job == "sql":
        result = Workspace(build_session(), args.source, settings).sql(args.statement)
    else:
        result = JOBS[args.job](build_session(), args.source, settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--workspace", help="folder for what the job keeps; omit for a trial run"
    )
    common_parser.add_argument(
        "--settings", type=Path, help="JSON file of further settings"
    )
    common_parser.add_argument("--output", help="new folder for the result, as Parquet")

    parser = argparse.ArgumentParser(prog="reportdock")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="Answer a query over the tables by name."
    )
    sql_parser.add_argument("statement")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=job.__doc__
        )
    return parser


if __name__ == "__main__":
    main()
