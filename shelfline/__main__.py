"""Command-line interface: ``python -m shelfline --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfline import streaming
from shelfline.functions.instants import as_utc
from shelfline.plans import catalog, feeds, models, sheets, stock
from shelfline.plans.feeds.export import run_landed_export
from shelfline.plans.feeds.live import run_catalog_export
from shelfline.plans.sheets.files import run_file_load
from shelfline.plans.sheets.load import run_csv_load, run_sheet_load
from shelfline.session import build_session

CONFIGURED_JOBS = {
    "load-csv": run_csv_load,
    "load-sheets": run_sheet_load,
    "load-files": run_file_load,
    "export-catalog": run_catalog_export,
    "export-landed": run_landed_export,
}

TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (sheets, stock, feeds, catalog, models, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in TABLE_JOBS.items():
            print(f"{name:32}{_get_job_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    if args.command in CONFIGURED_JOBS:
        CONFIGURED_JOBS[args.command](
            build_session(), args.config, **({"at": args.at} if "at" in args else {})
        )
        return

    job = TABLE_JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if args.output and "output" not in job_params:
        parser.error(f"{args.job} keeps no tables; use --result to save its rows")
    options = {"output": args.output, "at": as_utc(args.at)}
    result = job(
        build_session(),
        args.data_dir,
        **{name: options[name] for name in options if name in job_params},
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Load stock sheets and curate product feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in CONFIGURED_JOBS.items():
        subparser = subparsers.add_parser(name, help=_get_job_summary(job))
        subparser.add_argument(
            "--config",
            "--CONFIG_PATH",
            required=True,
            help="path of the job's JSON config",
        )
        if "at" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--at",
                type=datetime.fromisoformat,
                help="the run's instant; by default the present",
            )
    subparsers.add_parser(
        "list", help="List the jobs that run on a folder of landed tables."
    )
    run_parser = subparsers.add_parser("run", help="Run one of the listed jobs.")
    run_parser.add_argument("job", choices=TABLE_JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="folder of the landed tables")
    run_parser.add_argument(
        "--output",
        help="folder for the files and tables that the job keeps; reuse it to resume",
    )
    run_parser.add_argument(
        "--result",
        help="new folder for the job's rows, as Parquet; without it the first are shown",
    )
    run_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="instant to stamp rows with; by default the present",
    )
    return parser


def _get_job_summary(job: Callable[..., object]) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


if __name__ == "__main__":
    main()
