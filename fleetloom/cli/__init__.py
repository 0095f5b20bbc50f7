"""Command-line interface: run `python -m fleetloom JOB ...`, or pass the same arguments via `spark-submit`.

Every job takes its paths and run time as arguments. Exceptions are not caught, so a failed job
exits with a non-zero status. Any result that a job returns is printed as JSON.
"""

import argparse
import json
import logging
from collections.abc import Sequence

from fleetloom.cli import batch, streams
from fleetloom.cli.invocation import OPTIONS, Invocation

JOBS = {**batch.jobs, **streams.jobs}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetloom", description="Fleet analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for option in job.options:
            job_parser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("fleetloom").setLevel(logging.INFO)
    result = JOBS[args.job].run(Invocation(args))
    if result is not None:
        print(json.dumps(result, indent=2))
