"""``python -m quayside.llm <job> --data-dir <tables> --output <new folder>`` runs a built-in corpus job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quayside import settings
from quayside.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="quayside.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds the input tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(settings.build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
