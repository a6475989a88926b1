"""Run a prebuilt job: ``python -m cohortloom.hospital JOB DATA_DIR``. ``--help`` lists the jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortloom.hospital import (
    audits,
    builds,
    deliveries,
    histories,
    records,
    stays,
    streams,
    studies,
    summaries,
    twins,
)
from cohortloom.runtime import build_session
from cohortloom.sources.parquet import write_parquet


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map ``module.name`` to public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for module in (
        deliveries,
        builds,
        records,
        summaries,
        histories,
        stays,
        audits,
        studies,
        twins,
        streams,
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required_params = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if (
                is_public
                and required_params == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                jobs[f"{module.__name__.rpartition('.')[2]}.{name}"] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cohortloom.hospital", description="Run a job on a hospital's exports."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the exports")
        subparser.add_argument(
            "--output",
            help="write the result here as Parquet, in place of showing its first rows",
        )
        for dest in inspect.signature(job).parameters.keys() & {
            "output_dir",
            "state_dir",
        }:
            subparser.add_argument(
                "--keep-in",
                dest=dest,
                help="folder in which the job keeps its work for a next run",
            )
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    result = job(build_session(), **args)
    if output_path:
        print(f"Wrote {write_parquet(result, output_path)}")
    else:
        result.show()


if __name__ == "__main__":
    main()
