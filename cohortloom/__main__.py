"""Command-line interface: ``python -m cohortloom {run,check,count,preview} SPEC``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cohortloom.errors import RepeatedKeyError, SpecError
from cohortloom.operators.ordering import preview
from cohortloom.plans.job import FeatureJob
from cohortloom.plans.spec import load_spec
from cohortloom.runtime import build_session


def _run_job(job: FeatureJob) -> None:
    """Build the feature table, reusing up-to-date checkpoints."""
    report = job.run()
    print(*report.lines(), f"Wrote {report.output_path}", sep="\n")


def _check_spec(job: FeatureJob) -> None:
    """Validate the spec and report which sources a run would build or reuse."""
    report = job.check()
    print(
        f"The spec is sound. A run would build {report.built} and reuse {report.reused}."
    )


def _count_stage_rows(job: FeatureJob) -> None:
    """Count the rows after every load, reduction and join."""
    for stage, n_rows, n_columns in job.stage_counts().collect():
        print(f"{stage}: {n_rows} rows, {n_columns} columns")


def _preview_features(job: FeatureJob) -> None:
    """Show the first rows of the feature table, ordered by key, without writing it."""
    preview(job.table(), job.spec.key).show(truncate=False)


COMMANDS = {
    "run": _run_job,
    "check": _check_spec,
    "count": _count_stage_rows,
    "preview": _preview_features,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Build a feature table from a JSON spec."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.add_argument("spec", help="path or URI of the JSON spec")
        subparser.add_argument(
            "--sources",
            help="folder of the source files, in place of the spec's absolute_path",
        )
        subparser.add_argument(
            "--output", help="folder to write to, in place of the spec's preprocessing"
        )
    args = parser.parse_args(argv)
    path_overrides = {"absolute_path": args.sources, "preprocessing": args.output}
    spark = build_session()
    spec = load_spec(
        args.spec, **{name: folder for name, folder in path_overrides.items() if folder}
    )
    try:
        COMMANDS[args.command](FeatureJob(spark, spec))
    except (SpecError, RepeatedKeyError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
