"""Feature plan execution: validation, checkpointing, writing the output and reporting."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath
from cohortloom.operators.quality import require_unique
from cohortloom.operators.reductions import Reduction, as_table
from cohortloom.plans import counts
from cohortloom.plans.checkpoints import Checkpoint, checkpoint_path
from cohortloom.plans.origins import FileOrigin
from cohortloom.plans.plan import FeaturePlan
from cohortloom.plans.report import TableMetrics, RunReport, TableMetricsCollector
from cohortloom.plans.spec import Source, SpecLike
from cohortloom.runtime import run_in_parallel, materialize, read_with_schema
from cohortloom.sources.parquet import write_parquet

log = logging.getLogger(__name__)

REPORT_FILE = "_report.json"


class FeatureJob(FeaturePlan):
    """An executable :class:`FeaturePlan`."""

    def check(self) -> RunReport:
        """Validate the spec and report which sources a run would build or reuse, without writing anything."""
        return _build_report(self._prepare())

    def checkpoint(self, labels: Collection[str]) -> RunReport:
        """Refresh the checkpoints of the given sources only, for example as their exports arrive."""
        sources_by_label = {source.label: source for source in self.spec.sources}
        if unknown := [label for label in labels if label not in sources_by_label]:
            raise SpecError(
                f"Unknown sources {unknown}; the job has {list(sources_by_label)}"
            )
        self._check_paths()
        return _build_report(
            run_in_parallel(
                self.spark,
                lambda label: _ReducedSource(self, sources_by_label[label]).build(),
                labels,
            )
        )

    def table_from_checkpoints(self) -> DataFrame:
        """Refresh the checkpoints and return the feature table as a lazy DataFrame that reads from them."""
        sources = run_in_parallel(self.spark, _ReducedSource.build, self._prepare())
        *_, joined_df = self.joins(
            {source.label: source.table for source in sources}
        ).values()
        return self.finish(joined_df)

    def run(self) -> RunReport:
        """Write the feature table, reusing up-to-date checkpoints and building the others in parallel."""
        sources = run_in_parallel(self.spark, _ReducedSource.build, self._prepare())
        report = _build_report(sources)
        row_count = sources[0].figures.rows
        (_, joined_df), *join_stages = self.joins(
            {source.label: source.table for source in sources}
        ).items()
        for label, joined_df in join_stages:
            # A left join to unique keys preserves the row count, so only the other joins need counting.
            row_count = joined_df.count() if label in self.spec.repeating else row_count
            report.add(
                f"join_{label}", label, TableMetrics(row_count, len(joined_df.columns))
            )

        collector = TableMetricsCollector()
        final_df = self.finish(joined_df, collector.note_dates)
        report.output_path = write_parquet(
            final_df, self.spec.path_of(self.spec.output_file)
        )
        report.add(
            "final",
            "merged",
            collector.measure(
                read_with_schema(self.spark, final_df.schema, report.output_path)
            ),
        )
        (HadoopPath(self.spark, report.output_path) / REPORT_FILE).create_json(
            asdict(report)
        )
        log.info("Wrote %s\n%s", report.output_path, "\n".join(report.lines()))
        if any(report.unreadable_dates.values()):
            log.warning(
                "Unreadable dates were taken as missing: %s", report.unreadable_dates
            )
        return report

    def stage_counts(self) -> DataFrame:
        """Return the exact ``n_rows`` and ``n_columns`` of each ``stage``."""
        return counts.stage_counts(self)

    def _prepare(self) -> list[_ReducedSource]:
        """Plan and validate all sources before building any, to fail fast rather than hours into a run."""
        self._check_paths()
        sources = run_in_parallel(
            self.spark, lambda source: _ReducedSource(self, source), self.spec.sources
        )
        self._check_columns({source.label: source.table.limit(0) for source in sources})
        return sources

    def _check_columns(self, empty_sources: Mapping[str, DataFrame]) -> None:
        """Resolve the post-join columns, stopping at the first custom transform because it may need real data."""
        *_, joined_df = self.joins(empty_sources).values()
        built_in_steps = list(
            takewhile(lambda step: step.is_built_in, self.spec.merged_steps)
        )
        if len(built_in_steps) == len(self.spec.merged_steps):
            self.finish(joined_df)
        else:
            self.transformer.run(joined_df, built_in_steps)

    def _check_paths(self) -> None:
        """Reject output paths that overlap with an input path or with each other."""
        spec = self.spec
        output_paths = [
            checkpoint_path(spec, source)
            for source in spec.sources
            if source.checkpointed
        ]
        output_paths.append(spec.path_of(spec.output_file))
        input_paths = [
            source.origin.path
            for source in spec.sources
            if isinstance(source.origin, FileOrigin)
        ]
        folders = [
            f"{HadoopPath(self.spark, path)}/" for path in output_paths + input_paths
        ]
        for index, target in enumerate(folders[: len(output_paths)]):
            for other in folders[index + 1 :]:
                if target.startswith(other) or other.startswith(target):
                    raise SpecError(
                        f"The job would write {target}, which overlaps with {other}"
                    )


class _ReducedSource:
    """Run state of one source. ``table`` is an up-to-date checkpoint, or a lazy plan until :meth:`build` runs it."""

    def __init__(self, plan: FeaturePlan, source: Source):
        self.label = source.label
        self._source = source
        self._meter = TableMetricsCollector()
        self._checkpoint = Checkpoint(plan, source) if source.checkpointed else None
        self.reused = self._checkpoint is not None and self._checkpoint.is_current
        if self.reused:
            self.table, self.figures = self._checkpoint.read(), self._checkpoint.figures
            return
        result = plan.reduce(source, plan.load(source), self._meter.note_dates)
        self.table, self.figures = as_table(result), None
        self._unique_by_design = isinstance(result, Reduction) and result.is_keyed_by(
            source.key
        )

    def build(self) -> _ReducedSource:
        if self.reused:
            return self
        if self._checkpoint:
            self.table = self._checkpoint.write(self.table)
        elif self._source.steps or self._source.long_table:
            self.table = materialize(self.table, self.label)
        if not (self._unique_by_design or self._source.allow_repeats):
            require_unique(self.table, self._source.key, self.label)
        self.figures = self._meter.measure(self.table)
        if self._checkpoint:
            self._checkpoint.seal(self.table.schema, self.figures)
        return self


def _build_report(sources: Sequence[_ReducedSource]) -> RunReport:
    report = RunReport()
    for source in sources:
        (report.reused if source.reused else report.built).append(source.label)
        if source.figures:
            report.add(f"reduce_{source.label}", source.label, source.figures)
    return report


def build_feature_table(spark: SparkSession, spec: SpecLike, **options: Any) -> str:
    """Run the job defined by ``spec``, a mapping or JSON file path, and return its output path.

    ``options`` are passed to :class:`FeaturePlan`.
    """
    return FeatureJob(spark, spec, **options).run().output_path
