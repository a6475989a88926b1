"""Build DataFrames from a spec: load each source, reduce it per key, join, derive and clean. Performs no writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.cleaning import drop_missing, rename_columns, select_columns
from cohortloom.operators.joins import join_sequentially
from cohortloom.operators.pivot import pivot_reduction
from cohortloom.operators.reductions import as_table
from cohortloom.plans.spec import Source, SpecLike, parse_spec
from cohortloom.plans.transforms import DateListener, Result, Transform, Transformer
from cohortloom.runtime import run_in_parallel
from cohortloom.sources.warehouse import Connection


class FeaturePlan:
    """A job spec bound to a Spark session.

    ``transforms`` registers custom transforms by name. ``tables`` overrides the spec's inputs with DataFrames,
    keyed by the stem of the source name. ``connection`` provides the warehouse connection, so that
    credentials can stay out of the spec.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: SpecLike,
        *,
        transforms: Mapping[str, Transform] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        connection: Connection | None = None,
    ):
        self.spark = spark
        self.spec = parse_spec(spec, tables=tables, connection=connection)
        self.transformer = Transformer(
            transforms or {}, self.spec.key, self.spec.date_options
        )
        for steps in [
            *(source.steps for source in self.spec.sources),
            self.spec.merged_steps,
        ]:
            self.transformer.check(steps)

    def load(self, source: Source) -> DataFrame:
        """Read a source's configured columns and drop rows with a missing key."""
        return drop_missing(source.origin.read(self.spark, source.columns), source.key)

    def reduce(
        self, source: Source, df: DataFrame, on_dates: DateListener | None = None
    ) -> Result:
        """Pivot the source if it is in long format, then apply its transforms."""
        initial = (
            pivot_reduction(df, source.key, **asdict(source.long_table))
            if source.long_table
            else df
        )
        return replace(self.transformer, key=source.key, on_dates=on_dates).run(
            initial, source.steps
        )

    def joins(self, reduced_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Join the reduced sources in order and return each cumulative result by label. The last has all sources."""
        tables = {}
        for source in self.spec.sources:
            df = rename_columns(reduced_dfs[source.label], {source.key: self.spec.key})
            tables[source.label] = (
                df.repartition(source.partitions) if source.partitions else df
            )
        return join_sequentially(tables, self.spec.key, self.spec.repeating)

    def finish(
        self,
        joined_df: DataFrame,
        on_dates: DateListener | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Apply the post-join transforms and select the key, the final columns and any extra columns in ``keep``."""
        derived_df = as_table(
            replace(self.transformer, on_dates=on_dates).run(
                joined_df, self.spec.merged_steps
            )
        )
        return select_columns(
            derived_df, [self.spec.key, *self.spec.final_columns, *keep]
        )

    def table(
        self, restrict: Callable[[DataFrame, str], DataFrame] | None = None
    ) -> DataFrame:
        """Return the feature table as a lazy DataFrame, without checkpoints, key validation or a report.

        ``restrict`` receives each source's loaded DataFrame and key column name, and returns a filtered DataFrame.
        """

        def reduce_source(source: Source) -> tuple[str, DataFrame]:
            df = self.load(source)
            return source.label, as_table(
                self.reduce(source, restrict(df, source.key) if restrict else df)
            )

        *_, joined_df = self.joins(
            dict(run_in_parallel(self.spark, reduce_source, self.spec.sources))
        ).values()
        return self.finish(joined_df)
