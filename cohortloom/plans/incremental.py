"""Incremental updates to a stored feature table between full builds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortloom.errors import SpecError
from cohortloom.functions.missing import get_clean_column
from cohortloom.operators.cleaning import drop_missing
from cohortloom.operators.joins import union_tables
from cohortloom.operators.quality import require_unique
from cohortloom.operators.skew import build_bitmap_filter
from cohortloom.plans.job import FeatureJob
from cohortloom.runtime import materialize
from cohortloom.sources.keyed_table import KeyedTable


def require_one_row_per_key(job: FeatureJob) -> None:
    if job.spec.repeating:
        raise SpecError(
            f"Rows are updated by key, so the sources {job.spec.repeating} may not allow repeats"
        )


def merge_new_rows(
    job: FeatureJob, table: KeyedTable, new_rows: Mapping[str, DataFrame]
) -> None:
    """Recompute the keys in ``new_rows``, a DataFrame per source label, and upsert or delete their stored rows.

    The job's sources must already contain the new rows. Affected keys are recomputed from all their records,
    so the merge is idempotent, and corrected or deleted rows can be passed too.
    Transforms must process each key independently, as all built-in ones do.
    """
    require_one_row_per_key(job)
    key = job.spec.key
    source_keys = {source.label: source.key for source in job.spec.sources}
    if not new_rows or not new_rows.keys() <= source_keys.keys():
        raise SpecError(
            f"New rows must be given for some of the sources {list(source_keys)}"
        )
    incoming_keys = union_tables(
        df.select(get_clean_column(df, source_keys[label]).alias(key))
        for label, df in new_rows.items()
    )
    affected_keys = materialize(drop_missing(incoming_keys).distinct(), "touched")
    recomputed_df = job.table(restrict=build_bitmap_filter(affected_keys, key))
    updates_df = materialize(
        recomputed_df.join(affected_keys, key, "left_semi"), "fresh"
    )
    require_unique(updates_df, key, "The recomputed feature table")
    table.merge(updates_df, delete=affected_keys)
