"""Build an analysis-ready feature table from record-level tables with Spark."""

from cohortloom.errors import RepeatedKeyError, SpecError, UnknownColumnError
from cohortloom.plans.incremental import merge_new_rows
from cohortloom.plans.job import FeatureJob, build_feature_table
from cohortloom.plans.report import RunReport
from cohortloom.plans.spec import load_spec
from cohortloom.plans.transforms import apply_transforms
from cohortloom.runtime import build_session
from cohortloom.sources.files import read_files
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.parquet import write_parquet
from cohortloom.streaming.feature_table import stream_feature_table
from cohortloom.streaming.feeds import read_feed

__all__ = [
    "FeatureJob",
    "KeyedTable",
    "RepeatedKeyError",
    "RunReport",
    "SpecError",
    "UnknownColumnError",
    "apply_transforms",
    "build_feature_table",
    "build_session",
    "load_spec",
    "merge_new_rows",
    "read_feed",
    "read_files",
    "stream_feature_table",
    "write_parquet",
]
