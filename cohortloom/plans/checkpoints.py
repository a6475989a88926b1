"""Parquet checkpoints of reduced sources, so that later runs can skip recomputing them."""

from __future__ import annotations

import hashlib
import inspect
import json
import marshal
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortloom.filesystem import HadoopPath
from cohortloom.plans.plan import FeaturePlan
from cohortloom.plans.report import TableMetrics
from cohortloom.plans.spec import JobSpec, Source
from cohortloom.plans.transforms import Transform
from cohortloom.runtime import read_with_schema
from cohortloom.sources.parquet import write_parquet

MANIFEST_FILE = "_manifest.json"

# Bump this to invalidate all checkpoints when the output of a built-in transform or reader changes.
SEMANTICS_VERSION = 1


class Checkpoint:
    """The saved reduction of one source, ``<stem>_preprocessed.parquet`` in the job's output folder.

    Its manifest is written after the data and holds a fingerprint of all that the data depends on: the source
    files, the listed columns and the transforms. So a half-written checkpoint has no manifest, and a stale one has
    another fingerprint. Telling them apart takes a file listing and reads no rows.
    """

    def __init__(self, plan: FeaturePlan, source: Source):
        self.spark = plan.spark
        self.path = checkpoint_path(plan.spec, source)
        self._folder = HadoopPath(plan.spark, self.path)
        self._fingerprint = _fingerprint(plan, source)
        self._manifest = self._current_manifest()

    @property
    def is_current(self) -> bool:
        return self._manifest is not None

    @property
    def figures(self) -> TableMetrics:
        """The metrics recorded when the checkpoint was written."""
        return TableMetrics(**self._manifest["figures"])

    def read(self) -> DataFrame:
        return read_with_schema(
            self.spark, StructType.fromJson(self._manifest["schema"]), self.path
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Write the data and read it back. Later runs will not reuse it until :meth:`seal` writes the manifest."""
        return read_with_schema(self.spark, df.schema, write_parquet(df, self.path))

    def seal(self, schema: StructType, metrics: TableMetrics) -> None:
        self._manifest = {
            "fingerprint": self._fingerprint,
            "files": self._folder.count("part-*"),
            "schema": schema.jsonValue(),
            "figures": asdict(metrics),
        }
        (self._folder / MANIFEST_FILE).create_json(self._manifest)

    def _current_manifest(self) -> dict[str, Any] | None:
        if self._fingerprint is None or not (self._folder / MANIFEST_FILE).is_file():
            return None
        try:
            manifest = (self._folder / MANIFEST_FILE).read_json()
        except ValueError:
            return None
        is_complete = manifest.get("files") == self._folder.count("part-*")
        return (
            manifest
            if is_complete and manifest.get("fingerprint") == self._fingerprint
            else None
        )


def checkpoint_path(spec: JobSpec, source: Source) -> str:
    return spec.path_of(f"{source.label}_preprocessed.parquet")


def _fingerprint(plan: FeaturePlan, source: Source) -> str | None:
    """Hash a checkpoint's inputs. Return ``None``, forcing a rebuild, if source changes cannot be detected."""
    if not source.origin.shows_changes and source.version is None:
        return None
    custom = plan.transformer.custom
    func_names = [nested.func for step in source.steps for nested in step.walk()]
    inputs = {
        "semantics": SEMANTICS_VERSION,
        "origin": [source.origin.signature(plan.spark), source.version],
        "columns": [source.key, source.columns, source.allow_repeats],
        "long_table": asdict(source.long_table) if source.long_table else None,
        "steps": [asdict(step) for step in source.steps],
        "dates": (
            plan.spec.date_options
            if any(func.startswith("datetime") for func in func_names)
            else None
        ),
        "custom": [
            _transform_signature(custom[func]) for func in func_names if func in custom
        ],
    }
    return hashlib.sha256(json.dumps(inputs, default=repr).encode()).hexdigest()


def _transform_signature(transform: Transform) -> Any:
    """Return a custom transform's code and bound values, for use in the fingerprint.

    Changes to functions that it calls are not detected; bump the source's ``version`` after changing those.
    """
    if isinstance(transform, partial):
        return [
            _transform_signature(transform.func),
            transform.args,
            transform.keywords,
        ]
    if not inspect.isfunction(transform):
        return repr(transform)
    try:
        code = inspect.getsource(transform)
    except OSError:
        code = marshal.dumps(transform.__code__).hex()
    closure_values = [cell.cell_contents for cell in transform.__closure__ or ()]
    return [code, transform.__defaults__, transform.__kwdefaults__, closure_values]
