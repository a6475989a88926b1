"""A Parquet table with one row per key that supports upserts and deletes."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath, join
from cohortloom.functions.names import ColumnNames, as_list, columns, quote_identifier
from cohortloom.runtime import read_with_schema
from cohortloom.sources.listing import SPLIT_BYTES

_DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus later change sets, each a directory of Parquet files.

    A merge writes only the changed rows, followed by a small commit file that lists the active directories. Readers
    use the latest commit, so an interrupted merge leaves the previous version intact. Concurrent writers are not
    supported.

    Change sets are compacted when their count reaches ``max_change_sets`` or they are large enough to slow reads. The
    snapshot is rewritten only once they reach ``max_changed_share`` of its size, so cost scales with change volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: ColumnNames,
        *,
        max_change_sets: int = 32,
        max_changed_share: float = 0.5,
    ):
        self.spark = spark
        self.path = path
        self.keys = as_list(keys)
        self.max_change_sets = max_change_sets
        self.max_changed_share = max_changed_share
        self._last_seen: dict[str, Any] | None = None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if self._newest_commit() is None:
            self._commit(
                version=0, schema=schema.jsonValue(), snapshot=None, changes=[]
            )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        commit = self._newest_commit()
        if commit is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        if commit["snapshot"] is None:
            return self.spark.createDataFrame([], schema)
        snapshot_df = read_with_schema(
            self.spark, schema, self._folder(commit["snapshot"])
        )
        if not commit["changes"]:
            return snapshot_df
        changes_df = self._changes(commit)
        join_condition = [
            snapshot_df[quote_identifier(key)].eqNullSafe(
                changes_df[quote_identifier(key)]
            )
            for key in self.keys
        ]
        unchanged_df = snapshot_df.join(changes_df, join_condition, "left_anti")
        return unchanged_df.unionByName(
            self._latest(changes_df)
            .filter(~col(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN, _VERSION_COLUMN)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        previous_commit = self._newest_commit()
        version = previous_commit["version"] + 1 if previous_commit else 0
        snapshot, size = self._store(df)
        self._commit(
            version=version,
            schema=df.schema.jsonValue(),
            snapshot=snapshot,
            changes=[],
            stored_bytes=size,
        )

    def merge(self, df: DataFrame, delete: DataFrame | None = None) -> None:
        """Delete the keys in ``delete``, then upsert ``df``. This operation is idempotent."""
        commit = self._newest_commit()
        if commit is None or commit["snapshot"] is None:
            self.replace(df)
            return
        table_schema = StructType.fromJson(commit["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise SpecError(
                f"Cannot merge {df.schema.simpleString()} into {table_schema.simpleString()}"
            )
        version = commit["version"] + 1
        changes_df = df.withColumn(_DELETED_COLUMN, lit(False))
        if delete is not None:
            tombstones_df = delete.select(
                *columns(self.keys), lit(True).alias(_DELETED_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder, size = self._store(
            changes_df.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        )
        updates = {
            "changes": [*commit["changes"], folder],
            "changed_bytes": commit.get("changed_bytes", 0) + size,
        }
        self._compact(self._commit(**{**commit, "version": version, **updates}))

    def unused_folders(self) -> list[str]:
        """List directories the latest commit does not reference. A retention job can delete them between merges."""
        commit = self._newest_commit()
        active_folders = {commit["snapshot"], *commit["changes"]} if commit else set()
        all_folders = HadoopPath(self.spark, join(self.path, "data")).names()
        return [
            self._folder(name) for name in all_folders if name not in active_folders
        ]

    def _folder(self, name: str) -> str:
        return join(self.path, "data", name)

    def _changes(self, commit: dict[str, Any]) -> DataFrame:
        schema = (
            StructType.fromJson(commit["schema"])
            .add(_DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        return read_with_schema(
            self.spark, schema, *map(self._folder, commit["changes"])
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        # Within a single merge, an upsert takes precedence over a delete of the same key.
        latest_row = max_by(struct("*"), struct(_VERSION_COLUMN, ~col(_DELETED_COLUMN)))
        return (
            changes_df.groupBy(*columns(self.keys))
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _compact(self, commit: dict[str, Any]) -> None:
        changed_bytes = commit["changed_bytes"]
        at_change_set_limit = len(commit["changes"]) >= self.max_change_sets
        if changed_bytes >= self.max_changed_share * commit.get("stored_bytes", 0) and (
            at_change_set_limit or changed_bytes >= SPLIT_BYTES
        ):
            self.replace(self.read())
        elif at_change_set_limit:
            folder, size = self._store(self._latest(self._changes(commit)))
            self._commit(
                **{
                    **commit,
                    "version": commit["version"] + 1,
                    "changes": [folder],
                    "changed_bytes": size,
                }
            )

    def _store(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new data directory and return the directory's name and size in bytes."""
        name = uuid.uuid4().hex
        df.write.parquet(self._folder(name))
        return name, HadoopPath(self.spark, self._folder(name)).size()

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(
            self.spark, join(self.path, "commits", f"{version:012d}.json")
        )

    def _commit(self, **commit: Any) -> dict[str, Any]:
        self._commit_file(commit["version"]).create_json(commit)
        self._last_seen = commit
        return commit

    def _newest_commit(self) -> dict[str, Any] | None:
        """Return the latest commit, listing commit files only if none is cached or another writer has added one."""
        if (
            self._last_seen is None
            or self._commit_file(self._last_seen["version"] + 1).exists()
        ):
            commits_dir = HadoopPath(self.spark, join(self.path, "commits"))
            name = commits_dir.last_name("[0-9]*.json")
            self._last_seen = (commits_dir / name).read_json() if name else None
        return self._last_seen
