"""Arrow-based file access for data that Spark's built-in readers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import feather, fs

from cohortloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_VERSION_1_MAGIC = b"FEA1"


def open_file(hadoop_path: str) -> pa.NativeFile:
    """Open a fully qualified, unescaped path from a Spark file listing."""
    scheme, rest = hadoop_path.split(":", 1)
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    filesystem, path = fs.FileSystem.from_uri(
        f"{arrow_scheme}:{quote(rest, safe='/:@')}"
    )
    return filesystem.open_input_file(path)


def feather_schema(path: str) -> pa.Schema:
    """Read the schema from a Feather file's footer. Feather V1 files must be read in full instead."""
    with open_file(path) as file:
        return (
            feather.read_table(file).schema
            if _is_version_1(file)
            else pa.ipc.open_file(file).schema
        )


def feather_batches(
    path: str, names: list[str], split: int, num_splits: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(index, batch)`` for one of a file's ``num_splits`` even splits, decoding only the named columns."""
    with open_file(path) as file:
        if _is_version_1(file):
            # Feather V1 has no record batches, so it is not splittable.
            if split == 0:
                yield from enumerate(
                    feather.read_table(file, columns=names).select(names).to_batches()
                )
            return
        file_columns = pa.ipc.open_file(file).schema.names
        if missing_columns := [name for name in names if name not in file_columns]:
            raise ValueError(f"{path} lacks the columns {missing_columns}")
        read_options = pa.ipc.IpcReadOptions(
            included_fields=[file_columns.index(name) for name in names]
        )
        reader = pa.ipc.open_file(file, options=read_options)
        num_batches = reader.num_record_batches
        for batch_index in range(
            num_batches * split // num_splits, num_batches * (split + 1) // num_splits
        ):
            yield batch_index, reader.get_batch(batch_index).select(names)


def _is_version_1(file: pa.NativeFile) -> bool:
    return file.read_at(len(_VERSION_1_MAGIC), 0) == _VERSION_1_MAGIC
