"""The job spec: a JSON document that lists sources, their transforms and the output. See the README for its keys."""

from __future__ import annotations

import copy
import json
import os
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath, join
from cohortloom.functions.names import as_list, find_column, require_distinct_names
from cohortloom.operators.pivot import ORDERED_AGGREGATES, check_aggregates
from cohortloom.plans.origins import FileOrigin, FrameOrigin, Origin, WarehouseOrigin
from cohortloom.plans.transforms import Step, parse_steps
from cohortloom.sources.files import split_suffix
from cohortloom.sources.listing import FILE_ORDER
from cohortloom.sources.warehouse import CATALOG, Connection

BASE_LABEL = "base"

COMMON_OPTIONS = {"label", "allow_repeats", "version"}
FILE_OPTIONS = {"path", "format"}
CSV_OPTIONS = {
    "schema",
    "null_values",
    "delimiter",
    "encoding",
    "multiline",
    "short_rows",
}
WAREHOUSE_OPTIONS = {"query", "table", "jdbc"}
PIVOT_OPTIONS = {"agg", "sequence", "order_by"}
DATE_OPTIONS = {"formats", "strict", "trim"}

SpecLike = Mapping[str, Any] | str | os.PathLike


@dataclass(frozen=True)
class LongTable:
    """Settings for pivoting a long-format source of (key, code, value) rows to one column per code."""

    code: str
    value: str
    aliases: Mapping[str, str]
    agg: str | Sequence[str] = "last"
    sequence: str | None = None
    order_by: str | Sequence[str] | None = None


@dataclass(frozen=True)
class Source:
    """One input of a job. ``columns`` lists the columns to read, key first, or is ``None`` to read all."""

    label: str
    origin: Origin
    key: str
    columns: Sequence[str] | None = None
    long_table: LongTable | None = None
    steps: Sequence[Step] = ()
    allow_repeats: bool = False
    checkpointed: bool = True
    version: str | None = None
    partitions: int | None = None


@dataclass(frozen=True)
class JobSpec:
    """A validated spec. The first source defines the feature table's cohort and the name of its join key."""

    sources: Sequence[Source]
    merged_steps: Sequence[Step]
    final_columns: Sequence[str]
    output_folder: str | None
    output_file: str
    date_options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.sources[0].key

    @property
    def repeating(self) -> list[str]:
        """The labels of the sources that allow duplicate keys."""
        return [source.label for source in self.sources if source.allow_repeats]

    def path_of(self, name: str) -> str:
        if self.output_folder is None:
            raise SpecError(
                "The spec needs a name or a preprocessing folder to write to"
            )
        return join(self.output_folder, name)


def load_spec(spec: SpecLike, **overrides: Any) -> dict[str, Any]:
    """Load an independent copy of a spec from a mapping or JSON file, and apply ``overrides``.

    Plain paths are local. URIs are read through the active session, from any storage that Spark can access.
    """
    if isinstance(spec, Mapping):
        config = copy.deepcopy(dict(spec))
    elif re.match(r"[A-Za-z][\w+.-]+:/", os.fspath(spec)):
        config = HadoopPath(SparkSession.active(), os.fspath(spec)).read_json()
    else:
        config = json.loads(Path(spec).read_text("utf-8"))
    return {**config, **overrides}


def parse_spec(
    spec: SpecLike,
    *,
    tables: Mapping[str, DataFrame] | None = None,
    connection: Connection | None = None,
) -> JobSpec:
    """Parse a spec and validate its structure without reading any data. See ``FeaturePlan`` for the other arguments."""
    config = load_spec(spec)
    if not isinstance(config.get("final_cols"), list):
        raise SpecError("The spec needs final_cols, the list of output columns")
    _reject_unknown(config.get("dates") or {}, DATE_OPTIONS, "date option")
    default_folder = (
        join("data", config["name"], "preprocessed") if config.get("name") else None
    )
    sources = _SourceListBuilder(config, tables or {}, connection).build()
    if not config.get("checkpoints", True):
        sources = [replace(source, checkpointed=False) for source in sources]
    return JobSpec(
        sources=sources,
        merged_steps=parse_steps(config.get("MergedTransforms"), name_is_output=True),
        final_columns=[
            name
            for name in config["final_cols"]
            if name.lower() != sources[0].key.lower()
        ],
        output_folder=config.get("preprocessing") or default_folder,
        output_file=config.get("output_file") or "preprocessed.parquet",
        date_options=config.get("dates") or {},
    )


def _reject_unknown(names: Any, allowed: Any, description: str) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise SpecError(
            f"Unknown {description} {unknown[0]!r}; expected one of {sorted(allowed)}"
        )


def _derive_labels(names: Sequence[str]) -> dict[str, str]:
    """Derive each source's label from its file stem, falling back to the full name when stems collide."""

    def sanitize(text: str) -> str:
        return re.sub(r"[^\w-]+", "_", text).strip("_")

    stems = {
        name: sanitize(split_suffix(name)[0].rstrip("/*").rsplit("/", 1)[-1])
        for name in names
    }
    stem_counts = Counter(stem.lower() for stem in [BASE_LABEL, "", *stems.values()])
    return {
        name: stem if stem_counts[stem.lower()] == 1 else sanitize(name)
        for name, stem in stems.items()
    }


def _resolve_format(name: str, options: Mapping[str, Any]) -> str | None:
    """Return a source's file format, or ``None`` for a warehouse table."""
    return (
        options.get("format")
        or split_suffix(options.get("path", ""))[1]
        or split_suffix(name)[1]
    )


def _is_alias_list(pairs: Any) -> bool:
    return isinstance(pairs, list) and all(isinstance(pair, Mapping) for pair in pairs)


def _parse_long_table(
    name: str, entries: Sequence[Any], options: Mapping[str, Any]
) -> LongTable | None:
    """Parse ``[key, code, {value: [{code: alias}, ...]}]``. Return ``None`` for a plain column list (wide format)."""
    match entries:
        case [str(), *rest] if all(isinstance(entry, str) for entry in rest):
            return None
        case [str(), str(code_col), dict(values)] if len(
            values
        ) == 1 and _is_alias_list(*values.values()):
            ((value_col, pairs),) = values.items()
        case _:
            raise SpecError(
                f"{name} must be [key, column, ...] or [key, code, {{value: [{{code: alias}}, ...]}}]"
            )
    aliases = {code: alias for pair in pairs for code, alias in pair.items()}
    long_table = LongTable(
        code_col,
        value_col,
        aliases,
        **{option: options[option] for option in PIVOT_OPTIONS & set(options)},
    )
    check_aggregates(as_list(long_table.agg))
    if ORDERED_AGGREGATES.keys() & as_list(long_table.agg) and not (
        long_table.sequence or long_table.order_by
    ):
        return replace(long_table, sequence=FILE_ORDER)
    return long_table


class _SourceListBuilder:
    """Builds the list of sources, in join order, from a spec's table entries and optional base table."""

    def __init__(
        self,
        config: Mapping[str, Any],
        tables: Mapping[str, DataFrame],
        connection: Connection | None,
    ):
        self.config = config
        self.tables = tables
        self.entries = {
            name: item
            for name, item in config.items()
            if isinstance(item, list) and name != "final_cols"
        }
        self.options = config.get("TableOptions") or {}
        label_overrides = {
            name: options["label"]
            for name, options in self.options.items()
            if "label" in options
        }
        self.labels = _derive_labels(list(self.entries)) | label_overrides
        self.steps = parse_steps(config.get("PreTransforms"))
        self.warehouse = self._warehouse_block()
        self.connection = connection or (
            CATALOG if self.warehouse is None else self.warehouse.get("connection")
        )

    def build(self) -> list[Source]:
        _reject_unknown(
            self.options, [BASE_LABEL, *self.entries], "table in TableOptions"
        )
        require_distinct_names(
            [BASE_LABEL, *self.labels.values()], "The list of sources"
        )
        _reject_unknown(self.tables, self.labels.values(), "supplied table")
        sources_by_name = {name: self._listed(name) for name in self.entries}
        matched_steps = {
            step.name for source in sources_by_name.values() for step in source.steps
        }
        if unmatched_steps := [
            step.name for step in self.steps if step.name not in matched_steps
        ]:
            raise SpecError(
                f"PreTransforms are named after a source's column, but no source lists {unmatched_steps}"
            )
        base = self._base(sources_by_name)
        sources = [
            source
            for source in sources_by_name.values()
            if base is None or source.label != base.label
        ]
        if base is not None:
            sources.insert(0, replace(base, partitions=self.config.get("npartitions")))
        if not sources:
            raise SpecError("The spec lists no sources")
        return sources

    def _warehouse_block(self) -> Mapping[str, Any] | None:
        """Return the config block named by ``data_source``, or ``None`` for local files."""
        data_source = self.config.get("data_source") or "local"
        if data_source.lower() == "local":
            return None
        block = self.config.get(find_column(self.config, data_source))
        if not block or not isinstance(block, Mapping):
            raise SpecError(
                f"The data source is {data_source!r}, but the spec has no block of that name"
            )
        return block

    def _base(self, sources_by_name: Mapping[str, Source]) -> Source | None:
        """Return the base table for the joins, if any. A warehouse block may name a listed source as the base."""
        options = self.options.get(BASE_LABEL, {})
        _reject_unknown(
            options, {"allow_repeats", "jdbc", "version"}, "option for the base table"
        )
        if self.warehouse is not None:
            origin = self._warehouse_origin({**options, **self.warehouse})
            if not origin.query and (
                name := find_column(sources_by_name, origin.table)
            ):
                return sources_by_name[name]
        elif self.config.get("tabular"):
            origin = FileOrigin(self.config["tabular"], "parquet")
        else:
            return None
        key = self.config.get("key") or next(
            (source.key for source in sources_by_name.values()), None
        )
        if key is None:
            raise SpecError("A spec with only a base table must name its key")
        return Source(
            label=BASE_LABEL,
            origin=origin,
            key=key,
            allow_repeats=bool(options.get("allow_repeats")),
            checkpointed=isinstance(origin, WarehouseOrigin),
            version=options.get("version"),
        )

    def _listed(self, name: str) -> Source:
        entries = self.entries[name]
        options = self.options.get(name, {})
        long_table = _parse_long_table(name, entries, options)
        reader_options = {
            None: WAREHOUSE_OPTIONS,
            "csv": FILE_OPTIONS | CSV_OPTIONS,
        }.get(_resolve_format(name, options), FILE_OPTIONS)
        allowed_options = (
            COMMON_OPTIONS | reader_options | (PIVOT_OPTIONS if long_table else set())
        )
        _reject_unknown(options, allowed_options, f"option for {name}")
        input_cols, trigger_cols = entries, entries[1:]
        if long_table:
            order_cols = [*as_list(long_table.order_by or ()), long_table.sequence]
            input_cols = [
                *entries[:2],
                long_table.value,
                *(col for col in order_cols if col not in (None, FILE_ORDER)),
            ]
            trigger_cols = [long_table.code, *long_table.aliases.values()]
        file_order = long_table is not None and long_table.sequence == FILE_ORDER
        return Source(
            label=self.labels[name],
            origin=self._origin(
                name, options, file_order, identifiers=entries[: 2 if long_table else 1]
            ),
            key=entries[0],
            columns=input_cols,
            long_table=long_table,
            steps=[
                step for step in self.steps if find_column(set(trigger_cols), step.name)
            ],
            allow_repeats=bool(options.get("allow_repeats")),
            version=options.get("version"),
        )

    def _origin(
        self,
        name: str,
        options: Mapping[str, Any],
        file_order: bool,
        identifiers: Sequence[str],
    ) -> Origin:
        file_format = _resolve_format(name, options)
        supplied_df = self.tables.get(self.labels[name])
        if file_format and supplied_df is None:
            reader_options = {
                option: options[option] for option in sorted(CSV_OPTIONS & set(options))
            }
            if file_format == "csv":
                # Read keys and codes as strings; parsed as numbers, 1.10 and 1.1 would collide.
                reader_options["as_text"] = identifiers
            return FileOrigin(
                self._path(options.get("path", name)),
                file_format,
                reader_options,
                file_order,
            )
        if file_order:
            raise SpecError(
                f"{name} has no file order, so its pivot needs a sequence or order_by in TableOptions"
            )
        return (
            FrameOrigin(supplied_df)
            if supplied_df is not None
            else self._warehouse_origin({"table": name, **options})
        )

    def _path(self, name: str) -> str:
        if name.startswith("/") or ":/" in name:
            return name
        if not self.config.get("absolute_path"):
            raise SpecError(
                f"The spec needs absolute_path, the folder that holds {name}"
            )
        return join(self.config["absolute_path"], name)

    def _warehouse_origin(self, options: Mapping[str, Any]) -> WarehouseOrigin:
        connection = self.connection
        if options.get("jdbc"):
            connection = {
                **(connection if isinstance(connection, Mapping) else {}),
                **options["jdbc"],
            }
        return WarehouseOrigin(connection, options.get("query"), options.get("table"))
