"""Read plain and compressed CSV files, preserving text values exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from cohortloom.functions.names import column, resolve_column, resolve_columns
from cohortloom.sources.csv_records import unquote_cell, read_records
from cohortloom.sources.listing import FILE_ORDER

NULL_VALUES = ("", "NA")

# Missing-number markers written by spreadsheets and DataFrame libraries. In string columns these are ordinary values.
_MISSING_NUMBER_PATTERN = r"(?i)\A\s*(#?n/a|<na>|na|nan|none|null)?\s*\z"

# Type inference patterns, narrowest type first. Every cell in a column must match for the type to be inferred.
# A leading zero indicates a code or pseudonym, which must remain a string (007 must not become 7).
_TYPE_PATTERNS = {
    "bigint": r"(?!0\d)[+-]?\d{1,19}",
    "decimal(38, 0)": r"(?!0\d)[+-]?\d{1,38}",
    "double": r"(?i)(?!0\d)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
    "boolean": r"(?i)true|false",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?",
}


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    file_order: bool = False,
    schema: StructType | str | None = None,
    as_text: Sequence[str] = (),
    null_values: Sequence[str] = NULL_VALUES,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multiline: bool = True,
    short_rows: bool = True,
) -> DataFrame:
    """Read the named columns from CSV files that have the same header.

    Outside quotes, LF and CRLF both end a record, and blank lines are skipped. Records with fewer cells than the
    header are padded with nulls, or raise an error if ``short_rows`` is false. Line breaks in quoted cells are
    preserved, or raise an error if ``multiline`` is false. Extra cells and bytes invalid in ``encoding`` always raise.

    ``schema`` specifies types by column name: other columns remain strings, and a value that cannot be cast raises
    an error. Without a schema, types are inferred in an extra pass, except for the columns in ``as_text``.
    Unquoted empty cells and values in ``null_values`` are read as null.
    """
    header, records_df = read_records(
        spark,
        path,
        delimiter=delimiter,
        encoding=encoding,
        multiline=multiline,
        short_rows=short_rows,
    )
    # DataFrame libraries write their row index as an unnamed column.
    available = [name for name in header if name]
    selected = resolve_columns(available, names or available)
    string_cols = [
        unquote_cell(get("cells", header.index(name))).alias(name) for name in selected
    ]
    raw_df = records_df.select(
        *string_cols, *([FILE_ORDER] if file_order else [])
    ).withColumns(
        {
            name: when(~column(name).isin(list(null_values)), column(name))
            for name in selected
        }
    )
    if schema is None:
        types = _infer_types(
            raw_df,
            [
                name
                for name in selected
                if name not in resolve_columns(available, as_text)
            ],
        )
    else:
        types = _declared_types(schema, available)
    return raw_df.withColumns(
        {name: _cast_or_raise(name, types.get(name, "string")) for name in selected}
    )


def _declared_types(schema: StructType | str, header: Sequence[str]) -> dict[str, str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {
        resolve_column(header, field.name): field.dataType.simpleString()
        for field in fields
    }


def _infer_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    def infer_column_type(cell: Column) -> Column:
        candidates = []
        for data_type, pattern in _TYPE_PATTERNS.items():
            matches_type = (
                cell.rlike(rf"\A(?:{pattern})\z") & cell.try_cast(data_type).isNotNull()
            )
            candidates.append(
                when(
                    bool_and(when(~cell.rlike(_MISSING_NUMBER_PATTERN), matches_type)),
                    data_type,
                )
            )
        return coalesce(*candidates, lit("string"))

    return (
        dict(
            zip(
                names,
                df.agg(*[infer_column_type(column(name)) for name in names]).first(),
            )
        )
        if names
        else {}
    )


def _cast_or_raise(name: str, data_type: str) -> Column:
    cell = column(name)
    if data_type == "string":
        return cell
    error_msg = concat(
        lit(f"CSV column {name} holds a value that is no {data_type}: "), cell
    )
    return coalesce(
        cell.try_cast(data_type),
        when(~cell.rlike(_MISSING_NUMBER_PATTERN), raise_error(error_msg)),
    )
