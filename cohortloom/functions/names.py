"""Column name quoting and resolution. Names are case-insensitive and may contain any character."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cohortloom.errors import SpecError, UnknownColumnError

ColumnNames = str | Sequence[str]


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots in a code or search term are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def find_column(available: Iterable[str], name: str) -> str | None:
    """Return the case-insensitive match for ``name`` in ``available``, or ``None``."""
    matches = [
        candidate for candidate in available if candidate.lower() == name.lower()
    ]
    if len(matches) > 1:
        raise SpecError(f"The name {name!r} is ambiguous: it matches {matches}")
    return matches[0] if matches else None


def resolve_column(available: Sequence[str], name: str) -> str:
    """Return the case-insensitive match for ``name`` in ``available``, or raise ``UnknownColumnError``."""
    match = find_column(available, name)
    if match is None:
        raise UnknownColumnError(
            f"Unknown column {name!r}; the table has {list(available)}"
        )
    return match


def resolve_columns(available: Sequence[str], names: ColumnNames) -> list[str]:
    """Resolve and deduplicate column names, preserving their order."""
    return list(
        dict.fromkeys(resolve_column(available, name) for name in as_list(names))
    )


def require_distinct_names(names: Iterable[str], context: str) -> None:
    """Raise ``SpecError`` on duplicate column names, ignoring case as Spark does."""
    seen = set()
    for name in names:
        if name.lower() in seen:
            raise SpecError(f"{context} uses the name {name!r} twice")
        seen.add(name.lower())
