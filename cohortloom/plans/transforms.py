"""The registry of transforms that a spec can call by name, with support for custom transforms.

A built-in transform is a thin adapter: it takes a DataFrame, the :class:`Transformer` that runs it and the spec's
arguments, and delegates to an operator.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from cohortloom import presets
from cohortloom.errors import SpecError
from cohortloom.functions.dates import YEAR_FIRST_FORMATS
from cohortloom.functions.flags import contains_term, in_codes
from cohortloom.functions.missing import get_clean_column
from cohortloom.functions.names import ColumnNames, as_list, resolve_columns
from cohortloom.operators import cleaning
from cohortloom.operators.joins import combine_branches, map_values
from cohortloom.operators.reductions import (
    Reduction,
    as_table,
    first_row_reduction,
    max_value,
    max_score,
)

Transform = Callable[..., DataFrame]
DateListener = Callable[[str, DataFrame], None]
Result = DataFrame | Reduction


@dataclass(frozen=True)
class Step:
    """One transform entry in a spec: a call to ``func`` with ``kwargs``. ``name`` is the default ``out_col``."""

    name: str
    func: str
    kwargs: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, name: str, entry: Any) -> Step:
        if not isinstance(entry, Mapping) or not isinstance(entry.get("func"), str):
            raise SpecError(
                f'The transform {name!r} must look like {{"func": ..., "kwargs": {{...}}}}'
            )
        return cls(name, entry["func"], dict(entry.get("kwargs") or {}))

    @property
    def is_built_in(self) -> bool:
        return all(step.func in BUILT_IN_TRANSFORMS for step in self.walk())

    def walk(self) -> Iterator[Step]:
        """Yield this step and all nested steps."""
        yield self
        if self.func == "chain":
            for branch in _parse_branches(
                self.kwargs.get("funcs") or (), self.kwargs.get("kwargs")
            ).values():
                for step in branch:
                    yield from step.walk()


def parse_steps(
    entries: Mapping[str, Any] | None, *, name_is_output: bool = False
) -> list[Step]:
    """Parse a ``{name: {"func": ..., "kwargs": ...}}`` section into steps, preserving their order."""
    steps = [Step.parse(name, entry) for name, entry in (entries or {}).items()]
    return (
        [replace(step, kwargs={**step.kwargs, "out_col": step.name}) for step in steps]
        if name_is_output
        else steps
    )


@dataclass(frozen=True)
class Transformer:
    """Runs steps with the built-in transforms and any ``custom`` ones of the form ``func(df, **kwargs) -> df``.

    ``on_dates`` is called with the name of each parsed date column and a lazy DataFrame of its unparseable rows.
    """

    custom: Mapping[str, Transform] = field(default_factory=dict)
    key: str | None = None
    date_options: Mapping[str, Any] = field(default_factory=dict)
    on_dates: DateListener | None = None

    def __post_init__(self) -> None:
        if shadowed := sorted(BUILT_IN_TRANSFORMS.keys() & self.custom.keys()):
            raise SpecError(f"The names {shadowed} belong to built-in transforms")

    def check(self, steps: Sequence[Step]) -> None:
        """Validate transform names and arguments without reading any data."""
        for step in steps:
            for nested in step.walk():
                self._bind(nested, None)

    def run(self, start: Result, steps: Sequence[Step]) -> Result:
        """Apply steps in order. A final ``Reduction`` is returned as is, so that the caller can still combine it."""
        for step in steps:
            start = self._bind(step, as_table(start))()
        return start

    def keys(self, key_cols: ColumnNames | None) -> list[str]:
        if not (key_cols or self.key):
            raise SpecError("This transform needs the name of the key column")
        return as_list(key_cols or self.key)

    def _bind(self, step: Step, df: DataFrame | None) -> Callable[[], Result]:
        registry = {**BUILT_IN_TRANSFORMS, **self.custom}
        if step.func not in registry:
            raise SpecError(
                f"Unknown transform {step.func!r}; the known ones are {sorted(registry)}"
            )
        signature = inspect.signature(registry[step.func])
        args = (df, self) if step.func in BUILT_IN_TRANSFORMS else (df,)
        kwargs = {"out_col": step.name, **step.kwargs}
        accepts_kwargs = any(
            param.kind is param.VAR_KEYWORD for param in signature.parameters.values()
        )
        if not accepts_kwargs and "out_col" not in signature.parameters:
            del kwargs["out_col"]
        try:
            signature.bind(*args, **kwargs)
        except TypeError as error:
            raise SpecError(
                f"Wrong arguments for {step.func!r} in {step.name!r}: {error}"
            ) from None
        return partial(registry[step.func], *args, **kwargs)


def apply_transforms(
    df: DataFrame,
    entries: Mapping[str, Any],
    *,
    custom: Mapping[str, Transform] | None = None,
    key: str | None = None,
) -> DataFrame:
    """Apply named transforms in order, each with its entry's name as ``out_col``. ``entries`` is left unchanged."""
    steps = parse_steps(entries, name_is_output=True)
    transformer = Transformer(custom or {}, key)
    transformer.check(steps)
    return as_table(transformer.run(df, steps))


def _parse_dates(df, runner, *, col_to_date, formats=None, strict=None, trim=None):
    overrides = {"formats": formats, "strict": strict, "trim": trim}
    options = {"formats": YEAR_FIRST_FORMATS, **runner.date_options}
    options |= {name: value for name, value in overrides.items() if value is not None}
    if runner.on_dates and not options.get("strict"):
        status_df = cleaning.parse_dates(df, col_to_date, status="_status", **options)
        runner.on_dates(col_to_date, status_df.filter("_status = 'bad'"))
    return cleaning.parse_dates(df, col_to_date, **options)


def _keep_first(df, runner, *, sort_col, drop_col=None):
    return first_row_reduction(df, runner.keys(drop_col), sort_col)


def _keep_earliest(
    df,
    runner,
    *,
    col_to_date,
    sort_col=None,
    drop_col=None,
    formats=None,
    strict=None,
    trim=None,
):
    parsed_df = _parse_dates(
        df, runner, col_to_date=col_to_date, formats=formats, strict=strict, trim=trim
    )
    return first_row_reduction(
        parsed_df, runner.keys(drop_col), sort_col or col_to_date
    )


def _smoking_flag(df, runner, *, smoking, id_col=None):
    score = max_score(df, smoking, presets.SMOKING_SCORES, presets.MISSING_LABEL)
    return Reduction.of(df, runner.keys(id_col), score)


def _keyword_flags(df, runner, *, disease, search_col, id_col=None):
    flags = [
        max_value(term, contains_term(get_clean_column(df, search_col), term))
        for term in as_list(disease)
    ]
    return Reduction.of(df, runner.keys(id_col), *flags)


def _code_flag(df, runner, *, meds, out_col, codes, id_col=None):
    return Reduction.of(
        df,
        runner.keys(id_col),
        max_value(out_col, in_codes(get_clean_column(df, meds), codes)),
    )


def _difference(df, runner, *, out_col, start, end, level=None):
    return cleaning.add_difference(df, out_col, start=start, end=end, level=level)


def _recode(df, runner, *, out_col, map):
    return map_values(df, out_col, map)


def _fill(df, runner, *, values):
    return cleaning.fill_missing(df, values)


def _drop(df, runner, *, subset=None):
    return cleaning.drop_missing(df, subset)


def _replace(df, runner, *, sentinel, label=None, subset=None):
    keys = resolve_columns(df.columns, runner.key) if runner.key else []
    return cleaning.replace_sentinel(
        df, sentinel, label, subset or [name for name in df.columns if name not in keys]
    )


def _rename(df, runner, *, names):
    return cleaning.rename_columns(df, names)


def _select(df, runner, *, columns):
    return cleaning.select_columns(df, columns)


def _fan_out(df, runner, *, funcs, kwargs=None, merge_id=None):
    results = {
        label: runner.run(df, steps)
        for label, steps in _parse_branches(funcs, kwargs).items()
    }
    if not results:
        raise SpecError("chain needs at least one entry in funcs")
    return combine_branches(df, runner.keys(merge_id), results)


def _parse_branches(
    funcs: Sequence[str] | Mapping[str, Any], kwargs: Mapping[str, Any] | None
) -> dict[str, list[Step]]:
    """Parse the branches of a ``chain`` transform into lists of steps.

    ``funcs`` either lists transforms, with their arguments in ``kwargs``, or maps branch names to lists of entries.
    """
    if isinstance(funcs, Mapping):
        return {
            label: [Step.parse(label, entry) for entry in entries]
            for label, entries in funcs.items()
        }
    return {func: [Step(func, func, (kwargs or {}).get(func) or {})] for func in funcs}


# Built-in transforms, keyed by the name used in specs.
BUILT_IN_TRANSFORMS: Mapping[str, Callable[..., Result]] = {
    "ace": partial(_code_flag, codes=presets.ACE_INHIBITORS),
    "beta": partial(_code_flag, codes=presets.BETA_BLOCKERS),
    "chain": _fan_out,
    "codeflag": _code_flag,
    "datetime": _parse_dates,
    "datetime_keepfirst": _keep_earliest,
    "diagnoseprocess_simple": _keyword_flags,
    "diff": _difference,
    "dropna": _drop,
    "fillna": _fill,
    "keepfirst": _keep_first,
    "map": _recode,
    "rename": _rename,
    "replace": _replace,
    "select": _select,
    "smokerprocess": _smoking_flag,
}
