"""Metrics collection and reporting for job runs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableMetrics:
    """A table's row and column counts, and the number of unparseable values per date column parsed upstream."""

    rows: int
    columns: int
    unreadable_dates: dict[str, int] = field(default_factory=dict)


class TableMetricsCollector:
    """Tracks the date columns that a plan parses and computes table metrics after the write.

    Metrics use separate counts because observing them during the write would double-count retried work. Row counts
    come from Parquet footers; counting unparseable dates takes an extra scan of the date column.
    """

    def __init__(self) -> None:
        self._unreadable: dict[str, DataFrame] = {}

    def note_dates(self, name: str, unparseable_df: DataFrame) -> None:
        self._unreadable.setdefault(name.lower(), unparseable_df)

    def measure(self, output_df: DataFrame) -> TableMetrics:
        unparseable_counts = {name: df.count() for name, df in self._unreadable.items()}
        return TableMetrics(
            output_df.count(), len(output_df.columns), unparseable_counts
        )


@dataclass
class RunReport:
    """Summary of a run: sources built or reused, table sizes by stage, and unparseable date counts by column."""

    output_path: str | None = None
    built: list[str] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)
    stages: dict[str, dict[str, int]] = field(default_factory=dict)
    unreadable_dates: dict[str, int] = field(default_factory=dict)

    def add(self, stage: str, table_name: str, metrics: TableMetrics) -> None:
        self.stages[stage] = {"rows": metrics.rows, "columns": metrics.columns}
        self.unreadable_dates |= {
            f"{table_name}.{name}": count
            for name, count in metrics.unreadable_dates.items()
        }

    def lines(self) -> list[str]:
        return [
            f"Built: {', '.join(self.built) or 'nothing'}",
            f"Reused: {', '.join(self.reused) or 'nothing'}",
            *(
                f"{name}: {size['rows']} rows, {size['columns']} columns"
                for name, size in self.stages.items()
            ),
            *(
                f"{name}: {count} unreadable dates"
                for name, count in self.unreadable_dates.items()
            ),
        ]
