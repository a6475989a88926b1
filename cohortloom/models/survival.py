"""Survival analysis with follow-up time in whole days.

Subjects are first aggregated by follow-up day. Later steps work on one row per day, so their input size is bounded
by the length of follow-up regardless of the number of subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    product,
    when,
)

from cohortloom.functions.dates import timestamp_ntz_literal, whole_days_between
from cohortloom.functions.missing import get_clean_column
from cohortloom.functions.names import ColumnNames, columns, resolve_columns
from cohortloom.models.newton import (
    linear_score,
    minimise,
    outer_product_sums,
    symmetric_from_upper,
)
from cohortloom.operators.cleaning import drop_missing
from cohortloom.runtime import materialize


def add_follow_up(
    df: DataFrame, *, start: str, event_at: str, censored_at: str
) -> DataFrame:
    """Add an ``event`` indicator and ``day``, the days from ``start`` to the event, or to ``censored_at`` if none.

    Rows with a missing start or negative follow-up are dropped.
    """
    follow_up_days = whole_days_between(
        get_clean_column(df, start),
        coalesce(get_clean_column(df, event_at), timestamp_ntz_literal(censored_at)),
    )
    return df.withColumns(
        {"day": follow_up_days, "event": get_clean_column(df, event_at).isNotNull()}
    ).filter("day >= 0")


def kaplan_meier(
    follow_up_df: DataFrame, group_cols: ColumnNames, events: str = "events"
) -> DataFrame:
    """Return the number ``at_risk``, event count and Kaplan-Meier ``survival`` per group and ``day`` with an event."""
    group_cols = columns(resolve_columns(follow_up_df.columns, group_cols))
    daily_df = follow_up_df.groupBy(*group_cols, "day").agg(
        count("*").alias("_leaving"), count_if("event").alias(events)
    )
    group_window = Window.partitionBy(*group_cols)
    at_risk = F.sum("_leaving").over(group_window.orderBy(desc("day")))
    survival = product(1 - col(events) / col("at_risk")).over(
        group_window.orderBy("day")
    )
    event_days_df = daily_df.select(
        *group_cols, "day", at_risk.alias("at_risk"), events
    ).filter(col(events) > 0)
    return event_days_df.withColumn("survival", survival)


def cox_hazard_ratios(
    follow_up_df: DataFrame, terms: Sequence[str], l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a Cox proportional-hazards model and return ``hazard_ratio``, ``n_subjects`` and ``n_events`` per ``term``.

    The coefficients maximise the log partial likelihood with Breslow's method for ties, minus ``l2_penalty`` times
    half their sum of squares. Terms are not rescaled, and rows with a missing term are dropped.
    """
    covariate_cols = [f"x{index}" for index in range(len(terms))]
    covariate_exprs = [
        get_clean_column(follow_up_df, term).cast("double").alias(name)
        for term, name in zip(terms, covariate_cols)
    ]
    subjects_df = materialize(
        drop_missing(follow_up_df.select("day", "event", *covariate_exprs)), "subjects"
    )
    n_subjects, n_events, event_means = subjects_df.agg(
        count("*"),
        count_if("event"),
        array(*[avg(when(col("event"), col(name))) for name in covariate_cols]),
    ).first()
    coefficients = np.zeros(len(terms))
    if n_events:
        # The fit is shift-invariant. Centring on the event means zeroes the linear term of the log partial likelihood.
        centred_df = subjects_df.withColumns(
            {name: col(name) - mean for name, mean in zip(covariate_cols, event_means)}
        )
        coefficients = minimise(
            lambda params: _breslow_loss(
                centred_df, covariate_cols, params, l2_penalty
            ),
            coefficients,
        )
    counts = {
        "n_subjects": [n_subjects] * len(terms),
        "n_events": [n_events] * len(terms),
    }
    result_table = pa.table(
        {"term": list(terms), "hazard_ratio": np.exp(coefficients), **counts}
    )
    return follow_up_df.sparkSession.createDataFrame(result_table)


def _breslow_loss(
    centred_df: DataFrame,
    covariate_cols: Sequence[str],
    coefficients: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    daily_stats = (
        centred_df.withColumn("hazard", exp(linear_score(covariate_cols, coefficients)))
        .groupBy("day")
        .agg(
            count_if("event").alias("events"),
            outer_product_sums("hazard", ["1", *covariate_cols]).alias("sums"),
        )
        .toArrow()
        .sort_by([("day", "descending")])
    )
    event_counts = daily_stats["events"].to_numpy()
    risk_set_sums = np.cumsum(np.stack(daily_stats["sums"].to_numpy()), axis=0)[
        event_counts > 0
    ]
    moments = symmetric_from_upper(risk_set_sums, len(covariate_cols) + 1)
    event_counts = event_counts[event_counts > 0]
    total_hazard = moments[:, 0, 0]
    means = moments[:, 0, 1:] / total_hazard[:, None]
    covariances = (
        moments[:, 1:, 1:] / total_hazard[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    return (
        event_counts @ np.log(total_hazard)
        + l2_penalty * coefficients @ coefficients / 2,
        event_counts @ means + l2_penalty * coefficients,
        np.tensordot(event_counts, covariances, 1)
        + l2_penalty * np.eye(len(covariate_cols)),
    )
