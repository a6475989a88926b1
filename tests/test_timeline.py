import random
from datetime import datetime, timedelta
from math import inf, nan

import pytest

from cohortloom.operators import timeline
from tests.helpers import assert_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def day_to_timestamp(day_offset):
    return datetime(2021, 3, 1) + timedelta(days=day_offset)


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join_matches_brute_force_search(frame, ahead):
    rng = random.Random(4)

    def sample_key_and_timestamp():
        return rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice(
            [None, *[day_to_timestamp(rng.randrange(900))] * 9]
        )

    events = [sample_key_and_timestamp() for _ in range(500)]
    records = [
        (*sample_key_and_timestamp(), rng.choice([None, inf, 1.0, 2.0, 3.0]))
        for _ in range(150)
    ]

    def find_expected_value(key, event_time):
        candidates = [
            (t, v)
            for k, t, v in records
            if k == key and t and v and (t >= event_time if ahead else t <= event_time)
        ]
        return (
            min((abs(t - event_time), v) for t, v in candidates)[1]
            if candidates
            else None
        )

    joined_df = timeline.as_of_join(
        frame("id string, at timestamp_ntz", events),
        {"v": frame("id string, at timestamp_ntz, v double", records)},
        "id",
        "at",
        ahead=ahead,
    )
    assert_rows(
        joined_df,
        [
            (key, event_time, find_expected_value(key, event_time))
            for key, event_time in set(events)
            if key and event_time
        ],
    )


def test_record_at_event_time_counts_as_pre_event(frame):
    events_df = frame(
        "id string, start timestamp_ntz",
        [("a", day_to_timestamp(5)), ("b", day_to_timestamp(5))],
    )
    records = [
        ("a", day_to_timestamp(5), 1, 10.0),
        ("a", day_to_timestamp(5), 2, 11.0),
        ("a", day_to_timestamp(6), 3, inf),
        ("a", day_to_timestamp(7), 0, 15.0),
    ]
    df = frame("id string, at timestamp_ntz, n long, v double", records)
    pre_post_df = timeline.add_pre_post_values(
        events_df, df, "id", event_at="start", at="at", value="v", sequence="n"
    )
    assert_rows(
        pre_post_df,
        [
            (
                "a",
                day_to_timestamp(5),
                day_to_timestamp(5),
                11.0,
                day_to_timestamp(7),
                15.0,
                4.0,
            ),
            ("b", day_to_timestamp(5), *[None] * 5),
        ],
    )


def test_first_last_change_orders_by_event_time_and_deduplicates(frame):
    rows = [
        ("a", day_to_timestamp(1) - ONE_MICROSECOND, 1, 7.0),
        ("a", day_to_timestamp(1) - ONE_MICROSECOND, 1, 7.0),
        ("a", day_to_timestamp(0), 2, 9.0),
        ("a", day_to_timestamp(3), 3, nan),
    ]
    df = frame("id string, at timestamp_ntz, n long, v double", rows)
    trends_df = timeline.first_last_change(df, "id", at="at", value="v", sequence="n")
    assert_rows(trends_df, [("a", 2, 9.0, 7.0, -2.0, 86_399)])


def test_yearly_means_returns_one_row_per_year_with_data(frame):
    x_df = frame(
        "id string, at timestamp_ntz, x double",
        [
            ("a", day_to_timestamp(0), 1.0),
            ("a", day_to_timestamp(1), 2.0),
            ("a", day_to_timestamp(800), inf),
        ],
    )
    y_df = frame(
        "id string, at timestamp_ntz, y double",
        [("a", day_to_timestamp(400), 5.0), ("a", None, 6.0)],
    )
    assert_rows(
        timeline.yearly_means({"x": x_df, "y": y_df}, "id", "at"),
        [("a", 2021, 1.5, None), ("a", 2022, None, 5.0)],
    )


def test_episode_ends_only_when_gap_exceeds_threshold(frame):
    timestamps = [
        day_to_timestamp(0),
        day_to_timestamp(0),
        day_to_timestamp(1),
        day_to_timestamp(31),
        day_to_timestamp(61) + ONE_MICROSECOND,
        datetime(1969, 12, 20),
        datetime(1970, 1, 25),
        None,
    ]
    df = frame("id int, at timestamp_ntz", [(1, ts) for ts in timestamps])
    episodes_df = timeline.build_episodes(df, "id", "at", timedelta(days=30))
    isolated_timestamps = [
        day_to_timestamp(61) + ONE_MICROSECOND,
        datetime(1969, 12, 20),
        datetime(1970, 1, 25),
    ]
    assert_rows(
        episodes_df,
        [
            (1, day_to_timestamp(0), day_to_timestamp(31), 3),
            *[(1, ts, ts, 1) for ts in isolated_timestamps],
        ],
    )
