"""Tests for the activation operators against a reference implementation, using non-default rules and schedules."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from afterclick.days import DAY_US, HOUR_US, DayRange, Schedule
from afterclick.operators.activation import activations, compute_activation_times
from afterclick.operators.feeds import last_touches, url_clicks
from afterclick.operators.timeline import SLICE_US
from afterclick.operators.windows import DailyWindows, filter_valid_events
from afterclick.rule import PUBLISH, SIGN_UP, ActivationRule
from afterclick.sources.inputs import Inputs
from tests.building import Event, write_tables
from tests.comparing import sort_rows

RULES = [
    ActivationRule(lookback_days=1, min_repeats=1, min_gap_hours=0),
    ActivationRule(lookback_days=3, min_repeats=4, min_gap_hours=24),
    ActivationRule(signup=PUBLISH, lookback_days=2),
]
WINDOWS = [
    *(DailyWindows(rule=rule) for rule in RULES),
    DailyWindows(DayRange("19700103", "19700106"), RULES[1], Schedule("UTC", 0)),
    DailyWindows(DayRange("19700104", "19700104"), RULES[0], Schedule("UTC", 0)),
]


def generate_midnight_events():
    """Yield many events per user within seconds of midnight, so sign-ups fall between publishes in one time slice."""
    rng = Random(8)
    offsets = [0, 0, 1, -1, *(step * SLICE_US // 3 for step in range(-4, 4))]
    for _ in range(1500):
        event_time = rng.randrange(-1, 6) * DAY_US + rng.choice(offsets)
        yield Event(
            f"u{rng.randrange(30)}",
            rng.choice([SIGN_UP, PUBLISH, PUBLISH, PUBLISH, None]),
            event_time,
            click=rng.choice(["a", "b", None]),
            request=rng.choice(["msclkid=m", None]),
            dated=rng.choice([date(1970, 1, 1), None]),
            loaded=rng.choice([None, event_time + rng.randrange(5) * DAY_US]),
        )


HISTORIES = defaultdict(list)
for crowded in generate_midnight_events():
    HISTORIES[crowded.user].append(crowded)


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_tables(tmp_path_factory.mktemp("crowded"), generate_midnight_events()),
    ).events()


def reference_activation(rows, rule):
    """Return the sign-up, first and last publish times and dated publish count, or None if the rule is not met."""
    signup_time = min(
        (row.at for row in rows if row.activity == rule.signup), default=float("inf")
    )
    publishes = [
        row for row in rows if row.activity == rule.publish and row.at > signup_time
    ]
    times = [row.at for row in publishes]
    n_dated = sum(row.dated is not None for row in publishes)
    if (
        n_dated >= rule.min_repeats
        and max(times) - min(times) > rule.min_gap_hours * HOUR_US
    ):
        return signup_time, min(times), max(times), n_dated
    return None


@pytest.mark.parametrize("windows", WINDOWS)
def test_activations_last_touches_and_url_clicks_match_reference(events, windows):
    activated, touches, urls = [], Counter(), []
    for day in windows.days.numbers if windows.days else range(-3, 12):
        for user, history in HISTORIES.items():
            rows = [
                row
                for row in history
                if 0 <= day * DAY_US - row.at <= windows.rule.lookback_days * DAY_US
            ]
            loaded_rows = [
                row
                for row in rows
                if not windows.schedule or (row.loaded or 0) <= (day + 1) * DAY_US
            ]
            if activation := reference_activation(loaded_rows, windows.rule):
                activated.append((day, user, *activation))
                touches.update(
                    (day, user, row.click, row.at)
                    for row in loaded_rows
                    if row.at == activation[2]
                )
                urls += [(day, user, "m", row.at) for row in loaded_rows if row.request]
    assert activated
    assert sort_rows(activations(events, windows)) == sort_rows(activated)
    assert sort_rows(last_touches(events, windows)) == sort_rows(
        (*touch, count) for touch, count in touches.items()
    )
    assert sort_rows(url_clicks(events, windows)) == sort_rows(urls)


@pytest.mark.parametrize("rule", RULES)
def test_activation_times_match_reference(events, rule):
    expected = []
    for user, rows in HISTORIES.items():
        signup_times = [row.at for row in rows if row.activity == rule.signup]
        qualifying_times = [
            event.at
            for event in rows
            if reference_activation([row for row in rows if row.at <= event.at], rule)
        ]
        expected += (
            [(user, min(signup_times), min(qualifying_times, default=None))]
            if signup_times
            else []
        )
    assert sort_rows(
        compute_activation_times(filter_valid_events(events), rule)
    ) == sort_rows(expected)
