"""Tests for jobs and reports on small synthetic inputs with hand-computed expected results."""

import pytest

from afterclick.days import DAY_US, HOUR_US, MINUTE_US, DayRange
from afterclick.plans import history
from afterclick.reports import (
    campaigns,
    feeds,
    funnel,
    journeys,
    quality,
    reconciliation,
    what_if,
)
from afterclick.rule import PUBLISH, SIGN_UP
from tests.building import Event, us, write_tables
from tests.comparing import sort_rows
from tests.worked_example import DAY, EVENTS, LEDGER


def noon(day_of_january):
    """Return noon on the given day of January 2024, in epoch microseconds.

    The month starts on a Monday, and each of its daily runs starts at 19:00 UTC on the same day.
    """
    return us("2024-01-01 12:00") + (day_of_january - 1) * DAY_US


def make_user_events(user, signup_day, *publish_days, **fields):
    activities = [(SIGN_UP, signup_day), *((PUBLISH, day) for day in publish_days)]
    return [Event(user, activity, noon(day), **fields) for activity, day in activities]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, events=(), tables=None, **options):
        return sort_rows(
            job(spark, write_tables(tmp_path, events, **tables or {}), **options)
        )

    return run_job


# Both users meet the activation rule on January 7 and 8. Their last publish arrives late, between those two runs.
LATE_EVENTS = [
    *make_user_events("missed", 1, 2, click="m"),
    Event("missed", PUBLISH, noon(6), "m", loaded=noon(8)),
    *make_user_events("mistimed", 1, 2, 4, click="t"),
    Event("mistimed", PUBLISH, noon(6), "t", loaded=noon(8)),
]


def test_replay_as_loaded(run):
    shared_clicks = [
        Event("seen", None, None, "t", loaded=noon(7)),
        Event("unseen", None, None, "t", loaded=noon(8)),
    ]
    assert run(
        history.replay_as_loaded,
        LATE_EVENTS + shared_clicks,
        days=DayRange("20240107", "20240108"),
    ) == [
        ("ledger", "20240107", "mistimed", None),
        ("ledger", "20240107", "seen", None),
        ("ledger", "20240108", "missed", None),
        ("primary", "20240107", "t", noon(4)),
        ("primary", "20240108", "m", noon(6)),
    ]


def test_late_row_impact(run):
    assert run(what_if.late_row_impact, LATE_EVENTS) == [
        ("20240107", "missed", "missed", noon(6), None),
        ("20240107", "mistimed", "mistimed", noon(6), noon(4)),
    ]


def test_run_delay_tradeoff(run):
    very_late_events = [
        *make_user_events("slow", 1, 2),
        Event("slow", PUBLISH, noon(6), loaded=noon(10)),
    ]
    assert run(
        what_if.run_delay_tradeoff, LATE_EVENTS + very_late_events, wait_days=(0, 1, 3)
    ) == [
        (0, 5, 2, pytest.approx(2 / 3)),
        (1, 6, 2, pytest.approx(2 / 3)),
        (3, 8, 3, 1.0),
    ]


def test_rolling_secondary_feed(run):
    events = [
        *make_user_events("u", 1, 2, 6, click="c"),
        Event("u", None, noon(7), request="msclkid=late"),
    ]
    assert run(history.rolling_secondary_feed, events) == [
        ("20240107", "c", "2024-01-06 23:00:00"),
        ("20240108", "c", "2024-01-06 23:00:00"),
        ("20240108", "late", "2024-01-07 23:00:00"),
    ]


def test_export_decisions(run):
    assert dict(
        run(
            feeds.export_decisions,
            EVENTS + make_user_events("idle", 5),
            {"reported_users": LEDGER},
            day=DAY,
        )
    ) == {
        **dict.fromkeys(["u01", "u03", "u04", "u07", "u12"], "exported"),
        "u02": "too_close",
        "u05": "no_signup",
        "u06": "too_few",
        "u08": "exported_without_click",
        "u09": "already_reported",
        "u10": "too_few",
        "idle": "no_publish",
    }


def test_cross_region_activations(run):
    split = [
        *make_user_events("split", 1, 2),
        Event("split", PUBLISH, noon(7), region="apac"),
    ]
    visitor = [
        *make_user_events("visitor", 1, 2, 7),
        Event("visitor", None, noon(3), region="emea"),
    ]
    assert run(
        what_if.cross_region_activations,
        split + visitor + make_user_events("local", 1, 2, 7),
    ) == [
        ("20240108", "split", "apac,na", True),
        ("20240108", "visitor", "emea,na", False),
    ]


def test_multi_touch_attribution(run):
    visits = [(1, 7), (1, 7), (2, 7), (4, 8), (5, 9)]
    touches = [
        Event("paid", None, noon(day), campaign=campaign) for day, campaign in visits
    ]
    assert run(
        campaigns.multi_touch_attribution,
        touches
        + make_user_events("paid", 1, 2, 4)
        + make_user_events("unpaid", 1, 2, 4),
    ) == [
        (None, 1, 1, 1.0),
        (7, 1, 0, pytest.approx(2 / 3)),
        (8, 0, 1, pytest.approx(1 / 3)),
    ]


def test_signup_cohort_retention(run):
    events = (
        make_user_events("keen", 2, 3, 5, 9)
        + make_user_events("once", 7, 13)
        + make_user_events("never", 1)
        + make_user_events("next", 8, 8, 9)
    )
    assert run(funnel.signup_cohort_retention, events) == [
        ("20240101", False, 0, 1, 2, 0.5),
        ("20240101", True, 0, 1, 1, 1.0),
        ("20240101", True, 1, 1, 1, 1.0),
        ("20240108", False, 0, 1, 1, 1.0),
    ]


def test_user_sessions(run):
    start = us("2024-01-01 23:50")
    gap = 30 * MINUTE_US
    events = [
        Event("u", None, start),
        Event("u", PUBLISH, start + gap, "b", region="emea"),
        Event("u", PUBLISH, start + gap, "a"),
        Event("u", None, start + 2 * gap + 1),
    ]
    assert run(journeys.user_sessions, events) == [
        ("u", start, start + gap, 3, 2, "a"),
        ("u", start + 2 * gap + 1, start + 2 * gap + 1, 1, 0, None),
    ]


def test_missing_feed_days(run):
    tables = {
        "exported_conversions": [("c", 1, "20240130"), ("c", 1, "20240202")],
        "reported_users": [("u", "20240201")],
        "run_triggers": [(1, 0, None, "20240131")] * 2,
    }
    assert run(reconciliation.missing_feed_days, tables=tables) == [
        ("20240131", 1, 0),
        ("20240201", 0, 1),
    ]


def test_exported_click_ages(run):
    feed = [
        *(("c", time, DAY) for time in (noon(5), noon(6) - 1, noon(2) - 1)),
        ("x", 0, DAY),
        (None, 0, DAY),
    ]
    ages = run(
        reconciliation.exported_click_ages,
        make_user_events("u", 2, 4, click="c"),
        {"exported_conversions": feed},
    )
    assert ages == [(None, 1, 1), (-1, 1, 1), (3, 2, 1)]


def test_source_quality_daily(run):
    events = [
        Event("u", PUBLISH, noon(1), "c", loaded=noon(1) + 19 * HOUR_US),
        Event(
            "u", PUBLISH.lower(), noon(1), dated=None, loaded=noon(1) + 19 * HOUR_US + 1
        ),
        Event("undefined", None, noon(1), "c"),
        Event(None, None, None),
    ]
    assert run(quality.source_quality_daily, events) == [
        ("na", None, 1, 1, 0, 0, 1, 0, 0, 0),
        ("na", "20240101", 3, 0, 1, 1, 1, 1, 1, 1),
    ]


def test_duplicate_events(run):
    event = Event(None, PUBLISH, 5, dated=None)
    events = [
        event,
        event._replace(event_id=2),
        event._replace(region="apac"),
        event._replace(click=""),
    ]
    assert run(quality.duplicate_events, events) == [
        (None, 5, PUBLISH, None, None, None, 3, 2)
    ]


def test_volume_anomalies(run):
    events = [
        Event(None, PUBLISH, noon(day))
        for day, n in enumerate([4, 4, 4, 4, 9, 1, 2], start=1)
        for _ in range(n)
    ]
    assert [
        row[3:]
        for row in run(quality.volume_anomalies, events)
        if row[:2] == ("na", PUBLISH)
    ] == [
        *[(4, 0, "no_baseline")] * 4,
        (9, 4, "spike"),
        (1, 4, "drop"),
        (2, 4, "normal"),
    ]


def test_request_parameter_profile(run):
    events = [
        Event(None, None, None, request=request)
        for request in ("a=1;a=&A=x=é", "page?a=1&=2", None)
    ]
    assert run(quality.request_parameter_profile, events) == [
        ("A", 1, 1, 0, 1, 4),
        ("a", 2, 3, 1, 2, 1),
    ]


def test_url_click_extraction_audit(run):
    requests = [
        "MSCLKID=a",
        "xmsclkid=a",
        "msclkid=a-b",
        "msclkid=a&msclkid=b",
        "msclkid=a#",
        "msclkid=a",
        "other",
    ]
    assert run(
        quality.url_click_extraction_audit,
        [Event(None, None, None, request=text) for text in requests],
    ) == [
        ("na", "clean", 2, 1),
        ("na", "cut", 1, 1),
        ("na", "missed", 1, 0),
        ("na", "prefixed", 1, 1),
        ("na", "several", 1, 1),
    ]
