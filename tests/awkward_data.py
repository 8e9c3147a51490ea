"""Edge-case input tables with many ties, boundary values, nulls, duplicates and unusual strings.

All data is synthetic, including the deliberately malformed lines and file names.
"""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from random import Random

from afterclick.days import DAY_US, HOUR_US, MINUTE_US, DayRange
from afterclick.rule import PUBLISH, SIGN_UP
from afterclick.sources.schemas import REGIONS
from tests.building import Event, us, write_tables

_START_US = us("2024-03-27 00:00")
_DAYS = list(DayRange("20240401", "20240412"))
# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    " a",
    "a ",
    "A",
    "null",
    'q"t',
    "c,d",
    "b\\s",
    "#x",
    "l\nf",
    "c\rr",
    "é",
    "￮",
    "\U0001f600",
]
_USERS = [
    None,
    "undefined",
    "Undefined",
    *_EDGE_CASE_STRINGS,
    *(f"u{i}" for i in range(130)),
]
_ACTIVITIES = (
    [SIGN_UP] * 3
    + [PUBLISH] * 9
    + ["Viewed", "", None, PUBLISH.lower(), f"{SIGN_UP} ", f"{SIGN_UP}é"]
)
_TIME_OFFSETS_US = [0] * 6 + [
    1,
    -1,
    15 * MINUTE_US,
    30 * MINUTE_US,
    30 * MINUTE_US + 1,
    HOUR_US,
    HOUR_US - 1,
    -5 * MINUTE_US,
]
_REQUEST_PIECES = [
    *(
        "msclkid=",
        "msclkid=m1",
        "msclkid=m_2",
        "xmsclkid=m3",
        "MSCLKID=m4",
        "msclkid%3Dm5",
        "msclkid=é",
        "msclKid",
    ),
    *(";", ";", "&", "&", "?", "#", "-", "\n", "=", "a=1", "a=", "b=c=d", "é=ü", ""),
]
_FILE_NAMES = [
    *(
        f"outbound/API[CM]_config[prod]_size[4]_{day}.ndjson"
        for day in [*_DAYS[::2], "99999999"]
    ),
    "outbound/API[CM]_config[prod]_size[4.0]_20240402.ndjson",
    "outbound/API[CM]_config[test]_size[0.0001]_20240402.ndjson",
    "outbound/API[CM]_config[test]_size[0.0000459]_00000001.ndjson",
    "outbound/API[cm]_config[prod]_size[0]_20240402.ndjson",
    "outbound/API[CM]_config[prod]_size[4]_20240402.ndjson\n",
    "outbound/API[CM]_config[prod]_size[4.]_size[0.001]_20240402.ndjson",
    "outbound/API[CM]_config[prod]_size[4]_2024040٢.ndjson",
    "",
]
_MALFORMED_LINES = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"timestampMicros":1}]',
        "{}",
        '{"gclid":"a"',
        "{'timestampMicros':1}",
    ),
    *(
        '{"timestampMicros":1} x',
        '{"timestampMicros":1}{}',
        '{"timestampMicros":1},{}',
        '{"timestampMicros":1}]',
    ),
    *(
        f'{{"gclid":"a","timestampMicros":{ts}}}'
        for ts in ("-1", "1.0", "true", "[1]", "9" * 18, "9" * 19, "01")
    ),
    *(
        f'{{"gclid":"a","timestampMicros":"{ts}"}}'
        for ts in ("", "007", " 1", "1\\n", "١", "+1")
    ),
    *(
        '{"GCLID":"a","timestampMicros":1}',
        '{"gclid":"a","timestampmicros":1}',
        ' {"gclid":" ","timestampMicros":1} ',
    ),
]
_PROFILES = [
    ("CM", "prod", "acct-1", ("gclid", ("cfg-1", None, 1))),
    ("CM", "test", None, None),
]
_ZONES = [
    "Australia/Sydney",
    "Pacific/Kiritimati",
    "Etc/GMT+12",
    "UTC",
    "australia/sydney",
    "+10:00",
    "",
    None,
]
_TRIGGER_DAYS = ["${yesterday}"] * 8 + [
    "20240406",
    "20240229",
    "20230229",
    "20240406\n",
    "٢٠٢٤٠٤٠٦",
    "2024-4-6",
    None,
]


def _random_timestamp(rng: Random, start_us: int, days: int) -> int:
    return (
        start_us + rng.randrange(2 * days) * 12 * HOUR_US + rng.choice(_TIME_OFFSETS_US)
    )


def generate_edge_case_events(seed: int) -> list[Event]:
    """Generate several days of events per user, clustered near midnight and noon, with load times near run starts."""
    rng, events = Random(seed), []
    for user_index, user in enumerate(_USERS):
        first_day_us = _START_US + rng.randrange(18) * DAY_US
        days = rng.choice([2, 3, 5, 9, 16])
        for _ in range(rng.choice([3, 6, 9, 14, 50])):
            event_us = _random_timestamp(rng, first_day_us, days)
            run_start_us = (
                event_us // DAY_US * DAY_US
                + rng.choice([19, 20]) * HOUR_US
                + rng.choice([0, 0, 1])
            )
            shared_click_id = (
                f"c{user_index + 1}"
                if rng.random() < 0.7
                else rng.choice([*_EDGE_CASE_STRINGS, "m1"])
            )
            event = Event(
                user,
                rng.choice(_ACTIVITIES),
                rng.choice([event_us] * 30 + [None]),
                rng.choice(
                    [f"c{user_index}"] * 8
                    + [f"d{user_index}"] * 4
                    + [None] * 4
                    + [shared_click_id]
                ),
                rng.choice(
                    [
                        "".join(rng.choices(_REQUEST_PIECES, k=6)),
                        f"msclkid=n{user_index}",
                        None,
                    ]
                ),
                rng.choice([date(2024, 4, 1)] * 4 + [None]),
                rng.choice([rng.randrange(1200)] * 20 + [None]),
                rng.choice(
                    [
                        None,
                        -1,
                        0,
                        user_index % 9,
                        user_index % 9,
                        2**60 + user_index % 3,
                    ]
                ),
                rng.choice([None, "Desktop", "Mobile"]),
                rng.choice(
                    [
                        None,
                        event_us,
                        event_us - HOUR_US,
                        event_us + 19 * HOUR_US,
                        run_start_us + rng.randrange(9) * DAY_US,
                    ]
                ),
                rng.choice([REGIONS[user_index % 4]] * 8 + list(REGIONS)),
            )
            events += [event] * rng.choice([1] * 8 + [2])
            if rng.random() < 0.05:
                events.append(
                    event._replace(
                        region=rng.choice(REGIONS), loaded=run_start_us + DAY_US
                    )
                )
    pre_epoch_events = (
        (SIGN_UP, -3 * DAY_US - 1),
        (PUBLISH, -2 * DAY_US),
        (PUBLISH, -12 * HOUR_US - 1),
    )
    return events + [
        Event("early", activity, event_us, "early")
        for activity, event_us in pre_epoch_events
    ]


def write_edge_case_data(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    events = generate_edge_case_events(seed)
    exported = [
        (
            event.click,
            (event.at or 0) + rng.choice([0, 0, 0, 1, 6 * HOUR_US, -40 * DAY_US]),
            rng.choice(_DAYS),
        )
        for event in rng.choices(events, k=300)
    ]
    exported += [*exported[:20], ("unknown", _START_US, "20240301")]
    well_formed_lines = [
        (
            f"outbound/API[CM]_config[prod]_size[4]_{day}.ndjson",
            json.dumps({"gclid": click_id, "timestampMicros": event_us}),
        )
        for click_id, event_us, day in exported[:250]
    ]
    lines = well_formed_lines + [
        (rng.choice(_FILE_NAMES), line) for _, line in well_formed_lines
    ]
    lines += [
        (file_name, line)
        for line in _MALFORMED_LINES
        for file_name in (_FILE_NAMES[0], rng.choice(_FILE_NAMES))
    ]
    dst_window_start_us = us("2024-04-05 13:00")
    triggers = [
        (
            message_id,
            _random_timestamp(rng, dst_window_start_us, 4),
            rng.choice(_ZONES),
            rng.choice(_TRIGGER_DAYS),
        )
        for message_id in range(120)
    ]
    user_ids = [None, *range(30)]
    event_types = ["signup", "purchase", "purchase", "Signup", None]
    return write_tables(
        data_dir,
        events,
        exported_conversions=exported,
        reported_users=sorted(
            {(rng.choice(_USERS[1:]), rng.choice(_DAYS[1:])) for _ in range(50)}
        ),
        outbound_lines=[
            (3 * i - 50, file_name, line, _START_US)
            for i, (file_name, line) in enumerate(lines)
        ],
        upload_profiles=_PROFILES,
        run_triggers=triggers + triggers[:10],
        events=[
            (
                rng.choice(user_ids),
                _random_timestamp(rng, _START_US, 20),
                rng.choice(event_types),
            )
            for _ in range(500)
        ],
    )
