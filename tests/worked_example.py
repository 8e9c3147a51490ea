"""One week of synthetic events with hand-computed expected results. Each user covers one edge case of the rules."""

from datetime import datetime, timezone

from afterclick.rule import PUBLISH, SIGN_UP
from tests.building import Event, us

DAY = "20240110"
TRIGGER = datetime(2024, 1, 10, 19, tzinfo=timezone.utc)
OTHER_ACTIVITY = "Floodlight - Draft Saved"
LEDGER = [("u09", "20240109")]

EVENTS = [
    # Events span all regions. The earliest sign-up is used; URL ids count even before it or after the last publish.
    Event(
        "u01",
        OTHER_ACTIVITY,
        us("2024-01-03 09:00"),
        "g01",
        "a=1;msclkid=m1",
        region="apac",
    ),
    Event(
        "u01", SIGN_UP, us("2024-01-03 10:00"), "g01", "msclkid=m2-tail", region="apac"
    ),
    Event(
        "u01",
        PUBLISH,
        us("2024-01-04 10:00"),
        "g01",
        "msclkid=&MSCLKID=m3",
        region="emea",
    ),
    Event(
        "u01",
        SIGN_UP,
        us("2024-01-05 10:00"),
        "g01",
        "xmsclkid=m4;msclkid=m5",
        region="latam",
    ),
    Event("u01", PUBLISH, us("2024-01-06 10:00"), "g01"),
    Event(
        "u01",
        OTHER_ACTIVITY,
        us("2024-01-08 14:00"),
        "g01",
        "msclkid=m1&b=2",
        region="apac",
    ),
    # Publishes exactly 24 hours apart do not qualify; a gap one microsecond longer does.
    Event("u02", SIGN_UP, us("2024-01-03 10:00"), "g02", "msclkid=m6"),
    Event("u02", PUBLISH, us("2024-01-04 10:00"), "g02"),
    Event("u02", PUBLISH, us("2024-01-05 10:00"), "g02"),
    Event("u03", SIGN_UP, us("2024-01-03 10:00"), "g03"),
    Event("u03", PUBLISH, us("2024-01-04 10:00"), "g03"),
    Event("u03", PUBLISH, us("2024-01-05 10:00") + 1, "g03"),
    # Window bounds are inclusive; events one microsecond outside are excluded. Attribution uses the last publish.
    Event("u04", SIGN_UP, us("2024-01-03 00:00"), "g04"),
    Event("u04", PUBLISH, us("2024-01-04 10:00"), "g04"),
    Event("u04", PUBLISH, us("2024-01-07 10:00"), "g04w"),
    Event("u04", PUBLISH, us("2024-01-10 00:00"), "g04"),
    Event("u04", PUBLISH, us("2024-01-10 00:00") + 1, "g04x"),
    Event("u05", SIGN_UP, us("2024-01-03 00:00") - 1, "g05"),
    Event("u05", PUBLISH, us("2024-01-04 10:00"), "g05"),
    Event("u05", PUBLISH, us("2024-01-06 10:00"), "g05"),
    # A publish with the same timestamp as the sign-up does not qualify.
    Event("u06", SIGN_UP, us("2024-01-03 10:00"), "g06"),
    Event("u06", PUBLISH, us("2024-01-03 10:00"), "g06"),
    Event("u06", PUBLISH, us("2024-01-06 10:00"), "g06"),
    # A duplicate of the last publish adds no row, but a different activity with the same timestamp does.
    Event("u07", SIGN_UP, us("2024-01-03 10:00"), "g07"),
    Event("u07", PUBLISH, us("2024-01-04 10:00"), "g07"),
    Event("u07", PUBLISH, us("2024-01-06 10:00"), "g07"),
    Event("u07", PUBLISH, us("2024-01-06 10:00"), "g07", region="latam"),
    Event("u07", OTHER_ACTIVITY, us("2024-01-06 10:00"), "g07b"),
    # A conversion with a null click id is exported, but its user is not added to the ledger.
    Event("u08", SIGN_UP, us("2024-01-04 09:00"), "g08"),
    Event("u08", PUBLISH, us("2024-01-04 10:00"), "g08"),
    Event("u08", PUBLISH, us("2024-01-07 10:00")),
    # Already in the ledger, so excluded from the primary feed only.
    Event("u09", SIGN_UP, us("2024-01-03 10:00"), "g09"),
    Event("u09", PUBLISH, us("2024-01-04 10:00"), "g09"),
    Event("u09", PUBLISH, us("2024-01-06 10:00"), "g09"),
    # A publish with a null date is not counted.
    Event("u10", SIGN_UP, us("2024-01-03 10:00"), "g10"),
    Event("u10", PUBLISH, us("2024-01-04 10:00"), "g10", dated=None),
    Event("u10", PUBLISH, us("2024-01-06 10:00"), "g10"),
    # Added to the ledger without activating, because an old event matches an exported click id.
    Event("u11", OTHER_ACTIVITY, us("2023-12-01 10:00"), "g01"),
    # Same click id and timestamp as u01, so the primary feed has two identical rows.
    Event("u12", SIGN_UP, us("2024-01-03 10:00"), "g01"),
    Event("u12", PUBLISH, us("2024-01-04 10:00"), "g01"),
    Event("u12", PUBLISH, us("2024-01-06 10:00"), "g01"),
    # Placeholder and null user ids cannot activate. "undefined" is still added to the ledger; null is not.
    Event("undefined", SIGN_UP, us("2024-01-03 10:00"), "g03"),
    Event("undefined", PUBLISH, us("2024-01-04 10:00"), "g03"),
    Event("undefined", PUBLISH, us("2024-01-08 10:00"), "g03"),
    Event(None, SIGN_UP, us("2024-01-03 10:00"), "g04"),
    Event(None, PUBLISH, us("2024-01-04 10:00"), "g04"),
    Event(None, PUBLISH, us("2024-01-08 10:00"), "g04"),
]

EXPECTED_PRIMARY = [
    (None, 1704621600000000),
    ("g01", 1704535200000000),
    ("g01", 1704535200000000),
    ("g03", 1704448800000001),
    ("g04", 1704844800000000),
    ("g07", 1704535200000000),
    ("g07b", 1704535200000000),
]
EXPECTED_NEWLY_REPORTED = [
    ("u01",),
    ("u03",),
    ("u04",),
    ("u07",),
    ("u11",),
    ("u12",),
    ("undefined",),
]
SECONDARY_TIMES = {
    None: "2024-01-07 21:00:00",
    "g01": "2024-01-06 21:00:00",
    "g03": "2024-01-05 21:00:00",
    "g04": "2024-01-10 11:00:00",
    "g07": "2024-01-06 21:00:00",
    "g07b": "2024-01-06 21:00:00",
    "g09": "2024-01-06 21:00:00",
    "m1": "2024-01-09 01:00:00",
    "m2": "2024-01-03 21:00:00",
    "m4": "2024-01-05 21:00:00",
}
EXPECTED_SECONDARY = [
    (click, "Repeat Activation", time, None, None)
    for click, time in SECONDARY_TIMES.items()
]
