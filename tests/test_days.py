from datetime import datetime, timezone
from zoneinfo import available_timezones

import pytest

from afterclick.days import (
    DEFAULT_SCHEDULE,
    DayRange,
    day_name,
    day_number,
    get_logical_day,
)
from afterclick.functions import times
from afterclick.rule import ActivationRule
from tests.building import us


@pytest.mark.parametrize(
    "day",
    [
        "2024-04-10",
        "2024041",
        "20240230",
        "00000101",
        "20240410\n",
        "٢٠٢٤٠٤١٠",
        "",
        None,
    ],
)
def test_malformed_days_are_rejected(spark, day):
    with pytest.raises(ValueError):
        day_number(day)
    assert (
        spark.createDataFrame([(day,)], "day string")
        .select(times.parse_day("day"))
        .first()[0]
        is None
    )


def test_day_range_includes_leap_day():
    assert list(DayRange.starting("20240228", 3)) == [
        "20240228",
        "20240229",
        "20240301",
    ]


def test_day_range_rejects_reversed_bounds():
    with pytest.raises(ValueError):
        DayRange("20240411", "20240410")


@pytest.mark.parametrize(
    "bad", [{"lookback_days": 0}, {"min_repeats": 0}, {"min_gap_hours": -1}]
)
def test_invalid_activation_rules_are_rejected(bad):
    with pytest.raises(ValueError):
        ActivationRule(**bad)


@pytest.mark.parametrize(
    ("instant", "day"),
    [
        ("2024-04-06T12:59", "20240405"),
        ("2024-04-06T13:00", "20240406"),
        ("2024-04-07T13:59", "20240406"),
    ],
)
def test_logical_day_handles_dst_transition(instant, day):
    assert (
        get_logical_day(datetime.fromisoformat(f"{instant}+00:00"), "Australia/Sydney")
        == day
    )


@pytest.mark.parametrize(
    ("tzinfo", "zone"),
    [(None, "UTC"), (timezone.utc, "Nowhere/Town"), (timezone.utc, None)],
)
def test_logical_day_requires_aware_datetime_and_valid_timezone(tzinfo, zone):
    with pytest.raises(ValueError):
        get_logical_day(datetime(2024, 4, 10, tzinfo=tzinfo), zone)


def test_spark_previous_day_matches_logical_day_in_every_timezone(spark):
    instant = datetime(2024, 4, 10, 13, 50, tzinfo=timezone.utc)
    zones = available_timezones() - {"Factory", "localtime"}
    df = spark.createDataFrame(
        [(instant, zone) for zone in zones], "at timestamp, zone string"
    )
    day_by_zone = dict(
        df.select("zone", times.previous_day_in_zone("at", "zone")).collect()
    )
    assert day_by_zone == {
        zone: day_number(get_logical_day(instant, zone)) for zone in zones
    }


@pytest.mark.parametrize(
    ("loaded", "day"),
    [
        ("2024-04-05 19:00", "20240405"),
        ("2024-04-05 19:00:00.000001", "20240406"),
        ("2024-04-06 20:00", "20240406"),
        ("2024-04-06 20:00:00.000001", "20240407"),
    ],
)
def test_run_includes_rows_loaded_at_or_before_its_start(spark, loaded, day):
    first_run_day = times.first_run_day_at_or_after(
        f"timestamp_micros({us(loaded)})", DEFAULT_SCHEDULE
    )
    assert day_name(spark.range(1).select(first_run_day).first()[0]) == day


@pytest.mark.parametrize(
    ("utc", "shown"),
    [
        ("2024-07-01 14:00:00.999999", "2024-07-02 01:00:00"),
        ("2024-10-05 15:30:59", "2024-10-06 02:30:59"),
    ],
)
def test_format_local_time_uses_fixed_offset_and_truncates_to_seconds(
    spark, utc, shown
):
    assert (
        spark.range(1).select(times.format_local_time(str(us(utc)), 11)).first()[0]
        == shown
    )
