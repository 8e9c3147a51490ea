"""Build the conversion feeds for the two ad networks from activations."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from afterclick.functions.text import URL_ID_PARAMETER, extract_url_click_id
from afterclick.functions.times import format_local_time
from afterclick.operators.activation import activations, find_candidate_users
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.ledger import filter_unreported
from afterclick.operators.skew import join_skewed
from afterclick.operators.windows import DailyWindows
from afterclick.rule import ActivationRule


@dataclass(frozen=True)
class SecondaryAccount:
    """Account settings for the secondary ad network: conversion name, fixed UTC offset and click id URL parameter."""

    conversion_name: str = "Repeat Activation"
    utc_offset_hours: int = 11
    url_parameter: str = URL_ID_PARAMETER

    def __post_init__(self) -> None:
        if not self.conversion_name or self.utc_offset_hours not in range(-12, 15):
            raise ValueError(
                "an account needs a conversion name, and an offset of -12 to 14 whole hours"
            )
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.url_parameter):
            raise ValueError(
                f"{self.url_parameter!r} is not the name of a URL parameter"
            )

    def time_text(self, micros: str) -> Column:
        """Format a timestamp as the network requires. The resulting strings sort chronologically."""
        return format_local_time(micros, self.utc_offset_hours)


DEFAULT_ACCOUNT = SecondaryAccount()


def _extract_facts(df: DataFrame, rule: ActivationRule, url_id: Column) -> DataFrame:
    """Explode each event into one fact per applicable ``kind``: ``publish``, ``touch`` (click id) and ``url`` (id)."""
    fact_structs = (
        "(if(is_publish, 'publish', NULL) AS kind, string(NULL) AS id, event_date IS NOT NULL AS counts)",
        "('touch' AS kind, click_id AS id, true AS counts)",
        "(if(url_id IS NOT NULL, 'url', NULL) AS kind, url_id AS id, true AS counts)",
    )
    return (
        df.select("*", rule.is_publish().alias("is_publish"), url_id.alias("url_id"))
        .selectExpr(
            "user_id",
            "ts_us",
            "first_day",
            "last_day",
            f"inline(array({', '.join(fact_structs)}))",
        )
        .filter("kind IS NOT NULL")
    )


def _merge_facts(
    facts: DataFrame, users: DataFrame, windows: DailyWindows
) -> DataFrame:
    """Aggregate the qualifying facts of ``users`` into one row per day, user, kind and id.

    ``users`` has the columns ``day``, ``user_id``, ``signup_us`` and ``last_us``. Facts are Bloom-filtered during the
    scan by user, and touches also by timestamp, so most of the window is never shuffled. A user's aggregated publish
    row is their progress.
    """
    bloom_keys = users.selectExpr("user_id", "explode(array(last_us, NULL)) AS instant")
    prefiltered = bloom_prefilter(
        facts.selectExpr("*", "if(kind = 'touch', ts_us, NULL) AS instant"),
        bloom_keys,
        bloom_keys.columns,
    )
    agg_exprs = (
        "min(ts_us) AS first_us",
        "max(ts_us) AS last_us",
        "count_if(counts) AS n_dated",
        "bool_or(kind = 'publish') AS is_progress",
    )
    return (
        windows.join(prefiltered, users, join_skewed)
        .filter(
            "CASE kind WHEN 'publish' THEN ts_us > signup_us WHEN 'touch' THEN ts_us = last_us ELSE true END"
        )
        .groupBy("day", "user_id", "kind", "id")
        .agg(*map(expr, agg_exprs))
    )


def _activated_facts_single_window(
    events: DataFrame, facts: DataFrame, window: DailyWindows
) -> DataFrame:
    """Aggregate facts for all candidate users, then keep those of users who meet the rule. Requires no sort."""
    candidates = find_candidate_users(window.rows(events), window.rule).withColumn(
        "day", lit(window.days.numbers[0])
    )
    merged = _merge_facts(facts, candidates, window)
    # Both join sides filter on every aggregate and on no grouping key, so Spark prunes neither and reuses their input.
    is_activation = col("is_progress") & window.rule.is_met()
    return merged.filter(~is_activation).join(
        merged.filter(is_activation).select("user_id"), "user_id"
    )


def _activated_facts_multi_window(
    events: DataFrame, facts: DataFrame, windows: DailyWindows
) -> DataFrame:
    """Aggregate facts for activated users only. Runs are shared across windows, so publishes are not joined to each."""
    # The Bloom prefilter and the join reuse one shuffle. The array prevents column pruning on only one of the branches.
    packed = activations(events, windows).selectExpr(
        "user_id", "array(day, signup_us, last_us) AS found"
    )
    unpack_exprs = (
        "int(found[0]) AS day",
        "user_id",
        "found[1] AS signup_us",
        "found[2] AS last_us",
    )
    users = packed.repartition("user_id", "found").selectExpr(*unpack_exprs)
    return _merge_facts(facts.filter("kind <> 'publish'"), users, windows)


def _activated_facts(
    events: DataFrame, windows: DailyWindows, url_id: Column
) -> DataFrame:
    """Return the last touches and URL ids of each ``day``'s activated users, using two scans of the windows."""
    strategy = (
        _activated_facts_single_window
        if windows.is_single
        else _activated_facts_multi_window
    )
    facts = strategy(
        events, _extract_facts(windows.rows(events), windows.rule, url_id), windows
    )
    return facts.selectExpr(
        "day", "user_id", "kind", "id", "last_us AS ts_us", "n_dated AS n_rows"
    )


def last_touches(events: DataFrame, windows: DailyWindows) -> DataFrame:
    """Return the click ids on each activated user's events, of any type, at the exact time of their last publish.

    The last publish is determined per window. There is one row per ``day``, ``user_id`` and ``click_id`` (nulls are
    grouped together), with ``ts_us`` and the event count as ``n_rows``. All ties are kept.
    """
    touches = _activated_facts(events, windows, url_id=expr("string(NULL)"))
    return touches.selectExpr("day", "user_id", "id AS click_id", "ts_us", "n_rows")


def url_clicks(
    events: DataFrame,
    windows: DailyWindows,
    account: SecondaryAccount = DEFAULT_ACCOUNT,
) -> DataFrame:
    """Return activated users' in-window events that have a URL id: ``day``, ``user_id``, ``url_id`` and ``ts_us``."""
    columns = (
        "user_id",
        "ts_us",
        extract_url_click_id(account.url_parameter).alias("url_id"),
        "first_day",
        "last_day",
    )
    url_events = windows.rows(events).select(*columns).filter("url_id IS NOT NULL")
    activated = activations(events, windows).select("day", "user_id")
    return windows.join(url_events, activated).select(
        "day", "user_id", "url_id", "ts_us"
    )


def offered_ids(
    events: DataFrame,
    windows: DailyWindows,
    account: SecondaryAccount = DEFAULT_ACCOUNT,
) -> DataFrame:
    """Return each activated user's candidate ids for the feeds, using the same two scans as ``last_touches``.

    There is one row per ``day``, ``user_id``, ``id`` and ``from_url``, with the latest timestamp as ``ts_us``. URL ids
    come from any event in the window, even one before the sign-up. The remaining rows are the user's last touches.
    """
    facts = _activated_facts(
        events, windows, extract_url_click_id(account.url_parameter)
    )
    return facts.selectExpr("day", "user_id", "id", "kind = 'url' AS from_url", "ts_us")


def filter_last_touches(candidate_ids: DataFrame) -> DataFrame:
    """Select the last touches from the output of ``offered_ids``, so that both feeds can be built in one pass."""
    return candidate_ids.filter("NOT from_url").selectExpr(
        "day", "user_id", "id AS click_id", "ts_us"
    )


def build_primary_feed(touches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one day's primary feed from last touches of users not in ``ledger``. Two users may yield duplicate rows."""
    return filter_unreported(touches, ledger).selectExpr(
        "click_id AS gclid", "ts_us AS timestampMicros"
    )


def build_secondary_feed(
    candidate_ids: DataFrame, account: SecondaryAccount = DEFAULT_ACCOUNT
) -> DataFrame:
    """Build each ``day``'s secondary feed: one row per id, with its latest timestamp. The ledger is not applied."""
    latest = candidate_ids.groupBy("day", "id").agg(expr("max(ts_us) AS ts_us"))
    return latest.select(
        "day",
        expr("id AS Microsoft_Click_ID"),
        lit(account.conversion_name).alias("Conversion_Name"),
        account.time_text("ts_us").alias("Conversion_Time"),
        expr("double(NULL) AS Conversion_Value"),
        expr("string(NULL) AS Conversion_Currency"),
    )
