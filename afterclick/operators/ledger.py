"""The ledger of users associated with an exported click id, who are excluded from later primary feeds.

The ad network tracks click ids, not users. The ledger therefore records every user id that has ever appeared with an
exported click id, including placeholder user ids. A null click id matches no user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.skew import join_skewed


def filter_user_click_events(events: DataFrame) -> DataFrame:
    """Keep events that have both a user id and a click id."""
    return events.filter("user_id IS NOT NULL AND click_id IS NOT NULL")


def carriers(events: DataFrame) -> DataFrame:
    """Return the distinct ``click_id`` and ``user_id`` pairs with their earliest ``loaded_at`` (nulls first)."""
    earliest_load_expr = (
        "if(bool_or(loaded_at IS NULL), NULL, min(loaded_at)) AS loaded_at"
    )
    return (
        filter_user_click_events(events)
        .groupBy("click_id", "user_id")
        .agg(expr(earliest_load_expr))
    )


def exported_clicks(feed: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct non-null click ids in a primary feed as ``click_id``, per ``group_cols``."""
    return (
        feed.filter("gclid IS NOT NULL")
        .selectExpr("gclid AS click_id", *group_cols)
        .distinct()
    )


def find_click_users(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Join the distinct ``clicks`` to their users in ``history``, keeping the other columns of ``clicks``.

    ``history`` is either events or the output of ``carriers``. It must be read in full, but is Bloom-filtered by click
    id during the scan, so only possible matches are aggregated.
    """
    return join_skewed(
        carriers(bloom_prefilter(history, clicks, ["click_id"])), clicks, ["click_id"]
    )


def users_behind(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Build the ledger shard for one feed shard: the users associated with any of its click ids in ``history``."""
    return find_click_users(exported_clicks(feed), history).select("user_id").distinct()


def users_among(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Like ``users_behind``, but for click-user ``pairs`` already filtered by ``find_click_users``."""
    return (
        join_skewed(pairs, exported_clicks(feed), ["click_id"], "left_semi")
        .select("user_id")
        .distinct()
    )


def build_ledger_shards(feeds: DataFrame, history: DataFrame) -> DataFrame:
    """Build the ledger shards for multiple feed shards in a single pass over ``history``."""
    return (
        find_click_users(exported_clicks(feeds, "partition_day"), history)
        .select("user_id", "partition_day")
        .distinct()
    )


def filter_unreported(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose user is not in the ledger. Users appear at most once per shard, so the ledger has no hot keys."""
    return df.join(ledger.select("user_id"), "user_id", "left_anti")


def flag_reported(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``reported`` column indicating whether the row's user is in the ledger."""
    reported_users = ledger.selectExpr("user_id", "true AS reported").distinct()
    return join_skewed(df, reported_users, ["user_id"], "left").fillna(
        {"reported": False}
    )


def listed_days(entries: DataFrame) -> DataFrame:
    """Merge each user's ``days`` arrays into one sorted, deduplicated array. Its size is bounded by the shard count."""
    user_days = entries.selectExpr("user_id", "explode(days) AS day")
    return user_days.groupBy("user_id").agg(
        expr("sort_array(collect_set(day)) AS days")
    )
