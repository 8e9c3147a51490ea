"""Identity resolution: map click ids to users and link accounts that share a click id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from afterclick.operators.graph import connected_components, find_forest_roots
from afterclick.operators.skew import join_skewed
from afterclick.operators.windows import filter_valid_events
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs

_HAS_CLICK_ID = "click_id <> ''"


def anonymous_row_stitching(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the click ids on anonymous events, resolved to a ``user_id`` when exactly one valid user has the id."""
    valid_user_id = when(DEFAULT_RULE.is_valid_user(), col("user_id")).alias("user_id")
    click_user_counts = (
        Inputs(spark, data_dir)
        .events()
        .filter(_HAS_CLICK_ID)
        .groupBy("click_id", valid_user_id)
        .agg(
            expr("count(*) AS n_rows"),
            count_if(DEFAULT_RULE.is_publish()).alias("n_publishes"),
        )
    )
    agg_exprs = (
        "sum(n_rows) FILTER (WHERE user_id IS NULL) AS anonymous_rows",
        "sum(n_publishes) FILTER (WHERE user_id IS NULL) AS anonymous_publishes",
        "count(user_id) AS n_users",
        "if(count(user_id) = 1, min(user_id), NULL) AS user_id",
    )
    return (
        click_user_counts.groupBy("click_id")
        .agg(*map(expr, agg_exprs))
        .filter("anonymous_rows > 0")
    )


def identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster accounts transitively linked by shared click ids, where exporting one user can suppress another.

    Each user of a click id is linked only to that id's minimum ``user_id``, so n users produce n edges instead of n^2.
    """
    events = Inputs(spark, data_dir).events().filter(DEFAULT_RULE.is_valid_user())
    click_user_pairs = (
        events.filter(_HAS_CLICK_ID).select("click_id", "user_id").distinct()
    )
    hubs = click_user_pairs.groupBy("click_id").agg(
        F.min("user_id").alias("hub"), expr("count(*) AS n_users")
    )
    edges = join_skewed(
        click_user_pairs, hubs.filter("n_users > 1"), ["click_id"]
    ).select("user_id", "hub")
    components = connected_components(edges).toDF("user_id", "cluster_id")

    users = events.select("user_id").distinct().join(components, "user_id", "left")
    members = users.selectExpr("user_id", "coalesce(cluster_id, user_id) AS cluster_id")
    members_with_counts = join_skewed(
        members, components.groupBy("cluster_id").count(), ["cluster_id"], "left"
    )
    return members_with_counts.selectExpr(
        "user_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def shared_link_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace users who arrived through another user's ad link back to the root user of the chain.

    A click id's owner is the user on its earliest event. A user's parent is the owner of that user's first click id.
    """
    click_events = filter_valid_events(Inputs(spark, data_dir).events()).filter(
        _HAS_CLICK_ID
    )
    click_user_pairs = click_events.groupBy("click_id", "user_id").agg(
        expr("min(ts_us) AS ts_us")
    )
    click_owners = click_user_pairs.groupBy("click_id").agg(
        expr("min((ts_us, user_id)).user_id AS parent")
    )
    first_clicks = click_user_pairs.groupBy("user_id").agg(
        expr("min((ts_us, click_id)).click_id AS click_id")
    )
    edges = join_skewed(first_clicks, click_owners, ["click_id"]).filter(
        "user_id <> parent"
    )
    chains = find_forest_roots(
        edges.selectExpr("user_id AS node", "parent")
    ).withColumnRenamed("node", "user_id")
    select_exprs = (
        "parent AS parent_id",
        "coalesce(root, user_id) AS root_id",
        "coalesce(depth, 0) AS depth",
    )
    return (
        click_events.select("user_id")
        .distinct()
        .join(chains, "user_id", "left")
        .selectExpr("user_id", *select_exprs)
    )
