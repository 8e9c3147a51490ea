"""What-if analysis of the activations detected or missed under current and alternative rules and run schedules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, transform, when

from afterclick.days import DAY_US, DEFAULT_DAY, DEFAULT_SCHEDULE, HOUR_US, midnight_us
from afterclick.functions.times import first_run_day_at_or_after, instant
from afterclick.operators.activation import (
    activated_days,
    bundle,
    compress,
    compute_progress,
    filter_candidate_bundles,
)
from afterclick.operators.skew import is_hot_key
from afterclick.operators.windows import ALL_DAILY_WINDOWS, with_partition_day
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs


def activations_by_goal(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the users who would activate on each day if each activity in turn replaced publishing as the goal."""
    events = Inputs(spark, data_dir).events()
    # Almost no rows are filtered out here, so it is worth finding the few hot keys to pre-aggregate before the shuffle.
    is_hot_user = is_hot_key(events.filter(DEFAULT_RULE.is_valid_user()), "user_id")
    runs = compress(
        ALL_DAILY_WINDOWS.rows(events), goal=col("activity"), busy=is_hot_user
    )
    goal_bundles = filter_candidate_bundles(bundle(runs)).selectExpr(
        "*", "explode(array_distinct(runs.goal)) AS goal"
    )
    # Sign-ups start the qualifying period for every goal, but count as goal events only for the sign-up goal.
    relevant_runs = expr("filter(runs, run -> run.is_signup OR run.goal = goal)")
    flagged_runs = transform(
        relevant_runs,
        lambda run: run.withField("goal", when(run["goal"] == col("goal"), True)),
    )
    activations = activated_days(goal_bundles.withColumn("runs", flagged_runs), "goal")
    return with_partition_day(
        activations.groupBy("day", "goal").agg(expr("count(*) AS n_users"))
    )


def rule_sensitivity_grid(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str = DEFAULT_DAY,
    lookback_days: Sequence[int] = (3, 7, 14, 28),
    min_repeats: Sequence[int] = (2, 3, 5),
    min_gap_hours: Sequence[int] = (0, 24, 48),
) -> DataFrame:
    """Count the users who would activate on ``day`` for each combination of lookback, publish count and gap.

    Progress depends only on the lookback, so all count and gap thresholds are evaluated in a single pass.
    """
    end_us = midnight_us(day)
    in_max_lookback = col("ts").between(
        instant(end_us - max(lookback_days) * DAY_US), instant(end_us)
    )
    runs = (
        compress(
            ALL_DAILY_WINDOWS.rows(
                Inputs(spark, data_dir).events().filter(in_max_lookback)
            )
        )
        .withColumn("length", explode(lit(sorted(set(lookback_days)))))
        .filter(f"first_us >= {end_us} - length * {DAY_US}")
    )
    cell_exprs = [
        f"{lookback}, {repeats}, {gap_hours}, "
        f"count_if(length = {lookback} AND n_dated >= {repeats} AND last_us - first_us > {gap_hours * HOUR_US})"
        for lookback, repeats, gap_hours in product(
            lookback_days, min_repeats, min_gap_hours
        )
    ]
    grid_expr = f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (lookback_days, min_repeats, min_gap_hours, n_users)"
    return compute_progress(runs, "length").selectExpr(grid_expr)


def missed_activations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find users who meet the activation rule over their full history but not within any single daily window."""
    runs = compress(ALL_DAILY_WINDOWS.rows(Inputs(spark, data_dir).events()))
    activated_users = activated_days(bundle(runs)).select("user_id").distinct()
    return (
        compute_progress(runs)
        .filter(DEFAULT_RULE.is_met())
        .join(activated_users, "user_id", "left_anti")
    )


def _candidate_bundles_by_load_day(events: DataFrame) -> DataFrame:
    """Build candidate bundles where each event run's ``first_day`` is the first day the scheduled job can read it."""
    first_visible_day = greatest(
        "first_day", first_run_day_at_or_after("loaded_at", DEFAULT_SCHEDULE)
    )
    return filter_candidate_bundles(
        bundle(
            compress(
                ALL_DAILY_WINDOWS.rows(events).withColumn(
                    "first_day", first_visible_day
                ),
                windowed=True,
            )
        )
    )


def _activations_with_delay(bundles: DataFrame, wait_days: Sequence[int]) -> DataFrame:
    """Compute daily activations for each job delay in ``wait_days``, plus a null-delay baseline that uses all rows."""

    def apply_delay(run: Column) -> Column:
        return run.withField(
            "first_day", greatest(run["first_day"] - col("wait_days"), run["own_day"])
        )

    scenarios = bundles.withColumn("wait_days", explode(lit([*set(wait_days), None])))
    return activated_days(
        scenarios.withColumn("runs", transform("runs", apply_delay)), "wait_days"
    )


def late_row_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find activations that the scheduled daily job ``missed`` or ``mistimed`` because of late-arriving rows."""
    bundles = _candidate_bundles_by_load_day(Inputs(spark, data_dir).events())
    # Skip bundles without late event runs: a bundle contains every run in its windows, so both scenarios would match.
    activations = _activations_with_delay(
        bundles.filter("exists(runs, run -> run.first_day > run.own_day)"), [0]
    )
    agg_exprs = (
        "max(if(wait_days IS NULL, last_us, NULL)) AS true_us",
        "max(if(wait_days = 0, last_us, NULL)) AS seen_us",
    )
    mismatches = (
        activations.groupBy("day", "user_id")
        .agg(*map(expr, agg_exprs))
        .filter("true_us IS DISTINCT FROM seen_us")
    )
    impact_expr = "if(seen_us IS NULL, 'missed', 'mistimed') AS impact"
    return with_partition_day(
        mismatches.selectExpr("day", "user_id", impact_expr, "true_us", "seen_us")
    )


def run_delay_tradeoff(
    spark: SparkSession, data_dir: DataDir, *, wait_days: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Backtest delaying the daily job by each value in ``wait_days`` to include late-arriving rows.

    For each delay with any activations, return the activation count, the user count and the share of all activated users.
    """
    activations = _activations_with_delay(
        _candidate_bundles_by_load_day(Inputs(spark, data_dir).events()), wait_days
    )
    agg_exprs = ("count(*) AS n_activations", "count(DISTINCT user_id) AS n_users")
    counts_by_delay = activations.groupBy("wait_days").agg(*map(expr, agg_exprs))
    # An unpartitioned window is safe here: there is only one row per delay.
    user_share = col("n_users") / F.max("n_users").over(Window.partitionBy())
    return counts_by_delay.withColumn("share_of_users", user_share).filter(
        "wait_days IS NOT NULL"
    )


def cross_region_activations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find activations whose window events span regions. ``needs_merge`` flags those no single region would detect."""
    events = Inputs(spark, data_dir).events()
    bundles = filter_candidate_bundles(
        bundle(compress(ALL_DAILY_WINDOWS.rows(events), by=["region"]))
    )
    # Evaluate every user across all regions combined. Only multi-region users are also evaluated per region.
    scoped_bundles = bundles.selectExpr(
        "*", "size(array_distinct(runs.region)) > 1 AS roams"
    ).selectExpr(
        "*",
        "explode(if(roams, array_union(array('all'), runs.region), array('all'))) AS scope",
    )
    runs_in_scope = expr("filter(runs, run -> scope IN ('all', run.region))")
    activations = (
        activated_days(
            scoped_bundles.withColumn("runs", runs_in_scope), "roams", "scope"
        )
        .groupBy("day", "user_id")
        .agg(
            expr("bool_or(scope = 'all') AS merged"),
            expr("bool_and(roams AND scope = 'all') AS needs_merge"),
        )
        .filter("merged")
    )
    user_regions = (
        ALL_DAILY_WINDOWS.rows(events)
        .select("user_id", "region", "first_day", "last_day")
        .distinct()
    )
    multi_region_activations = (
        ALL_DAILY_WINDOWS.join(user_regions, activations)
        .groupBy("day", "user_id", "needs_merge")
        .agg(expr("sort_array(collect_set(region)) AS regions"))
        .filter("size(regions) > 1")
    )
    return with_partition_day(
        multi_region_activations.selectExpr(
            "day", "user_id", "array_join(regions, ',') AS regions", "needs_merge"
        )
    )
