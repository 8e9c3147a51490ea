"""Evaluate the activation rule over events.

*Progress* is one row per signed-up user (and day): the earliest sign-up as ``signup_us``, the first and last publish
after it as ``first_us`` and ``last_us`` (null if there is none), and the number of those publishes with a non-null
``event_date`` as ``n_dated``. The rule is a filter on progress.

Computing progress requires a window partitioned by user, and an automated account can produce a large share of all
events. Events are therefore first compressed into *runs*, which preserve everything the rule needs and leave only a few
rows per user and time slice. With S for a sign-up and P for a publish, the slice ``P P S P P S P`` yields four runs:
the publishes before the first sign-up, that sign-up, the publishes after it, and the remaining sign-ups. A million more
rows in the slice would add no runs. Compression first uses slices of a few seconds, which distributes a hot user across
many tasks, and then slices of whole days.

Each run belongs to a week of daily windows. Instead of replicating and sorting runs per window, a user's runs are
collected into one sorted array, a *bundle*, per multi-day period, and each window is evaluated from that array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from afterclick.days import DAY_US
from afterclick.functions.times import bucket, ceil_day
from afterclick.operators.skew import join_salted
from afterclick.operators.timeline import SLICE_US
from afterclick.operators.windows import ALL_DAILY_WINDOWS, DailyWindows
from afterclick.rule import DEFAULT_RULE, ActivationRule
from afterclick.session import repartition_by_input_size

# Number of daily windows covered by one bundle. Bounds the array size regardless of the length of a user's history.
_PERIOD_DAYS = 32


def compress(
    df: DataFrame,
    rule: ActivationRule = DEFAULT_RULE,
    by: Sequence[str] = (),
    goal: Column | None = None,
    *,
    windowed: bool = False,
    apart: Sequence[str] = (),
    busy: Column | None = None,
) -> DataFrame:
    """Compress the output of ``Windows.rows`` into runs, partitioned by user.

    The runs can be evaluated per user, or per user and ``by``. A run groups one day's sign-ups, or its publishes, that
    belong to the same windows and fall on the same side of each window's earliest sign-up. Either all of its events
    qualify or none do, so ``first_us``, ``last_us`` and ``n_dated`` are enough to summarize it. ``goal`` is the goal
    that a row counts towards, or null for none; by default, publishes count.

    With ``windowed``, runs that share no window with an earlier sign-up are dropped, so the result can only be
    evaluated per window. Runs with different values in the ``apart`` columns must be evaluated separately, which
    avoids the extra sort that each ``by`` column requires.

    Pre-aggregating by timestamp and by short slice costs two shuffles and only benefits hot users. ``busy`` is a
    predicate that selects those users; it must depend only on the user and never be null. The other users' rows are
    then scanned separately and shuffled directly by user. ``busy`` does not affect the resulting runs.
    """
    has_goal, goal = (
        (rule.is_publish(), lit(True)) if goal is None else (goal.isNotNull(), goal)
    )
    group_cols = ["user_id", *apart, *by, "is_signup", "goal", "first_day", "last_day"]
    derived_cols = {"is_signup": rule.is_signup(), "goal": when(has_goal, goal)}
    relevant = df.filter(rule.is_signup() | has_goal).withColumns(derived_cols)
    # Duplicate rows would all land in one slice, so aggregate them first. Like windows, slices are end-inclusive.
    per_timestamp = (
        (relevant if busy is None else relevant.filter(busy))
        .groupBy(*group_cols, "ts_us")
        .agg(expr("count(event_date) AS n_dated"))
        .selectExpr(*group_cols, "ts_us AS first_us", "ts_us AS last_us", "n_dated")
    )
    preceding_window = Window.orderBy("first_us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    # Each side column is the first day on which the row follows a sign-up in the same slice: any sign-up at depth 0,
    # and one that matches the leading ``by`` columns at greater depths.
    side_cols = {
        f"side_{depth}": expr("min(if(is_signup, first_day, NULL))").over(
            preceding_window.partitionBy("user_id", *apart, "slice", *by[:depth])
        )
        for depth in range(len(by) + 1)
    }
    agg_exprs = (
        "min(first_us) AS first_us",
        "max(last_us) AS last_us",
        "sum(n_dated) AS n_dated",
    )

    def assign_slice(runs: DataFrame, slice_us: int) -> DataFrame:
        return runs.withColumn("slice", bucket("first_us - 1", slice_us))

    def merge_runs(runs: DataFrame) -> DataFrame:
        return (
            runs.withColumns(side_cols)
            .groupBy(*group_cols, "slice", *side_cols)
            .agg(*map(expr, agg_exprs))
            .drop("slice", *side_cols)
        )

    short_runs = merge_runs(
        repartition_by_input_size(
            assign_slice(per_timestamp, SLICE_US), "user_id", *apart, "slice"
        )
    )
    if busy is not None:
        run_exprs = (
            "ts_us AS first_us",
            "ts_us AS last_us",
            "if(event_date IS NULL, 0L, 1L) AS n_dated",
        )
        short_runs = short_runs.unionByName(
            relevant.filter(~busy).selectExpr(*group_cols, *run_exprs)
        )
    runs_by_day = assign_slice(repartition_by_input_size(short_runs, "user_id"), DAY_US)
    return merge_runs(
        _filter_runs_in_signup_windows(runs_by_day, apart) if windowed else runs_by_day
    )


def _filter_runs_in_signup_windows(runs: DataFrame, apart: Sequence[str]) -> DataFrame:
    """Keep runs between a sign-up and the end of its last window. Shares its sort with the side columns' window."""
    cumulative_window = Window.partitionBy("user_id", *apart).orderBy(
        "slice", "first_us"
    )
    with_cutoff = runs.withColumn(
        "reach", expr("max(if(is_signup, last_day, NULL))").over(cumulative_window)
    )
    return with_cutoff.filter(ceil_day("first_us") <= col("reach")).drop("reach")


def mark_qualifying(runs: DataFrame, *by: str) -> DataFrame:
    """Add the earliest ``signup_us`` per user and ``by`` and a ``qualifies`` flag, keeping runs from sign-up onward."""
    first_signup = expr("min(if(is_signup, first_us, NULL))").over(
        Window.partitionBy("user_id", *by)
    )
    signed_up = runs.withColumn("signup_us", first_signup).filter(
        "first_us >= signup_us"
    )
    return signed_up.selectExpr(
        "*", "goal IS NOT NULL AND first_us > signup_us AS qualifies"
    )


def aggregate_progress(marked_runs: DataFrame, *by: str) -> DataFrame:
    """Aggregate the output of ``mark_qualifying`` into progress per ``by`` and user."""
    agg_exprs = (
        "min(if(qualifies, first_us, NULL)) AS first_us",
        "max(if(qualifies, last_us, NULL)) AS last_us",
        "sum(if(qualifies, n_dated, 0)) AS n_dated",
    )
    return marked_runs.groupBy(*by, "user_id", "signup_us").agg(*map(expr, agg_exprs))


def compute_progress(runs: DataFrame, *by: str) -> DataFrame:
    """Compute progress per user and ``by``, treating all of their runs as a single window."""
    return aggregate_progress(mark_qualifying(runs, *by), *by)


def bundle(runs: DataFrame, *by: str) -> DataFrame:
    """Collect the runs that can fall in a period's windows into a time-ordered array per ``by``, user and ``period``.

    Each run also gets ``own_day``: the first day it would belong to if it were loaded without delay.
    """
    with_own_day = runs.withColumn("own_day", ceil_day("first_us"))
    periods = sequence(
        bucket("own_day", _PERIOD_DAYS), bucket("last_day", _PERIOD_DAYS)
    )
    run_struct = struct(
        "first_us",
        *(
            name
            for name in with_own_day.columns
            if name not in ("first_us", "user_id", *by)
        ),
    )
    grouped = with_own_day.withColumn("period", explode(periods)).groupBy(
        *by, "user_id", "period"
    )
    return grouped.agg(sort_array(collect_list(run_struct)).alias("runs"))


def filter_candidate_bundles(
    bundles: DataFrame, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Keep bundles whose runs span more than the rule's minimum gap. No subset of any other can meet the rule."""
    return bundles.filter(
        f"array_max(runs.last_us) - array_min(runs.first_us) > {rule.min_gap_us}"
    )


def progress_by_day(bundles: DataFrame, *by: str) -> DataFrame:
    """Compute progress for each ``day`` in a bundle's period whose window has a sign-up, keeping the ``by`` columns."""

    def state_sql(
        signup: str,
        first: str = "bigint(NULL)",
        last: str = "bigint(NULL)",
        n_dated: str = "0L",
    ) -> str:
        return f"named_struct('signup_us', {signup}, 'first_us', {first}, 'last_us', {last}, 'n_dated', {n_dated})"

    bounds = (
        "least(so_far.first_us, run.first_us)",
        "greatest(so_far.last_us, run.last_us)",
    )
    updated_state = state_sql(
        "so_far.signup_us", *bounds, "so_far.n_dated + run.n_dated"
    )
    step = f"""CASE WHEN day < run.first_day OR day > run.last_day THEN so_far
                    WHEN so_far.signup_us IS NULL AND run.is_signup THEN {state_sql("run.first_us")}
                    WHEN run.goal IS NOT NULL AND run.first_us > so_far.signup_us THEN {updated_state}
                    ELSE so_far END"""
    window_days = "flatten(transform(filter(runs, run -> run.is_signup), run -> sequence(run.first_day, run.last_day)))"
    exploded = bundles.selectExpr("*", f"explode(array_distinct({window_days})) AS day")
    progress_expr = f"inline(array(aggregate(runs, {state_sql('bigint(NULL)')}, (so_far, run) -> {step})))"
    return exploded.filter(bucket("day", _PERIOD_DAYS) == col("period")).selectExpr(
        "day", *by, "user_id", progress_expr
    )


def activated_days(
    bundles: DataFrame, *by: str, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows of ``progress_by_day`` that meet the rule."""
    return progress_by_day(filter_candidate_bundles(bundles, rule), *by).filter(
        rule.is_met()
    )


def _build_bundles(
    events: DataFrame, windows: DailyWindows, by: Sequence[str]
) -> DataFrame:
    return bundle(
        compress(windows.rows(events), windows.rule, windowed=True, apart=by), *by
    )


def daily_progress(
    events: DataFrame, windows: DailyWindows = ALL_DAILY_WINDOWS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute progress for each window, identified by its ``day``."""
    return progress_by_day(_build_bundles(events, windows, by), *by)


def activations(
    events: DataFrame, windows: DailyWindows = ALL_DAILY_WINDOWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's progress for every ``day`` on which they are activated. The ledger is not applied."""
    return activated_days(_build_bundles(events, windows, by), *by, rule=windows.rule)


def find_candidate_users(
    df: DataFrame, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Find users who may activate in a single window's events, with their earliest sign-up and last publish times.

    Activation requires these two timestamps to be more than the rule's minimum gap apart. Both are min/max aggregates,
    so each task partially aggregates its rows before the shuffle, however many rows a user has.
    """
    first_signup = F.min(when(rule.is_signup(), col("ts_us"))).alias("signup_us")
    last_publish = F.max(when(rule.is_publish(), col("ts_us"))).alias("last_us")
    bounds = (
        df.filter(rule.is_signup() | rule.is_publish())
        .groupBy("user_id")
        .agg(first_signup, last_publish)
    )
    return bounds.filter(f"last_us - signup_us > {rule.min_gap_us}")


def first_activations(
    events: DataFrame, windows: DailyWindows = ALL_DAILY_WINDOWS
) -> DataFrame:
    """Return one row per activated user, with their first activation ``day`` and that window's ``last_us``."""
    agg_exprs = ("min(day) AS day", "min_by(last_us, day) AS last_us")
    return activations(events, windows).groupBy("user_id").agg(*map(expr, agg_exprs))


def first_signups(
    valid_events: DataFrame, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Return each user's earliest sign-up in ``valid_events`` as ``signup_us``."""
    return (
        valid_events.filter(rule.is_signup())
        .groupBy("user_id")
        .agg(expr("min(ts_us) AS signup_us"))
    )


def first_window_progress(
    df: DataFrame,
    signups: DataFrame,
    rule: ActivationRule = DEFAULT_RULE,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute progress in the window that starts at each of ``signups``, plus ``extra_aggs`` over rows up to its end.

    ``df`` must contain those sign-up events and have an ``is_publish`` column.
    """
    agg_exprs = (
        "min(if(qualifies, ts_us, NULL)) AS first_us",
        "max(if(qualifies, ts_us, NULL)) AS last_us",
        "count(if(qualifies, event_date, NULL)) AS n_dated",
    )
    return (
        join_salted(df, signups, ["user_id"])
        .filter(f"ts_us <= signup_us + {rule.lookback_us}")
        .selectExpr("*", "is_publish AND ts_us > signup_us AS qualifies")
        .groupBy("user_id", "signup_us")
        .agg(*map(expr, agg_exprs), *extra_aggs)
    )


def compute_activation_times(
    valid_events: DataFrame, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Return each user's ``signup_us`` and, if they ever meet the rule with no window applied, ``reached_us``.

    ``reached_us`` is the earliest publish that is more than the minimum gap after the first one and at which the
    required number of dated publishes has been reached. Spark applies the rank limit before the shuffle, so ranking
    does not move all of a hot user's publishes to one task.
    """
    signups = first_signups(valid_events, rule)
    publishes = valid_events.filter(rule.is_publish()).selectExpr(
        "user_id", "ts_us", "event_date IS NOT NULL AS dated"
    )
    thresholds = (
        join_salted(publishes, signups, ["user_id"])
        .filter("ts_us > signup_us")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("user_id", "dated").orderBy("ts_us")),
        )
        .filter(f"rank <= {rule.min_repeats}")
        .groupBy("user_id")
        .agg(
            expr(f"min(ts_us) + {rule.min_gap_us} AS gap_end_us"),
            expr(
                f"min(ts_us) FILTER (WHERE dated AND rank = {rule.min_repeats}) AS enough_us"
            ),
        )
    )
    activation_times = (
        join_salted(publishes.drop("dated"), thresholds, ["user_id"])
        .filter("ts_us > gap_end_us AND ts_us >= enough_us")
        .groupBy("user_id")
        .agg(expr("min(ts_us) AS reached_us"))
    )
    return signups.join(activation_times, "user_id", "left")
