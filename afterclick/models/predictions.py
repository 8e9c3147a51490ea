"""Models for activation propensity, conversion value and feed volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expm1,
    expr,
    greatest,
    lag,
    lit,
)

from afterclick.days import (
    DAY_US,
    DEFAULT_DAY,
    DayRange,
    add_days,
    day_number,
    midnight_us,
)
from afterclick.functions.times import ceil_day, floor_day, format_day
from afterclick.models.fitting import fit_regression
from afterclick.operators.activation import (
    activations,
    first_signups,
    first_window_progress,
)
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.windows import DailyWindows, filter_valid_events
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs, union_by_name
from afterclick.sources.schemas import REGIONS
from afterclick.sources.workspace import Workspace

_SCORED_SIGNUP_DAYS = DayRange("20240401", "20240414")

# Features use only the data available 24 hours after sign-up.
_IS_FIRST_DAY = f"ts_us BETWEEN signup_us AND signup_us + {DAY_US}"
_FIRST_DAY_AGGREGATES = {
    "n_rows": f"count_if({_IS_FIRST_DAY})",
    "n_rows_before": "count_if(ts_us < signup_us)",
    "n_publishes": f"count_if({_IS_FIRST_DAY} AND qualifies)",
    "active_days": f"max(if({_IS_FIRST_DAY}, ts_us - signup_us, 0)) / {DAY_US}",
    "desktop_share": f"count_if({_IS_FIRST_DAY} AND on_desktop) / count_if({_IS_FIRST_DAY})",
}
_PROPENSITY_FEATURES = (
    "log1p(n_rows)",
    "log1p(n_rows_before)",
    "log1p(n_publishes)",
    "n_publishes > 0",
    "active_days",
    "desktop_share",
)

_VALUE_HORIZON_DAYS = 14
_VALUE_FEATURES = (
    "log1p(publishes_last_day)",
    "log1p(publishes_last_3_days)",
    "log1p(publishes_last_week)",
    "log1p(publishes_ever)",
    "log1p(rows_last_3_days)",
    "log1p(rows_last_week)",
    "days_since_signup",
    "days_since_publish",
)

_TREND_DAMPING = 0.5


def activation_propensity(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    learn_before: str = "20240325",
    signups: DayRange = _SCORED_SIGNUP_DAYS,
) -> DataFrame:
    """Predict each user's probability of activating within a week, using data available one day after sign-up.

    Scores users who signed up on the ``signups`` days. ``label`` is the observed outcome. The model is trained only on
    users who signed up before ``learn_before``.
    """
    valid_events = filter_valid_events(Inputs(spark, data_dir).events())
    rule = DEFAULT_RULE
    projected = valid_events.select(
        "user_id",
        "ts_us",
        "event_date",
        rule.is_publish().alias("is_publish"),
        expr("deviceSegment = 'Desktop' AS on_desktop"),
    )
    is_training = col("signup_us") < midnight_us(learn_before)
    is_scored = floor_day("signup_us").between(signups.numbers[0], signups.numbers[-1])
    feature_aggs = (
        expr(agg_expr).alias(name) for name, agg_expr in _FIRST_DAY_AGGREGATES.items()
    )
    progress = first_window_progress(
        projected,
        first_signups(valid_events).filter(is_training | is_scored),
        rule,
        *feature_aggs,
    )
    users = Workspace(spark).store(
        progress.select(
            "user_id", "signup_us", *_FIRST_DAY_AGGREGATES, rule.is_met().alias("label")
        )
    )
    score = fit_regression(
        users.filter(is_training), _PROPENSITY_FEATURES, "label", logistic=True
    )
    return users.filter(is_scored).select("user_id", "label", score.alias("score"))


def _activations_with_history(events: DataFrame) -> DataFrame:
    """Return each activation with the user's activity features up to that day and the ``future_publishes`` after it."""
    activations_df = Workspace(events.sparkSession).store(
        activations(events).select("user_id", "day", "signup_us", "last_us")
    )
    recency_features = activations_df.selectExpr(
        "user_id",
        "day",
        f"day - signup_us / {DAY_US} AS days_since_signup",
        f"day - last_us / {DAY_US} AS days_since_publish",
    )
    # A day's window ends at the start of that day, so each day aggregates the preceding 24 hours.
    daily_counts = (
        bloom_prefilter(filter_valid_events(events), activations_df, ["user_id"])
        .groupBy("user_id", ceil_day("ts_us").alias("day"))
        .agg(
            expr("count(*) AS n_rows"),
            count_if(DEFAULT_RULE.is_publish()).alias("n_publishes"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    rolling_specs = {
        "publishes_last_day": ("n_publishes", 0, 0),
        "publishes_last_3_days": ("n_publishes", -2, 0),
        "publishes_last_week": ("n_publishes", -6, 0),
        "publishes_ever": ("n_publishes", Window.unboundedPreceding, 0),
        "rows_last_3_days": ("n_rows", -2, 0),
        "rows_last_week": ("n_rows", -6, 0),
        "future_publishes": ("n_publishes", 1, _VALUE_HORIZON_DAYS),
    }
    rolling_sums = {
        name: F.sum(column).over(user_window.rangeBetween(start, end))
        for name, (column, start, end) in rolling_specs.items()
    }
    return (
        union_by_name([daily_counts, recency_features])
        .withColumns(rolling_sums)
        .filter("days_since_signup IS NOT NULL")
        .fillna(0)
    )


def conversion_value_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str = "20240403",
    learn_until: str = "20240320",
) -> DataFrame:
    """Estimate conversion value as the expected publishes in the next two weeks for each user activated on ``day``.

    ``future_publishes`` is the observed outcome. The model is trained only on activations through ``learn_until``.
    """
    is_training = col("day") <= day_number(learn_until)
    is_scored = col("day") == day_number(day)
    history = _activations_with_history(Inputs(spark, data_dir).events())
    samples = Workspace(spark).store(history.filter(is_training | is_scored))
    log_prediction = fit_regression(
        samples.filter(is_training), _VALUE_FEATURES, "log1p(future_publishes)"
    )
    prediction = expm1(greatest(log_prediction, lit(0.0)))
    return samples.filter(is_scored).select(
        "user_id", "future_publishes", prediction.alias("predicted_publishes")
    )


def activation_forecast(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY, weeks: int = 5
) -> DataFrame:
    """Forecast activated users per region for the seven days after ``day``, alongside ``actual_users``.

    Regional series are noisy, so the total is forecast and allocated by each region's share over the last ``weeks``
    weeks. The total is last week's median plus a damped trend, the median week-over-week change. Medians make the
    forecast robust to promotions and outages. The forecast uses no events after the start of ``day``.
    """
    today = day_number(day)
    days = DayRange(add_days(day, 1 - 7 * weeks), add_days(day, 7))
    activated = activations(
        Inputs(spark, data_dir).events(), DailyWindows(days), by=["region"]
    )
    calendar = spark.range(
        days.numbers.start, days.numbers.stop, numPartitions=1
    ).selectExpr("int(id) AS day")
    series = (
        union_by_name(
            [activated, calendar.withColumn("region", explode(lit(list(REGIONS))))]
        )
        .groupBy("region", "day")
        .agg(expr("count(user_id) AS actual_users"))
    )
    region_window = Window.partitionBy("region")
    is_historical = f"day <= {today}"
    param_exprs = {
        "level": f"median(if(day BETWEEN {today - 6} AND {today}, total, NULL))",
        "weekly_trend": f"median(if({is_historical}, change, NULL))",
        "own_past": f"sum(if({is_historical}, actual_users, 0))",
        "total_past": f"sum(if({is_historical}, total, 0))",
    }
    # The level is centered on the middle of last week, so extrapolate the trend from there.
    total_forecast = f"greatest(0, level + {_TREND_DAMPING} * weekly_trend * (day - {today - 3}) / 7)"
    return (
        series.withColumn(
            "total", F.sum("actual_users").over(Window.partitionBy("day"))
        )
        .withColumn(
            "change", col("total") - lag("total", 7).over(region_window.orderBy("day"))
        )
        .withColumns(
            {
                name: expr(agg_expr).over(region_window)
                for name, agg_expr in param_exprs.items()
            }
        )
        .filter(f"NOT {is_historical}")
        .withColumn(
            "forecast_users",
            expr(f"{total_forecast} * own_past / greatest(total_past, 1)"),
        )
        .select(
            "region",
            format_day("day").alias("partition_day"),
            "actual_users",
            "forecast_users",
        )
    )
