"""Compare sketch estimates with exact results and evaluate models on held-out data."""

import numpy as np
import pytest

from afterclick.days import DAY_US, DayRange
from afterclick.models import predictions, profiles
from afterclick.plain_sql import plain_sql
from afterclick.reports import sketches
from afterclick.rule import PUBLISH, SIGN_UP
from tests.awkward_data import generate_edge_case_events
from tests.building import Event, us, write_tables
from tests.comparing import assert_matches_sql, run_duckdb, sort_rows

MODELS = [
    predictions.activation_propensity,
    predictions.conversion_value_model,
    predictions.activation_forecast,
    profiles.user_segments,
    profiles.automated_account_scores,
]


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_window_reach_is_within_five_percent(spark, data_dir):
    statement = plain_sql(sketches.approx_window_reach, "exact_window_reach")
    assert sort_rows(sketches.approx_window_reach(spark, data_dir)) == [
        (day, region, pytest.approx(users, rel=0.05), pytest.approx(clicks, rel=0.05))
        for day, region, users, clicks in sort_rows(
            run_duckdb(data_dir, statement).fetchall()
        )
    ]


def test_lag_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    statement = plain_sql(sketches.approx_arrival_lag_quantiles, "arrival_lags")
    lags = {
        region: np.array(values)
        for region, values in run_duckdb(data_dir, statement).fetchall()
    }
    quantiles = sort_rows(sketches.approx_arrival_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (r, p, len(lags[r])) for r in sorted(lags) for p in (50, 90, 95, 99)
    ]
    for region, percentile, n_rows, lag in quantiles:
        min_rank = (lags[region] < lag).sum() + 1
        max_rank = (lags[region] <= lag).sum()
        tolerance = 0.001 * n_rows + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= n_rows * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    statement = plain_sql(sketches.approx_heavy_keys, "exact_key_counts")
    exact_counts = {
        row[:3]: row[3:] for row in run_duckdb(data_dir, statement).fetchall()
    }
    approx_counts = {
        row[:3]: row[3:]
        for row in sketches.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= approx_counts.keys()
    for key, (estimate, region_rows) in approx_counts.items():
        count, total = exact_counts[key]
        assert (
            region_rows == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    result = predictions.activation_propensity(spark, data_dir)
    statement = plain_sql(predictions.activation_propensity, "first_week_labels")
    assert_matches_sql(result.drop("score"), statement, data_dir)
    users = result.toPandas()
    assert users.score.between(0, 1).all()
    if len(users) >= 500:
        n_positive = users.label.sum()
        n_negative = (~users.label).sum()
        roc_auc = (
            users.score.rank()[users.label].mean() - (n_positive + 1) / 2
        ) / n_negative
        assert roc_auc >= 0.78
        assert abs(users.score.mean() - users.label.mean()) <= 0.04


def test_propensity_ignores_scored_user_events_after_first_day(
    spark, tmp_path, awkward_data
):
    events = [
        event for event in generate_edge_case_events(seed=1) if event.at is not None
    ]
    signups = {
        event.user: event.at
        for event in sorted(events, key=lambda e: -e.at)
        if event.activity == SIGN_UP
    }
    cutoff_by_user = {
        user: ts + DAY_US
        for user, ts in signups.items()
        if ts >= us("2024-04-08 00:00")
    }
    past_events = [
        event
        for event in events
        if event.at <= cutoff_by_user.get(event.user, event.at)
    ]
    periods = {"learn_before": "20240408", "signups": DayRange("20240408", "20240430")}
    with_future, without_future = (
        sort_rows(
            predictions.activation_propensity(spark, data, **periods).drop("label")
        )
        for data in (awkward_data, write_tables(tmp_path, past_events))
    )
    assert (
        with_future == without_future
        and len({score for _, score in without_future}) > 1
    )


def test_value_model_ignores_events_after_scoring_day(spark, tmp_path, awkward_data):
    past_events = [
        event
        for event in generate_edge_case_events(seed=1)
        if (event.at or 0) <= us("2024-04-17 00:00")
    ]
    periods = {"day": "20240417", "learn_until": "20240403"}
    with_future, without_future = (
        sort_rows(
            predictions.conversion_value_model(spark, data, **periods).drop(
                "future_publishes"
            )
        )
        for data in (awkward_data, write_tables(tmp_path, past_events))
    )
    assert (
        with_future == without_future
        and len({value for _, value in without_future}) > 1
    )


def test_value_model_outperforms_mean_baseline_on_holdout(spark, data_dir):
    result = predictions.conversion_value_model(spark, data_dir)
    statement = plain_sql(predictions.conversion_value_model, "future_publishes")
    assert_matches_sql(result.drop("predicted_publishes"), statement, data_dir)
    users = result.toPandas()
    assert users.predicted_publishes.between(0, np.inf, inclusive="left").all()
    if len(users) >= 300:
        actual = np.log1p(users.future_publishes)
        assert (
            (np.log1p(users.predicted_publishes) - actual) ** 2
        ).mean() <= 0.9 * actual.var(ddof=0)


def test_next_week_forecast_is_within_error_tolerance(spark, data_dir):
    result = predictions.activation_forecast(spark, data_dir)
    statement = plain_sql(predictions.activation_forecast, "regional_activation_counts")
    forecast = result.toPandas()
    assert len(forecast) == 28 and (forecast.forecast_users >= 0).all()
    nonzero_actuals = forecast[forecast.actual_users > 0].drop(columns="forecast_users")
    assert sort_rows(nonzero_actuals.itertuples(index=False)) == sort_rows(
        run_duckdb(data_dir, statement).fetchall()
    )
    if forecast.actual_users.sum() >= 2000:
        assert (
            forecast.forecast_users - forecast.actual_users
        ).abs().sum() <= 0.2 * forecast.actual_users.sum()


def test_forecast_ignores_future_events(spark, tmp_path, awkward_data):
    past_events = [
        event
        for event in generate_edge_case_events(seed=1)
        if (event.at or 0) <= us("2024-04-10 00:00")
    ]
    with_future, without_future = (
        sort_rows(predictions.activation_forecast(spark, data).drop("actual_users"))
        for data in (awkward_data, write_tables(tmp_path, past_events))
    )
    assert with_future == without_future


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    result = profiles.user_segments(spark, data_dir)
    statement = plain_sql(profiles.user_segments, "engagement_counts")
    assert_matches_sql(result.drop("segment"), statement, data_dir)
    users = result.toPandas()
    assert users.segment.between(0, 4).all()
    features = np.log1p(users.drop(columns=["user_id", "segment"]))
    if len(features.drop_duplicates()) >= 100:
        within_cluster_sse = (
            ((features - features.groupby(users.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.26 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def test_automated_account_scores_highest_and_few_users_are_flagged(spark, large_data):
    [(most_active_user,)] = run_duckdb(
        large_data, "SELECT mode(user_id) FROM usable"
    ).fetchall()
    users = (
        profiles.automated_account_scores(spark, large_data)
        .toPandas()
        .set_index("user_id")
    )
    assert (
        users.score.idxmax() == most_active_user and users.hold_back[most_active_user]
    )
    assert users.score.between(0, 1).all() and users.hold_back.mean() < 0.02


def test_account_scores_cover_exactly_the_activated_users(spark, data_dir):
    scored_users = (
        profiles.automated_account_scores(spark, data_dir)
        .where("score BETWEEN 0 AND 1")
        .select("user_id")
    )
    assert_matches_sql(
        scored_users, "SELECT DISTINCT user_id FROM activations", data_dir
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_results_are_independent_of_partitioning(
    spark, sample_data, configure, model
):
    expected = sort_rows(model(spark, sample_data))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sort_rows(model(spark, sample_data)) == expected


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_values_on_small_datasets(spark, tmp_path, model):
    def make_user_events(user, signup, publish_days):
        start = us(signup)
        return [
            Event(user, SIGN_UP, start),
            *(Event(user, PUBLISH, start + day * DAY_US) for day in publish_days),
        ]

    events = (
        make_user_events("a", "2024-03-01", [1, 3, 5])
        + make_user_events("b", "2024-03-02", [])
        + make_user_events("c", "2024-04-01", [1, 3])
    )
    result = model(
        spark,
        write_tables(tmp_path, events + make_user_events("d", "2024-03-29", [1, 3])),
    ).toPandas()
    assert len(result) > 0 and np.isfinite(result.select_dtypes("number")).all(
        axis=None
    )


def test_account_scores_agree_with_manual_review_labels(spark, large_data):
    reviews = spark.read.parquet(f"{large_data}/account_reviews.parquet").where(
        "automated IS NOT NULL"
    )
    reviewed_users = (
        profiles.automated_account_scores(spark, large_data)
        .join(reviews, "user_id")
        .toPandas()
    )
    n_automated = reviewed_users.automated.sum()
    mann_whitney_u = (
        reviewed_users.score.rank()[reviewed_users.automated].sum()
        - n_automated * (n_automated + 1) / 2
    )
    assert mann_whitney_u / (n_automated * (len(reviewed_users) - n_automated)) > 0.8
