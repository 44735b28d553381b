"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from epimart.operators.reshape import day_column
from epimart.plans.models.curves import cluster_case_curves
from epimart.plans.models.forecasts import forecast_confirmed_cases
from epimart.plans.models.imputation import impute_people_vaccinated
from epimart.plans.models.nowcast import nowcast_daily_doses
from epimart.plans.models.reproduction import serial_interval, state_reproduction_number
from epimart.plans.models.second_dose import (
    predict_second_dose_return,
    score_first_doses,
)
from epimart.schemas import DOSE_RECORDS, SERIES
from epimart.sql_definitions import load_sql_definition
from tests.support import (
    add_rows,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

SAMPLED_DAY_COLUMNS = [day_column(day(-30 + offset)) for offset in range(0, 121, 10)]


def test_forecast_halves_naive_baseline_error(spark, warehouse, output_dir):
    source_dir = sample_dir("sf0.01")
    actuals = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            run_sql(load_sql_definition("confirmed_by_place"), source_dir)
        )
    }
    forecast_rows = collect_sorted_rows(
        forecast_confirmed_cases(spark, source_dir, output_dir)
    )
    confirmed_at_cutoff = {
        key[:3]: value for key, value in actuals.items() if key[3] == day(24, month=3)
    }
    assert {row[:5] for row in forecast_rows} == {
        (*place, day(day_number, month=3), value)
        for place, value in confirmed_at_cutoff.items()
        for day_number in range(25, 32)
    }
    holdout = np.array(
        [(*row[4:], actuals[row[:4]]) for row in forecast_rows if row[:4] in actuals]
    )
    baseline_error, forecast_error = np.median(
        np.abs(holdout[:, :2] - holdout[:, 2:]), axis=0
    )
    assert len(holdout) >= 500
    assert forecast_error <= baseline_error / 2
    audit_row = warehouse.audit("case_forecast").read().first()
    assert list(audit_row) == pytest.approx(
        [len(holdout), forecast_error, baseline_error], rel=0.02
    )


def test_forecasts_are_non_decreasing_and_ignore_reports_after_cutoff(spark, data_dir):
    def add_reports(histories):
        rows = [
            {
                "admin2": name,
                "report_date": day(day_number, month=3),
                "confirmed": value,
            }
            for name, history in histories.items()
            for day_number, value in history.items()
        ]
        add_rows(data_dir, "global_cases", rows)

    def collect_predictions():
        forecast_df = forecast_confirmed_cases(spark, data_dir)
        predictions = {}
        for name, _, value in collect_sorted_rows(
            forecast_df, "admin2", "forecast_date", "predicted_confirmed"
        ):
            predictions.setdefault(name, []).append(value)
        return predictions

    linear_history = {day_number: 10 * day_number for day_number in range(1, 25)}
    add_reports(
        {
            "steady": linear_history,
            "typo": linear_history | {20: 2000},
            "falling": {22: 90, 23: None, 24: -5},
            "silent": {23: 7, 24: None},
            None: {24: 3},
        }
    )
    initial_predictions = collect_predictions()
    assert initial_predictions.keys() == {"steady", "typo", "falling", None}
    assert (
        initial_predictions["steady"]
        == initial_predictions["typo"]
        == [250, 260, 270, 280, 290, 300, 310]
    )
    assert (initial_predictions["falling"], initial_predictions[None]) == (
        [-5] * 7,
        [3] * 7,
    )
    add_reports({"steady": {25: 10**9}, "silent": {26: 1}})
    assert collect_predictions() == initial_predictions


def test_clusters_explain_at_least_half_of_normalized_curve_variance(
    spark, warehouse, output_dir
):
    source_dir = sample_dir("sf0.01")
    series_pdf = pd.read_parquet(f"{source_dir}/case_series.parquet").query(
        "metric == 'confirmed'"
    )
    curves_pdf = (
        series_pdf.groupby(list(SERIES), dropna=False)[SAMPLED_DAY_COLUMNS]
        .max()
        .dropna()
        .reset_index()
    )
    curves_pdf = curves_pdf[
        curves_pdf[SAMPLED_DAY_COLUMNS[-1]] > curves_pdf[SAMPLED_DAY_COLUMNS[0]]
    ]
    assignments_pdf = (
        cluster_case_curves(spark, source_dir, output_dir).toArrow().to_pandas()
    )
    joined_pdf = assignments_pdf.merge(curves_pdf, on=list(SERIES))
    assert len(joined_pdf) == len(assignments_pdf) == len(curves_pdf) >= 100
    assert (
        joined_pdf.growth
        == joined_pdf[SAMPLED_DAY_COLUMNS[-1]] - joined_pdf[SAMPLED_DAY_COLUMNS[0]]
    ).all()
    features_pdf = pd.DataFrame(
        np.diff(joined_pdf[SAMPLED_DAY_COLUMNS]) / joined_pdf[["growth"]].to_numpy()
    )
    distances = np.linalg.norm(
        features_pdf - features_pdf.groupby(joined_pdf.cluster_id).transform("mean"),
        axis=1,
    )
    assert joined_pdf.distance.to_numpy() == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= (
        (features_pdf - features_pdf.mean()) ** 2
    ).to_numpy().sum() / 2
    cluster_sizes = collect_sorted_rows(
        warehouse.curated("curve_clusters").read(), "cluster_id", "size"
    )
    assert cluster_sizes == [
        (cluster_id, (joined_pdf.cluster_id == cluster_id).sum())
        for cluster_id in range(4)
    ]


def test_curve_clustering_is_scale_invariant(spark, data_dir):
    curves = {
        "small": range(13),
        "large": range(50, 1350, 100),
        None: [0] * 12 + [9],
        "flat": [4] * 13,
        "holed": [*range(6), None, *range(7, 13)],
    }
    common_fields = {"series_scope": "us", "metric": "confirmed"}
    rows = [
        {**common_fields, "admin2": name, **dict(zip(SAMPLED_DAY_COLUMNS, curve))}
        for name, curve in curves.items()
    ]
    add_rows(data_dir, "case_series", rows * 2)
    assignments = collect_sorted_rows(
        cluster_case_curves(spark, data_dir),
        "admin2",
        "growth",
        "distance",
        "cluster_id",
    )
    assert [row[:3] for row in assignments] == [
        (None, 9, 0),
        ("large", 1200, 0),
        ("small", 12, 0),
    ]
    late_curve_cluster, large_curve_cluster, small_curve_cluster = (
        row[3] for row in assignments
    )
    assert late_curve_cluster != large_curve_cluster == small_curve_cluster


def test_second_dose_model_meets_auc_threshold_on_holdout(spark, warehouse, output_dir):
    source_dir = sample_dir("sf0.01")
    result = predict_second_dose_return(spark, source_dir, output_dir).toArrow()
    expected_outcomes = run_sql(load_sql_definition("second_dose_outcomes"), source_dir)
    assert_same_rows(result.drop_columns("probability"), expected_outcomes)
    predictions_pdf = result.to_pandas()
    assert predictions_pdf.probability.between(0, 1).all()
    holdout_pdf = predictions_pdf[
        predictions_pdf.first_dose_date.between(day(10), day(31))
    ]
    positive_scores, negative_scores = (
        holdout_pdf.probability[holdout_pdf.returned == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(holdout_pdf) >= 500
    assert auc >= 0.7
    audit_row = warehouse.audit("second_dose_return").read().first()
    assert audit_row.area_under_roc == pytest.approx(auc, abs=0.005)
    new_doses_df = make_df(spark, DOSE_RECORDS, [{"age": 20}, {"age": 80}])
    scored_df = score_first_doses(
        PipelineModel.load(audit_row.model_path), new_doses_df
    )
    (_, younger_probability), (_, older_probability) = collect_sorted_rows(
        scored_df, "age", "probability"
    )
    assert younger_probability < older_probability


def test_second_dose_model_returns_default_probability_without_training_data(
    spark, data_dir
):
    doses = [
        (1, 20, 2, 999),
        (1, 76, 2, 999),
        (2, 20, 3, None),
        (2, 77, 3, None),
        (3, 20, 1, -1),
    ]
    rows = [
        {
            "dose_id": dose_id,
            "person_id": person_id,
            "given_at": make_timestamp(day_number),
            "doses_required": doses_required,
            "age": age,
        }
        for dose_id, (person_id, day_number, doses_required, age) in enumerate(doses)
    ]
    add_rows(data_dir, "dose_records", rows * 2)
    predictions_df = predict_second_dose_return(spark, data_dir)
    assert collect_sorted_rows(predictions_df) == [
        (1, day(20), True, 0.5),
        (2, day(20), False, 0.5),
    ]


def test_imputation_median_error_is_within_nine_percent_on_wednesday_holdout(
    spark, warehouse, output_dir
):
    source_dir = sample_dir("sf0.01")
    result = impute_people_vaccinated(spark, source_dir, output_dir).toArrow()
    observed_rows = collect_sorted_rows(
        run_sql(load_sql_definition("observations"), source_dir)
    )
    assert [row[:4] for row in collect_sorted_rows(result)] == [
        row[:4] for row in observed_rows if (row[2] or 0) > 0
    ]
    estimates_pdf = result.to_pandas(date_as_object=False)
    assert estimates_pdf.estimated_people.between(
        0, estimates_pdf.total_vaccinations
    ).all()
    holdout_pdf = estimates_pdf[
        (estimates_pdf.date.dt.day_name() == "Wednesday")
        & (estimates_pdf.people_vaccinated > 0)
    ]
    median_relative_error = (
        (holdout_pdf.estimated_people / holdout_pdf.people_vaccinated - 1)
        .abs()
        .median()
    )
    assert len(holdout_pdf) >= 500
    assert median_relative_error <= 0.09
    audit_row = warehouse.audit("estimated_people_vaccinated").read().first()
    assert list(audit_row) == pytest.approx(
        [len(holdout_pdf), median_relative_error], rel=0.05
    )


def test_wednesday_holdout_does_not_leak_into_imputation(spark, tmp_path):
    def run_imputation(holdout_value):
        people_by_day = {
            n: holdout_value if day(n).weekday() == 2 else 1000 - 9 * n
            for n in range(20)
        }
        reports = [
            ("A", n, 1000, count) for n, count in (people_by_day | {4: 10**6}).items()
        ]
        reports += [
            ("Never", 3, 10, None),
            ("Never", 400, 50, None),
            ("None yet", 3, 0, 0),
        ]
        rows = [
            {
                "location": location,
                "date": day(n),
                "total_vaccinations": doses,
                "people_vaccinated": count,
            }
            for location, n, doses, count in reports
        ]
        source_dir = tmp_path / str(holdout_value)
        add_rows(source_dir, "country_vaccinations", rows)
        imputed_df = impute_people_vaccinated(spark, source_dir)
        return collect_sorted_rows(
            imputed_df, "location", "date", "total_vaccinations", "estimated_people"
        )

    imputed_rows = run_imputation(400)
    assert imputed_rows == run_imputation(None)
    assert [row[3] for row in imputed_rows[:20]] == pytest.approx(
        [1000 - 9 * n for n in range(20)]
    )
    assert [0 < estimate <= doses for _, _, doses, estimate in imputed_rows[20:]] == [
        True,
        True,
    ]


def test_nowcast_corrects_for_most_late_arriving_records(spark):
    source_dir = sample_dir("sf0.01")
    as_of_date = day(15, month=3)
    actuals_pdf = run_sql(
        load_sql_definition("stream_daily_doses"), source_dir
    ).to_pandas()
    actual_doses = actuals_pdf[actuals_pdf.date <= as_of_date].doses.sum()
    nowcast_pdf = nowcast_daily_doses(spark, source_dir, as_of=as_of_date).toPandas()
    assert nowcast_pdf.date.max() == as_of_date
    assert (
        abs(nowcast_pdf.estimated_doses.sum() - actual_doses)
        < (actual_doses - nowcast_pdf.reported_doses.sum()) / 2
    )


def test_nowcast_applies_no_adjustment_without_fully_reported_days(spark, data_dir):
    doses = [
        {"dose_id": 1, "given_at": make_timestamp(2), "received_at": make_timestamp(1)},
        {"dose_id": 2, "given_at": make_timestamp(2), "received_at": make_timestamp(9)},
        {"dose_id": 3, "received_at": make_timestamp(1)},
    ]
    add_rows(data_dir, "dose_records", doses * 2)
    assert collect_sorted_rows(nowcast_daily_doses(spark, data_dir)) == [
        (None, day(2), 1, 1, 1)
    ]


def simulate_epidemic(reproduction_number, seed_cases, num_days=60):
    """Simulate daily cases with Poisson secondary infections and gamma-distributed delays."""
    rng = np.random.default_rng(1)
    cases = np.zeros(2 * num_days, int)
    cases[:5] = seed_cases
    for day_index in range(num_days):
        secondary_cases = rng.poisson(reproduction_number * cases[day_index])
        delays = rng.gamma((4.7 / 2.9) ** 2, 2.9**2 / 4.7, secondary_cases)
        np.add.at(
            cases, day_index + np.clip(np.round(delays), 1, num_days).astype(int), 1
        )
    return cases[:num_days]


def test_reproduction_number_estimates_match_simulated_values(spark, data_dir):
    expected_r_by_state = {"growing": 1.3, "shrinking": 0.8, "steady": 1.0}
    new_cases = {
        "growing": simulate_epidemic(1.3, 2_000),
        "shrinking": simulate_epidemic(0.8, 20_000),
        "steady": np.full(60, 1000),
        "quiet": np.zeros(60),
        "too young": np.full(15, 500),
    }
    # Inject a swapped count, a 10x typo, a swapped count in the last report and two missing days.
    corrupted_totals = {("steady", 30): 101, ("steady", 40): 400_070, ("steady", 60): 9}
    reports = [
        {
            "province_state": state,
            "report_date": day(n),
            "confirmed": corrupted_totals.get((state, n), total),
        }
        for state, cases in new_cases.items()
        for n, total in enumerate(np.cumsum([7, *cases], dtype=int).tolist())
        if not (state == "steady" and n in (11, 12))
    ]
    incomplete_reports = [
        {"province_state": "quiet", "report_date": day(5)},
        {"report_date": day(5)},
    ]
    add_rows(
        data_dir,
        "global_cases",
        [
            {"country_region": "X", **report}
            for report in reports * 2 + incomplete_reports
        ],
    )
    estimates_pdf = state_reproduction_number(spark, data_dir).toPandas()
    estimates_by_state = dict(list(estimates_pdf.groupby("province_state")))
    assert estimates_by_state.keys() == {*expected_r_by_state, "quiet"}
    assert estimates_by_state["quiet"].reproduction_number.isna().all()
    for state, expected_r in expected_r_by_state.items():
        assert len(estimates_by_state[state]) >= 38
        assert estimates_by_state[
            state
        ].reproduction_number.to_numpy() == pytest.approx(expected_r, abs=0.04)


@pytest.mark.parametrize(("mean", "deviation"), [(4.7, 2.9), (15, 9), (30, 1)])
def test_serial_interval_preserves_mean_for_short_and_long_intervals(mean, deviation):
    probabilities = serial_interval(mean, deviation)
    assert np.dot(probabilities, np.arange(len(probabilities)) + 1) == pytest.approx(
        mean, rel=0.03
    )


def test_forecast_uses_unbounded_lookback_and_ignores_swapped_counts(spark, data_dir):
    linear_history = {days_ago: 30_000 - 100 * days_ago for days_ago in range(20)}
    histories = {"old": {0: 30_000, 200: 10_000}, "swapped": linear_history | {3: 101}}
    reports = [
        {"admin2": name, "report_date": day(24 - days_ago, month=3), "confirmed": value}
        for name, history in histories.items()
        for days_ago, value in history.items()
    ]
    add_rows(data_dir, "global_cases", reports)
    last_day_df = forecast_confirmed_cases(spark, data_dir).where(
        "day(forecast_date) = 31"
    )
    assert collect_sorted_rows(last_day_df, "admin2", "predicted_confirmed") == [
        ("old", 30_700),
        ("swapped", 30_700),
    ]


def test_curves_include_trailing_partial_period(spark, data_dir):
    counts = {day_column(day(-30 + offset)): offset for offset in range(121)}
    add_rows(
        data_dir,
        "case_series",
        [{"series_scope": "us", "metric": "confirmed", **counts}],
    )
    assert collect_sorted_rows(
        cluster_case_curves(spark, data_dir, step_days=50), "growth"
    ) == [(120,)]
    january_df = cluster_case_curves(
        spark, data_dir, first_day=day(1), last_day=day(25)
    )
    assert collect_sorted_rows(january_df, "growth") == [(24,)]
