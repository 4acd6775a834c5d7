"""Tests for the ML models: holdout accuracy, absence of data leakage, and reproducibility."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.chain import csv_to_df
from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tillcast.models import forecasts
from tillcast.models.clusters import cluster_stores
from tillcast.models.factors import store_day_factors
from tillcast.plans import studies
from tillcast.plans.studies import TRAIN_BEFORE


def error_ratio(result_df, actual_column, predicted_column, baseline_column):
    pdf = result_df.toPandas().astype({actual_column: float})
    return (pdf[predicted_column] - pdf[actual_column]).abs().mean() / (
        pdf[baseline_column] - pdf[actual_column]
    ).abs().mean()


def test_bill_forecast_outperforms_mean_baseline(spark, busy_dir):
    assert (
        error_ratio(
            studies.ticket_forecast_model(spark, busy_dir),
            "actual",
            "predicted",
            "baseline",
        )
        < 0.8
    )


def test_food_forecast_outperforms_mean_baseline(spark, busy_dir):
    assert (
        error_ratio(
            studies.food_demand_forecast(spark, busy_dir),
            "actual_kg",
            "predicted_kg",
            "baseline_kg",
        )
        < 0.8
    )


def test_off_days_score_higher_than_working_days(spark, busy_dir):
    pdf = studies.off_day_classifier(spark, busy_dir).toPandas()
    assert (
        np.greater.outer(
            pdf.score[pdf.is_off].values, pdf.score[~pdf.is_off].values
        ).mean()
        > 0.9
    )


def test_bill_forecast_output_on_dirty_data(spark, dirty_dir):
    sql = """
        SELECT store_id, opened_at::DATE AS day, count(*) FILTER (hour(opened_at) < 13) AS so_far, count(*) AS actual,
               so_far + coalesce(avg(actual - so_far) FILTER (day < '2017-02-22') OVER (PARTITION BY store_id), 0)
                   AS baseline
        FROM pos_headers WHERE day > '2017-01-02' GROUP BY store_id, day QUALIFY day >= '2017-02-22'
    """
    result_df = studies.ticket_forecast_model(spark, dirty_dir)
    assert_same_rows(result_df.drop("predicted"), run_sql(dirty_dir, sql))
    assert all(row.so_far <= row.predicted < np.inf for row in result_df.collect())


def test_food_forecast_output_on_dirty_data(spark, dirty_dir):
    sql = """
        SELECT store_id, business_date, actual_kg,
               coalesce(avg(trained) OVER (PARTITION BY store_id), avg(trained) OVER (), 0) AS baseline_kg
        FROM (
            SELECT store_id, business_date, sum(quantity)::DECIMAL(18, 3) AS actual_kg,
                   if(business_date < '2017-02-22', actual_kg, NULL) AS trained
            FROM pos_items
            WHERE group_id = 12 AND NOT cancelled AND NOT transferred AND business_date > '2017-01-02'
            GROUP BY store_id, business_date HAVING actual_kg NOTNULL
        )
        QUALIFY trained IS NULL
    """
    result_df = studies.food_demand_forecast(spark, dirty_dir)
    assert_same_rows(result_df.drop("predicted_kg"), run_sql(dirty_dir, sql))
    assert all(0 <= row.predicted_kg < np.inf for row in result_df.collect())


def test_off_day_classifier_output_on_dirty_data(spark, dirty_dir):
    days = run_sql_definition(dirty_dir, "daily_bills").to_pylist()
    expected_days = [
        day for day in days if day["day"] >= TRAIN_BEFORE and day["day"].weekday() < 5
    ]
    actual = collect_sorted_rows(studies.off_day_classifier(spark, dirty_dir))
    assert [row[:4] for row in actual] == sorted(
        (*list(day.values())[:3], not day["is_workday"]) for day in expected_days
    )
    assert all(0 <= row[4] <= 1 for row in actual)


def test_bill_forecast_has_no_leakage_from_afternoon_or_later_days(dirty):
    def forecast_first_day(headers_df):
        forecast_df = forecasts.forecast_bills(
            dirty.replace(pos_headers=headers_df), TRAIN_BEFORE
        )
        return collect_sorted_rows(
            forecast_df.where(f"day = '{TRAIN_BEFORE}' AND so_far > 0"),
            "store_id",
            "predicted",
        )

    before_cutoff_df = (
        dirty["pos_headers"]
        .where(f"opened_at < '{TRAIN_BEFORE} 13:00:00'")
        .repartition(5)
    )
    assert (
        forecast_first_day(before_cutoff_df)
        == forecast_first_day(dirty["pos_headers"])
        != []
    )


def test_food_forecast_has_no_leakage_from_same_or_later_days(dirty):
    def forecast_through_march_first(items_df):
        forecast_df = forecasts.forecast_food(
            dirty.replace(pos_items=items_df), TRAIN_BEFORE
        )
        return collect_sorted_rows(
            forecast_df.where("business_date <= '2017-03-01'"),
            "store_id",
            "business_date",
            "predicted_kg",
        )

    perturbed_quantity = F.expr(
        "if(business_date >= '2017-03-01', -quantity, quantity)"
    )
    perturbed_df = (
        dirty["pos_items"].withColumn("quantity", perturbed_quantity).repartition(5)
    )
    assert (
        forecast_through_march_first(perturbed_df)
        == forecast_through_march_first(dirty["pos_items"])
        != []
    )


def test_off_day_scores_have_no_leakage_from_future_labels(spark, dirty):
    def compute_scores(holidays_csv):
        tables = dirty.replace(
            holidays=csv_to_df(spark, "holidays", f"day_text\n{holidays_csv}")
        )
        return collect_sorted_rows(
            forecasts.score_off_days(tables, TRAIN_BEFORE), "store_id", "day", "score"
        )

    assert compute_scores("21-02-17\n02-03-17") == compute_scores("21-02-17\n08-03-17")


@pytest.mark.parametrize(
    "model",
    [forecasts.forecast_bills, forecasts.forecast_food, forecasts.score_off_days],
)
def test_models_return_finite_predictions_without_training_data(dirty, model):
    predictions = [row[-1] for row in model(dirty, date(2000, 1, 1)).collect()]
    assert predictions and np.isfinite(predictions).all()


def reference_poisson_fit(pdf):
    """Return fitted Poisson means with store and date effects, using Newton's method on the full design matrix."""
    design = (
        np.hstack(
            [
                np.equal.outer(pdf[key].values, pdf[key].unique())
                for key in ("store_id", "day")
            ]
        )
        * 1.0
    )
    counts = pdf.headers.values
    effects = np.linalg.lstsq(design, np.log(counts))[0]
    for _ in range(50):
        fitted = np.exp(design @ effects)
        effects += np.linalg.lstsq(
            design.T * fitted @ design, design.T @ (counts - fitted)
        )[0]
    return fitted


@pytest.mark.parametrize("tables", ["dirty_dir", "sample_dir"])
def test_factors_match_reference_poisson_fit(spark, request, tables):
    pdf = studies.store_day_factors(spark, request.getfixturevalue(tables)).toPandas()
    np.testing.assert_allclose(pdf.fitted, reference_poisson_fit(pdf), rtol=1e-9)
    np.testing.assert_allclose(pdf.lift, pdf.headers / pdf.fitted)


def test_factors_converge_when_stores_have_little_or_no_date_overlap(spark):
    counts = np.random.default_rng(0).integers(1, 300, size=(12, 3))
    staggered_rows = [
        (store, date(2017, 2, 1) + timedelta(days=store + day), int(count))
        for (store, day), count in np.ndenumerate(counts)
    ]
    daily_df = spark.createDataFrame(
        [*staggered_rows, (99, date(2018, 1, 1), 5)],
        "store_id bigint, day date, headers bigint",
    )
    pdf = store_day_factors(daily_df).toPandas()
    np.testing.assert_allclose(pdf.fitted, reference_poisson_fit(pdf), rtol=1e-8)


@pytest.mark.parametrize("tables", ["dirty_dir", "busy_dir"])
def test_each_store_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT store_id, hour(opened_at) AS hour FROM pos_headers WHERE opened_at::DATE > '2017-01-02'"
    counts = (
        run_sql(data_dir, sql)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
        .values
    )
    curves = counts / counts.sum(axis=1, keepdims=True)
    pdf = (
        studies.store_curve_clusters(spark, data_dir).toPandas().sort_values("store_id")
    )
    assert list(pdf.headers) == list(counts.sum(axis=1))
    assert list(pdf.cluster.unique()) == list(range(min(4, len(pdf))))
    centroids = np.array(
        [
            curves[pdf.cluster == cluster].mean(axis=0)
            for cluster in pdf.cluster.unique()
        ]
    )
    distances = np.square(curves[:, None] - centroids).sum(axis=2)
    np.testing.assert_allclose(
        pdf.distance, distances[range(len(pdf)), pdf.cluster], atol=1e-12
    )
    np.testing.assert_allclose(pdf.distance, distances.min(axis=1), atol=1e-7)


def test_stores_with_same_hourly_profile_share_cluster_regardless_of_volume_or_row_order(
    spark,
):
    hours_by_store = {
        1: [12, 19],
        2: [12],
        3: [12, 12, 19, 19],
        4: [12] * 3,
        5: [19, 12] * 3,
        6: [0],
    }
    bills = [
        (store, datetime(2017, 3, 8, hour))
        for store, hours in hours_by_store.items()
        for hour in hours
    ]
    headers_df = spark.createDataFrame(
        [*bills, (7, None)], "store_id bigint, opened_at timestamp_ntz"
    )
    for num_partitions in (1, 5):
        actual = collect_sorted_rows(
            cluster_stores(headers_df.repartition(num_partitions)),
            "store_id",
            "cluster",
            "distance",
        )
        assert actual == [
            (1, 0, 0),
            (2, 1, 0),
            (3, 0, 0),
            (4, 1, 0),
            (5, 0, 0),
            (6, 2, 0),
        ]


def test_blend_weights_move_smoothly_from_uniform_to_fitted(spark):
    days_df = spark.range(300).selectExpr(
        "id", "double(10 + id % 5 * 4) AS telling", "double(20 - id % 3 * 5) AS idle"
    )

    def get_informative_feature_weight(num_training_days):
        features_df = days_df.withColumn("is_training", days_df.id < num_training_days)
        blend_expr = forecasts._blend_estimates(
            features_df, ["telling", "idle"], "telling"
        )
        return (
            spark.sql("SELECT 1D AS telling, 0D AS idle").select(blend_expr).first()[0]
        )

    untrained_weight, weight_20, weight_21, weight_300 = map(
        get_informative_feature_weight, (0, 20, 21, 300)
    )
    assert untrained_weight == 0.5 < 0.8 < weight_20 < weight_21 < weight_20 + 0.02
    assert weight_300 == pytest.approx(1, abs=0.03)
