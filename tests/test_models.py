import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.operators import models
from stopwise.plans.density import density_anomaly_detection, density_forecast
from stopwise.plans.network import arrival_time_correction
from stopwise.plans.shared_sql import PLACED_SQL, PULLS_SQL, SIGHTINGS_SQL
from stopwise.sources.tables import Tables
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    collect_rows,
    run_sql,
)

LAST_DAY_SQL = "(SELECT max(pulled_at)::DATE FROM arrivals)"

FORECAST_CASES_SQL = f"""
WITH {PLACED_SQL}, {PULLS_SQL},
cases AS (
    SELECT pulled_at, previous_at, unnest((SELECT list(DISTINCT cluster_id) FROM labelled)) AS cluster_id
    FROM pulls WHERE pulled_at <= previous_at + INTERVAL 300 SECOND AND pulled_at >= {LAST_DAY_SQL})
SELECT c.pulled_at, c.cluster_id, coalesce(earlier.buses, 0), coalesce(later.buses, 0)
FROM cases c LEFT JOIN bus_counts earlier ON earlier.pulled_at = c.previous_at AND earlier.cluster_id = c.cluster_id
LEFT JOIN bus_counts later ON later.pulled_at = c.pulled_at AND later.cluster_id = c.cluster_id"""

CORRECTION_CASES_SQL = f"""
WITH {SIGHTINGS_SQL}
SELECT far.pulled_at, far.vehicle_id, far.naptan_id, far.due,
       arg_min(epoch(near.pulled_at - far.pulled_at) + near.due, near.pulled_at)
FROM sightings far JOIN sightings near USING (vehicle_id, naptan_id)
WHERE far.due BETWEEN 61 AND 1200 AND near.due <= 60 AND far.pulled_at >= {LAST_DAY_SQL}
  AND near.pulled_at > far.pulled_at AND near.pulled_at <= far.pulled_at + INTERVAL 1800 SECOND
GROUP BY ALL"""


def test_forecast_beats_naive_baseline_on_holdout_day(spark, sample_dir):
    result_df = density_forecast(spark, sample_dir)
    assert_same_rows(
        result_df.drop("forecast_buses"), run_sql(FORECAST_CASES_SQL, sample_dir)[1]
    )
    rmse_exprs = (
        f"sqrt(avg(pow({prediction_col} - actual_buses, 2)))"
        for prediction_col in ("forecast_buses", "previous_buses")
    )
    model_rmse, naive_rmse, min_prediction = result_df.selectExpr(
        *rmse_exprs, "min(forecast_buses)"
    ).first()
    assert model_rmse <= 0.95 * naive_rmse and min_prediction >= 0


def test_forecast_has_no_leakage_from_target_snapshot(spark, small_dir):
    tables = Tables(spark, small_dir)
    arrivals_df = tables["arrivals"]
    columns = ["pulled_at", "cluster_id", "forecast_buses"]
    is_latest_snapshot = col("pulled_at") == utc_timestamp_literal(
        arrivals_df.agg(F.max("pulled_at")).first()[0]
    )
    modified_df = arrivals_df.withColumn(
        "time_to_station", when(is_latest_snapshot, 5).otherwise(col("time_to_station"))
    )
    clustered_stops_df = tables["clustered_stops"]
    forecasts = (
        models.forecast_density(df, clustered_stops_df).select(columns)
        for df in (arrivals_df, modified_df)
    )
    assert_same_rows(*forecasts)


def test_corrected_times_beat_feed_predictions_on_holdout_day(spark, sample_dir):
    result_df = arrival_time_correction(spark, sample_dir)
    assert_same_rows(
        result_df.drop("corrected_seconds"),
        run_sql(CORRECTION_CASES_SQL, sample_dir)[1],
    )
    mae_exprs = (
        f"avg(abs({prediction_col} - actual_seconds))"
        for prediction_col in ("corrected_seconds", "feed_seconds")
    )
    model_mae, feed_mae, min_prediction = result_df.selectExpr(
        *mae_exprs, "min(corrected_seconds)"
    ).first()
    assert model_mae <= 0.95 * feed_mae and min_prediction >= 0


def test_training_excludes_labels_observed_on_holdout_day(spark, tables):
    midnight_offset = 17 * 3600
    predictions = [
        (midnight_offset - 60, 100),
        (midnight_offset + 60, 100),
        (midnight_offset + 300, 10),
    ]
    tables.add(
        "arrivals",
        [
            make_arrival_row(pull_offset, f"V{n}", "A", eta_seconds + n)
            for n in range(20)
            for pull_offset, eta_seconds in predictions
        ],
    )
    rows = collect_rows(
        arrival_time_correction(spark, tables.path), "feed_seconds", "corrected_seconds"
    )
    assert len(rows) == 20 and all(
        feed_seconds == corrected_seconds for feed_seconds, corrected_seconds in rows
    )


@pytest.mark.parametrize("label, expected", [("0", 0), ("3", 3), ("id % 2", 0.5)])
def test_linear_model_with_constant_features_predicts_label_mean(
    spark, label, expected
):
    model = models.fit_linear(spark.range(20), ["0", "1"], label)
    assert spark.range(1).select(model).first()[0] == pytest.approx(expected)


def test_anomaly_detection_distinguishes_disruptions_from_feed_faults(spark, tables):
    def get_bus_count(pull: int, cluster_id: int) -> int:
        return (
            1
            if pull == 9
            else {(3, 0): 40, (6, 1): 0}.get(
                (pull, cluster_id), 15 + (pull + cluster_id) % 3
            )
        )

    tables.add(
        "clustered_stops",
        [(f"S{cluster_id}", None, 51.5, 0.0, cluster_id) for cluster_id in range(4)],
    )
    pulls = [*range(12), 200]
    pull_cluster_pairs = [
        (pull, cluster_id) for pull in pulls for cluster_id in range(4)
    ]
    predictions = [
        (60 * pull, f"V{bus}", f"S{cluster_id}", 100)
        for pull, cluster_id in pull_cluster_pairs
        for bus in range(get_bus_count(pull, cluster_id))
    ]
    tables.add(
        "arrivals", [make_arrival_row(*prediction) for prediction in predictions]
    )
    flagged_df = density_anomaly_detection(spark, tables.path).where(
        "verdict != 'normal'"
    )
    expected = [(timestamp_at(180), 0, "surge"), (timestamp_at(360), 1, "shortfall")]
    expected += [
        row
        for cluster_id in range(4)
        for row in (
            (timestamp_at(540), cluster_id, "feed_fault"),
            (timestamp_at(12_000), cluster_id, "unrated"),
        )
    ]
    assert_same_rows(flagged_df.select("pulled_at", "cluster_id", "verdict"), expected)
