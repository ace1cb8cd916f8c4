"""Models trained on the history: density forecasting, arrival time correction and anomaly detection.

The two predictive models are backtested: they are trained on the days before the last UTC day and applied to that day.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, time

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, least, lit

from stopwise.functions.clock import utc_timestamp_literal, local_time, seconds_between
from stopwise.operators.density import DEFAULT_HORIZON_MINUTES, bus_counts
from stopwise.operators.enrich import in_clusters, labelled
from stopwise.operators.sightings import confirm_sightings, traceable
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.timeline import Timeline
from stopwise.sources.workspace import checkpoint_rows

MAX_STEP_SECONDS = 300
# A bus within this many seconds of either horizon boundary, on either side, is counted fractionally.
TIMING_SPREAD_SECONDS = 45
# Errors and report ages beyond these limits are clipped so that outliers cannot dominate a fit.
MAX_ERROR_SECONDS = 150
MAX_AGE_SECONDS = 180
# Shrinkage prior: a line's observed pace gets half weight once it is based on this many predicted seconds.
PACE_PRIOR_SECONDS = 3000

ANOMALY_SCORE = 3.0
FAULT_SHARE = 0.5
MIN_BASELINE_SNAPSHOTS = 5

_RIDGE = 1e-4
_IQR_PER_STDDEV = 1.349

log = logging.getLogger(__name__)


def _last_day_start(arrivals: DataFrame) -> Column:
    last_pulled_at = arrivals.agg(F.max("pulled_at")).first()[0] or datetime(1970, 1, 1)
    return utc_timestamp_literal(datetime.combine(last_pulled_at.date(), time()))


def fit_linear(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """Regress ``label`` on ``features``, all SQL expressions, and return the model as a native column expression.

    Returns a constant 0 if there are too few rows to fit the parameters.
    """
    feature_columns = [f"feature_{i}" for i in range(len(features))]
    df = training.selectExpr(*(f"double({expr})" for expr in (label, *features))).toDF(
        "label", *feature_columns
    )
    if len(df.take(len(features) + 2)) < len(features) + 2:
        log.warning("Too few rows to learn %s from, so the model is 0", label)
        return lit(0.0)
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(vectors)
    return F.expr(
        " + ".join(
            [
                f"{model.intercept}D",
                *(f"{w}D * ({x})" for w, x in zip(model.coefficients, features)),
            ]
        )
    )


def forecast_density(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Forecast each cluster's bus count in every snapshot of the last day from the previous snapshot.

    The previous snapshot already predicts which buses will have arrived by then and which will have entered the
    horizon. A linear regression learns the weights of these two features.
    """
    horizon = 60 * minutes
    timeline = Timeline(arrivals)
    steps = timeline.pulls().withColumn(
        "step", seconds_between("previous_at", "pulled_at")
    )
    steps = checkpoint_with_size(
        steps.where(col("step") <= MAX_STEP_SECONDS).select(
            "snapshot_no", "pulled_at", "step"
        )
    )
    next_step = steps.join_side(
        steps.rows.selectExpr("snapshot_no - 1 AS snapshot_no", "step")
    )

    max_lookahead = horizon + MAX_STEP_SECONDS + TIMING_SPREAD_SECONDS
    clustered_arrivals = in_clusters(
        arrivals.where(
            f"vehicle_id IS NOT NULL AND time_to_station <= {max_lookahead}"
        ),
        clustered,
    )
    margin = f"least(time_to_station - step, {horizon} + step - time_to_station)"
    probability = (
        f"least(greatest(0.5D + {margin} / {2 * TIMING_SPREAD_SECONDS}, 0), 1)"
    )
    buses = (
        timeline.with_numbers(clustered_arrivals)
        .join(next_step, "snapshot_no", "left")
        .groupBy("snapshot_no", "cluster_id", "vehicle_id")
        .agg(
            F.expr(f"bool_or(time_to_station <= {horizon}) AS inside"),
            F.expr(f"max({probability}) AS chance"),
        )
    )
    cluster_counts = checkpoint_rows(
        buses.groupBy("snapshot_no", "cluster_id").agg(
            F.expr("count_if(inside) AS buses"),
            F.expr("sum(IF(inside, 0, chance)) AS entering"),
            F.expr("sum(IF(inside, 1 - chance, 0)) AS leaving"),
        )
    )

    join_keys = ["snapshot_no", "cluster_id"]
    lagged_counts = cluster_counts.withColumn(
        "snapshot_no", F.expr("snapshot_no + 1")
    ).withColumnRenamed("buses", "previous_buses")
    spine = Timeline(steps.rows).throughout(
        labelled(clustered).select("cluster_id").distinct()
    )
    dataset = checkpoint_rows(
        timeline.with_numbers(spine.drop("snapshot_no"))
        .join(lagged_counts, join_keys, "left")
        .join(
            cluster_counts.selectExpr(*join_keys, "buses AS actual_buses"),
            join_keys,
            "left",
        )
        .fillna(0)
    )
    is_training = col("pulled_at") < _last_day_start(timeline.pulls())
    features = ["entering", "leaving", "previous_buses"]
    predicted_change = fit_linear(
        dataset.where(is_training), features, "actual_buses - previous_buses"
    )
    forecast = greatest(col("previous_buses") + predicted_change, lit(0.0)).alias(
        "forecast_buses"
    )
    return dataset.where(~is_training).select(
        "pulled_at", "cluster_id", "previous_buses", "actual_buses", forecast
    )


def correct_arrival_times(arrivals: DataFrame) -> DataFrame:
    """Correct the last day's confirmed predictions for the pace of their line and the age of their report."""
    cutoff = _last_day_start(arrivals)
    trip_keys = ["pulled_at", "vehicle_id"]
    reported_lines = traceable(arrivals).select(*trip_keys, "line_id").distinct()
    trip_lines = reported_lines.groupBy(*trip_keys).agg(
        F.min("line_id").alias("line_id")
    )
    age = least(
        greatest(seconds_between("reported_at", "pulled_at"), lit(0)),
        lit(MAX_AGE_SECONDS),
    )
    error = F.expr(
        f"least(greatest(actual_seconds - feed_seconds, -{MAX_ERROR_SECONDS}), {MAX_ERROR_SECONDS})"
    )
    dataset = confirm_sightings(arrivals, F.max("feed_ts").alias("reported_at")).join(
        trip_lines, trip_keys
    )
    dataset = checkpoint_rows(dataset.withColumns({"age": age, "error": error}))

    is_training = col("confirmed_at") < cutoff
    pace = F.expr(f"sum(error) / (sum(feed_seconds) + {PACE_PRIOR_SECONDS}) AS pace")
    line_paces = checkpoint_with_size(
        dataset.where(is_training).groupBy("line_id").agg(pace)
    )
    dataset = dataset.join(line_paces.join_side(), "line_id", "left").fillna(
        {"pace": 0.0}
    )
    features = [
        "feed_seconds",
        "pow(feed_seconds, 2)",
        "pace * feed_seconds",
        "pace",
        "age",
        "greatest(age - 60, 0)",
    ]
    expected_error = fit_linear(dataset.where(is_training), features, "error")
    corrected = greatest(col("feed_seconds") + expected_error, lit(0.0)).alias(
        "corrected_seconds"
    )
    held_out = dataset.where(col("pulled_at") >= cutoff)
    return held_out.select(
        *trip_keys, "naptan_id", "feed_seconds", "actual_seconds", corrected
    )


def _traffic_series(
    arrivals: DataFrame, clustered: DataFrame, minutes: int
) -> DataFrame:
    """Return the zero-filled ``buses`` count per cluster and snapshot, with the snapshot's ``local_hour``."""
    spine = Timeline(arrivals).throughout(
        labelled(clustered).select("cluster_id").distinct()
    )
    series = spine.join(
        bus_counts(arrivals, clustered, minutes), ["pulled_at", "cluster_id"], "left"
    )
    return checkpoint_rows(
        series.fillna({"buses": 0}).withColumn(
            "local_hour", hour(local_time("pulled_at"))
        )
    )


def _score_against_baseline(series: DataFrame, baseline_series: DataFrame) -> DataFrame:
    baselines = baseline_series.groupBy("cluster_id", "local_hour").agg(
        F.expr("count(*) AS snapshots"),
        F.expr("percentile(buses, array(0.25, 0.5, 0.75)) AS quartiles"),
    )
    robust_stddev = f"greatest((quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV}D, sqrt(quartiles[1]), 1)"
    scored = series.join(baselines, ["cluster_id", "local_hour"], "left").withColumns(
        {
            "usual_buses": F.expr("quartiles[1]"),
            "score": F.expr(f"(buses - quartiles[1]) / {robust_stddev}"),
        }
    )
    network_shares = scored.groupBy("pulled_at").agg(
        F.expr("try_divide(sum(buses), sum(usual_buses)) AS network_share")
    )
    verdict = f"""CASE WHEN coalesce(snapshots, 0) < {MIN_BASELINE_SNAPSHOTS} THEN 'unrated'
                       WHEN network_share < {FAULT_SHARE} THEN 'feed_fault'
                       WHEN score >= {ANOMALY_SCORE} THEN 'surge'
                       WHEN score <= -{ANOMALY_SCORE} THEN 'shortfall'
                       ELSE 'normal' END AS verdict"""
    return scored.join(network_shares, "pulled_at").selectExpr(
        "pulled_at",
        "cluster_id",
        "buses",
        "usual_buses",
        "score",
        "network_share",
        verdict,
    )


def score_anomalies(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Score every cluster in every snapshot against its baseline for that local hour, and assign a ``verdict``.

    The ``score`` is a robust z-score based on the median and interquartile range, so anomalies do not distort the
    baseline. The standard deviation is floored at the Poisson noise level. A score of 3 or more in either direction
    is a 'surge' or a 'shortfall' in that area. When the whole network falls below half its baseline, a feed problem is
    more likely, and the snapshot is a 'feed_fault'. Hours with too few snapshots are 'unrated', and the rest 'normal'.
    """
    series = _traffic_series(arrivals, clustered, minutes)
    return _score_against_baseline(series, series)


def score_against_history(
    arrivals: DataFrame,
    history: DataFrame,
    clustered: DataFrame,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Score new snapshots like :func:`score_anomalies`, with the baseline computed from ``history`` only.

    This prevents a disruption that lasts a whole session from being scored as normal. The history may not cover the
    same hours, so each baseline also includes the previous and next hour.
    """
    baseline_series = _traffic_series(history, clustered, minutes)
    adjacent_hours = F.expr(
        "explode(transform(array(23, 24, 25), shift -> (local_hour + shift) % 24))"
    )
    return _score_against_baseline(
        _traffic_series(arrivals, clustered, minutes),
        baseline_series.withColumn("local_hour", adjacent_hours),
    )
