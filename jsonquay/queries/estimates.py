"""Estimates and forecasts for sizing and validating loads."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.run_duration import fit_duration_model, get_run_durations
from jsonquay.operators.sketches import (
    estimate_distinct_ids_by_day,
    estimate_frequent_ids,
    estimate_line_sizes_by_feed,
)
from jsonquay.operators.volume import backtest_forecast
from jsonquay.sources.snapshot import Snapshot

# The duration model is trained on runs that started before this cutoff.
TRAINING_ENDS_AT = "2025-02-15 00:00:00"


def approx_distinct_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct ids."""
    return estimate_distinct_ids_by_day(Snapshot(spark, sf_dir).lines())


def approx_record_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each feed's line size percentiles, to size the load and spot oversized records."""
    return estimate_line_sizes_by_feed(Snapshot(spark, sf_dir).table("raw_lines"))


def approx_frequent_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent ids (heavy hitters) in the input, with estimated counts."""
    return estimate_frequent_ids(Snapshot(spark, sf_dir).lines())


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each feed's daily volume forecast, using the last week as the holdout."""
    return backtest_forecast(Snapshot(spark, sf_dir).lines())


def learn_run_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a duration model on earlier runs and predict the duration of later runs."""
    runs = get_run_durations(Snapshot(spark, sf_dir).table("job_runs"))
    is_training = f"started_at < TIMESTAMP_NTZ '{TRAINING_ENDS_AT}'"
    predictions = fit_duration_model(runs.filter(is_training)).predict(
        runs.filter(f"NOT {is_training}")
    )
    return predictions.select("run_id", "actual_seconds", "predicted_seconds")
