"""Predict load duration to help choose timeouts and cluster sizes.

The model is a startup time plus per-byte and per-file costs shared across workers, multiplied by a
per-job factor. Spark aggregates the regression moments; only those are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.runs import RUN_SECONDS, SUCCEEDED

_FEATURES = ("start_up", "bytes_per_worker", "files_per_worker", "files")

# Per-job factors are shrunk toward 1, reaching half weight at this many runs.
_SHRINKAGE_PRIOR_RUNS = 5


@dataclass(frozen=True)
class DurationModel:
    """A fitted model. With no training runs, ``coefficients`` is empty and it predicts NULL."""

    typical: Mapping[str, float]
    coefficients: Mapping[str, float]
    job_factors: DataFrame

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` based on the job, worker count and input size."""
        estimate = f"{_prediction_sql(self.coefficients)} * coalesce(job_factor, 1)"
        return (
            _with_features(runs, self.typical)
            .join(self.job_factors, "job_id", "left")
            .selectExpr(*runs.columns, f"{estimate} AS predicted_seconds")
        )


def get_run_durations(job_runs: DataFrame) -> DataFrame:
    """Return successful runs with valid start and end times, adding ``actual_seconds``."""
    valid_runs = job_runs.filter(f"{SUCCEEDED} AND ended_at >= started_at")
    return valid_runs.selectExpr("*", f"double({RUN_SECONDS}) AS actual_seconds")


def fit_duration_model(runs: DataFrame) -> DurationModel:
    """Fit the model to :func:`get_run_durations` output, minimising relative, not absolute, error."""
    metrics = {
        "seconds": "actual_seconds",
        "workers": "IF(workers > 0, workers, NULL)",
        "files": "source_files",
        "file_bytes": "try_divide(source_bytes, source_files)",
    }
    median_exprs = [
        f"double(greatest(approx_percentile({sql}, 0.5), 1))"
        for sql in metrics.values()
    ]
    medians = dict(zip(metrics, runs.selectExpr(*median_exprs).first()))
    features = _with_features(runs, medians)
    coefficients = _fit_least_squares(
        features, weight=f"pow(greatest(actual_seconds, {medians['seconds'] / 2}D), -2)"
    )
    ratio = f"try_divide(actual_seconds, {_prediction_sql(coefficients)})"
    shrinkage_weight = f"count(*) / (count(*) + {_SHRINKAGE_PRIOR_RUNS})"
    job_factors = features.groupBy("job_id").agg(
        *aliased_columns(
            job_factor=f"1 + (approx_percentile({ratio}, 0.5) - 1) * {shrinkage_weight}"
        )
    )
    return DurationModel(medians, coefficients, job_factors)


def _with_features(runs: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Add feature columns, imputing a missing byte or file count from the other or from medians."""
    file_bytes = f"{medians['file_bytes']}D"
    files = f"coalesce(source_files, source_bytes / {file_bytes}, {medians['files']}D)"
    workers = f"IF(workers > 0, workers, {medians['workers']}D)"
    return runs.selectExpr(
        "*",
        "1D AS start_up",
        f"coalesce(source_bytes, {files} * {file_bytes}) / {workers} AS bytes_per_worker",
        f"{files} / {workers} AS files_per_worker",
        f"{files} AS files",
    )


def _fit_least_squares(runs: DataFrame, weight: str) -> dict[str, float]:
    columns = (*_FEATURES, "actual_seconds")
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = runs.selectExpr(
        *(f"sum({weight} * {columns[i]} * {columns[j]})" for i, j in index_pairs)
    ).first()
    if sums[0] is None:
        return {}
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = total
    # Byte and file counts differ by many orders of magnitude, so scale each feature to unit norm.
    scale = np.sqrt(np.diag(moments)[:-1])
    scale[scale == 0] = 1
    scaled = moments[:-1, :-1] / np.outer(scale, scale)
    solution = np.linalg.lstsq(scaled, moments[:-1, -1] / scale, rcond=1e-10)[0] / scale
    return dict(zip(_FEATURES, solution.tolist()))


def _prediction_sql(coefficients: Mapping[str, float]) -> str:
    if not coefficients:
        return "double(NULL)"
    total = " + ".join(
        f"{value}D * {feature}" for feature, value in coefficients.items()
    )
    return f"greatest({total}, 0D)"
