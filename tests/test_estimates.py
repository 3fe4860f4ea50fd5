"""Test sketch accuracy against exact counts and model accuracy against holdout data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from jsonquay.operators import sketches
from jsonquay.queries import estimates
from jsonquay.queries.schemas import infer_schema_sampled
from tests.helpers import write_snapshot
from tests.model import ReferenceModel, get_json_type, extract_id_and_name


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_ids_are_close(rows, exact_counts):
    total = exact_counts.total()
    reported_ids = {row.id for row in rows}
    assert {
        key for key, count in exact_counts.items() if 500 * count >= total
    } <= reported_ids
    for row in rows:
        assert row.total_records == total and 1000 * exact_counts[row.id] >= total
        assert 1000 * abs(row.est_records - exact_counts[row.id]) <= total


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir):
    ids_by_day = defaultdict(list)
    for line in ReferenceModel(data_dir).records:
        ids_by_day[line.landed_at.date()].append(extract_id_and_name(line.value)[0])
    rows = sorted(estimates.approx_distinct_ids(spark, data_dir).collect())
    assert [row.landing_date for row in rows] == sorted(ids_by_day)
    cumulative_ids = set()
    for row in rows:
        daily_ids = set(ids_by_day[row.landing_date]) - {None}
        cumulative_ids |= daily_ids
        assert row.record_count == len(ids_by_day[row.landing_date])
        assert row.day_ids == pytest.approx(len(daily_ids), rel=0.05)
        assert row.total_ids == pytest.approx(len(cumulative_ids), rel=0.05)


def test_size_percentiles_are_within_rank_error(spark, data_dir):
    sizes_by_feed = defaultdict(list)
    for line in ReferenceModel(data_dir).raw_lines:
        sizes_by_feed[line.feed].append(len(line.line_text.encode()))
    rows = estimates.approx_record_sizes(spark, data_dir).collect()
    assert {row.feed for row in rows} == set(sizes_by_feed)
    for feed, count, max_size, *percentiles in rows:
        sizes = sizes_by_feed[feed]
        assert (count, max_size) == (len(sizes), max(sizes))
        for quantile, size in zip((0.5, 0.95, 0.99), percentiles):
            assert size in sizes
            assert sum(other < size for other in sizes) <= (quantile + 0.002) * count
            assert sum(other <= size for other in sizes) >= (quantile - 0.002) * count


def test_finds_frequent_ids(spark, data_dir):
    exact_counts = Counter(
        key
        for key, _ in ReferenceModel(data_dir).json_lines_to_table()
        if key is not None
    )
    assert_frequent_ids_are_close(
        estimates.approx_frequent_ids(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 2)
    key_expr = "IF(id % 500 = 1, -2, IF(id % 1001 = 2, -3, IF(id % 3 = 0, -1, id)))"
    keys_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"string({key_expr}) AS id"
    )
    lines_df = keys_df.selectExpr("to_json(struct(id)) AS line_text")
    exact_counts = Counter(keys_df.toArrow()["id"].to_pylist())
    assert_frequent_ids_are_close(
        sketches.estimate_frequent_ids(lines_df).collect(), exact_counts
    )


def test_sampled_schema_includes_all_common_fields(spark, data_dir):
    records = [line.value for line in ReferenceModel(data_dir).records]
    exact = Counter(
        (name, get_json_type(value))
        for record in records
        for name, value in record.items()
    )
    estimated = {
        tuple(row[:2]): row[2]
        for row in infer_schema_sampled(spark, data_dir).collect()
    }
    assert (
        {key for key, count in exact.items() if count >= 200}
        <= set(estimated)
        <= set(exact)
    )
    assert all(
        abs(estimated[key] - exact[key]) <= 20 * math.sqrt(exact[key])
        for key in estimated
    )


def test_forecast_covers_last_week_and_beats_feed_mean_baseline(spark, data_dir):
    feed_lines = [
        line for line in ReferenceModel(data_dir).records_once if line.feed is not None
    ]
    daily_counts = Counter((line.feed, line.landed_at.date()) for line in feed_lines)
    rows = estimates.forecast_daily_volume(spark, data_dir).collect()
    if not daily_counts:
        assert not rows
        return

    holdout_dates = [
        max(day for _, day in daily_counts) - timedelta(days=offset)
        for offset in range(7)
    ]
    training_counts = Counter(
        line.feed for line in feed_lines if line.landed_at.date() < holdout_dates[-1]
    )
    expected = [
        (feed, day, daily_counts[feed, day])
        for feed in training_counts
        for day in holdout_dates
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.predicted_rows < math.inf for row in rows)
    if training_counts.total() >= 5000:
        num_training_days = (
            holdout_dates[-1] - min(day for _, day in daily_counts)
        ).days
        baseline_error = sum(
            abs(row.actual_rows - training_counts[row.feed] / num_training_days)
            for row in rows
        )
        assert (
            sum(abs(row.actual_rows - row.predicted_rows) for row in rows)
            < 0.6 * baseline_error
        )


def test_forecast_ignores_outage_and_holdout_counts(spark, tmp_path):
    volumes = [1, 1, 5, 5, 5, 5, 5] * 3 + [40] * 7
    volumes[9] = 0
    lines = [
        (day, line_no, "feed", datetime(2025, 3, 1 + day), "{}")
        for day, volume in enumerate(volumes)
        for line_no in range(volume)
    ]
    forecast_df = estimates.forecast_daily_volume(
        spark, write_snapshot(tmp_path, raw_lines=lines)
    )
    assert [row.predicted_rows for row in sorted(forecast_df.collect())] == volumes[:7]


def test_duration_predictions_cover_holdout_runs_and_beat_median_baseline(
    spark, data_dir
):
    training_durations, holdout_durations = [], {}
    for run in ReferenceModel(data_dir).job_runs:
        if (
            run.run_state == "SUCCEEDED"
            and run.ended_at
            and run.ended_at >= run.started_at
        ):
            seconds = (run.ended_at - run.started_at).total_seconds()
            if run.started_at < datetime(2025, 2, 15):
                training_durations.append(seconds)
            else:
                holdout_durations[run.run_id] = seconds
    rows = estimates.learn_run_duration(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(holdout_durations.items())
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)
    if len(training_durations) >= 100:
        baseline_error = sum(
            abs(row.actual_seconds - statistics.median(training_durations))
            for row in rows
        )
        assert (
            sum(abs(row.actual_seconds - row.predicted_seconds) for row in rows)
            < 0.3 * baseline_error
        )


@pytest.mark.parametrize(
    ("first_month", "expected"), [(1, pytest.approx(60)), (3, None)]
)
def test_duration_prediction_requires_only_one_training_run(
    spark, tmp_path, first_month, expected
):
    start_times = [datetime(2025, first_month, 1), datetime(2025, 4, 1)]
    runs = [
        (i, i, None, None, start, start + timedelta(minutes=1 + i), "SUCCEEDED")
        for i, start in enumerate(start_times)
    ]
    predictions_df = estimates.learn_run_duration(
        spark, write_snapshot(tmp_path, job_runs=runs)
    )
    assert predictions_df.filter("run_id = 1").first().predicted_seconds == expected
