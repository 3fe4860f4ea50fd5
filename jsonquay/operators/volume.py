"""Anomaly detection and forecasting for each feed's daily record volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.records import LINES, with_record_count
from jsonquay.scratch import materialize_and_measure


def count_daily_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``record_count`` for each feed and date with lines. Duplicate lines count once."""
    # Deduplicate with a bitmap (one bit per line) to shuffle only one row for every 64 lines.
    bitmap_counts_df = (
        with_record_count(lines_df, LINES)
        .selectExpr(
            "feed",
            "date(landed_at) AS landing_date",
            "batch_id",
            "line_no >> 6 AS word_no",
            "shiftleft(coalesce(record_count, 0L), int(line_no & 63)) AS line_bit",
        )
        .groupBy("feed", "landing_date", "batch_id", "word_no")
        .agg(*aliased_columns(records="bit_count(bit_or(line_bit))"))
    )
    return bitmap_counts_df.groupBy("feed", "landing_date").agg(
        *aliased_columns(record_count="sum(records)")
    )


def check_daily_volume(lines_df: DataFrame) -> DataFrame:
    """Compare each feed's daily record count with its median over the previous seven days.

    The ``status`` is ``low`` below half of that baseline, ``high`` above twice the baseline, and
    ``ok`` otherwise. It is ``unknown`` during the first week.
    """
    counts_df, date_range = materialize_and_measure(
        count_daily_records(lines_df),
        first="min(landing_date)",
        last="max(landing_date)",
    )
    trailing_week_expr = (
        "collect_list(record_count) OVER"
        " (PARTITION BY feed ORDER BY landing_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    )
    status_expr = """
        CASE WHEN baseline IS NULL THEN 'unknown'
             WHEN 2 * record_count < baseline THEN 'low'
             WHEN record_count > 2 * baseline THEN 'high'
             ELSE 'ok' END"""
    return (
        _fill_missing_dates(counts_df, date_range["first"], date_range["last"])
        .selectExpr("*", f"{trailing_week_expr} AS week")
        .selectExpr(
            "* EXCEPT (week)",
            "IF(array_size(week) = 7, sort_array(week)[3], NULL) AS baseline",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def backtest_forecast(lines_df: DataFrame) -> DataFrame:
    """Forecast each feed's last seven days from earlier history, alongside the actual counts."""
    nonzero_counts_df = count_daily_records(lines_df.filter("feed IS NOT NULL")).filter(
        "record_count > 0"
    )
    counts_df, date_range = materialize_and_measure(
        nonzero_counts_df, first="min(landing_date)", last="max(landing_date)"
    )
    end_date = date_range["last"] or date.max
    forecast_start = end_date - timedelta(days=6)
    return forecast_week(
        _fill_missing_dates(counts_df, date_range["first"], end_date), forecast_start
    )


def forecast_week(counts_df: DataFrame, start_date: date) -> DataFrame:
    """Return ``predicted_rows`` and ``actual_rows`` for the week beginning on ``start_date``.

    ``counts_df`` must have no missing dates. Volume has weekly seasonality, so each forecast is
    the feed's median for that weekday over all earlier weeks. The median is robust to outages and
    spikes. Dates before a feed's first record are excluded, and a weekday with no history falls
    back to the feed's overall median.
    """
    daily_df = counts_df.selectExpr(
        "feed",
        "record_count AS n",
        f"datediff(landing_date, {_date_literal(start_date)}) AS day",
    )
    feed_history_df = (
        daily_df.groupBy("feed")
        .agg(
            *aliased_columns(
                first_day="min(IF(n > 0, day, NULL))",
                days="collect_list(struct(day, n))",
            )
        )
        .filter("first_day < 0")
        .selectExpr(
            "feed",
            "map_from_entries(days) AS actual",
            "filter(days, seen -> seen.day BETWEEN first_day AND -1) AS past",
            "explode(sequence(0, 6)) AS ahead",
        )
    )
    weekday_counts_expr = "filter(past, seen -> pmod(seen.day, 7) = ahead).n"
    return feed_history_df.selectExpr(
        "feed",
        f"date_add({_date_literal(start_date)}, ahead) AS landing_date",
        "try_element_at(actual, ahead) AS actual_rows",
        f"coalesce({_median_sql(weekday_counts_expr)}, {_median_sql('past.n')}) AS predicted_rows",
    )


def _fill_missing_dates(
    counts_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    zero_counts_df = (
        counts_df.select("feed")
        .distinct()
        .selectExpr(
            "feed",
            f"explode(sequence({_date_literal(start_date)}, {_date_literal(end_date)}))",
            "0L",
        )
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("feed", "landing_date")
        .agg(*aliased_columns(record_count="sum(record_count)"))
    )


def _date_literal(day: date | None) -> str:
    return f"DATE '{day}'" if day else "date(NULL)"


def _median_sql(array_expr: str) -> str:
    def middle_element_sql(offset: int) -> str:
        return (
            f"get(sort_array({array_expr}), (array_size({array_expr}) - {offset}) >> 1)"
        )

    return f"({middle_element_sql(1)} + {middle_element_sql(0)}) / 2"
