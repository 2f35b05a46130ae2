"""Forecast the fleet's hourly message counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nth_value,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from logsluice.functions import clock
from logsluice.functions.rows import row_count
from logsluice.settings import HOUR_MS, LEVELS
from logsluice.sources.workspace import materialize

# An effect is shrunk to zero unless its square exceeds this multiple of its variance.
_SMOOTHING_WEIGHT = 3


def forecast_hourly_levels(
    entries: DataFrame, start_date: date, num_days: int = 2
) -> DataFrame:
    """Forecast hourly line counts per log level for ``num_days`` from ``start_date``, alongside the actual counts.

    The model is fitted on all earlier days that have logs. The forecast is the baseline count for the level and
    hour, multiplied by a weekday or weekend factor.
    """
    counts = materialize(
        _hourly_counts(entries, start_date, start_date + timedelta(num_days - 1))
    )
    counts = counts.withColumn("is_weekend", F.weekday("log_date") >= 5)
    factor = when(col("is_weekend"), col("weekend_factor")).otherwise(
        col("weekday_factor")
    )
    return (
        counts.filter(col("log_date") >= start_date)
        .join(
            broadcast(_fit(counts.filter(col("log_date") < start_date))),
            ["level", "hour"],
            "left",
        )
        .select(
            "level",
            clock.as_timestamp(clock.day_start_ms() + col("hour") * HOUR_MS).alias(
                "hour_start"
            ),
            col("n").alias("n_actual"),
            zeroifnull(col("usual") * factor).alias("n_forecast"),
        )
    )


def _fit(history: DataFrame) -> DataFrame:
    """Fit the baseline count (``usual``) and the weekend and weekday factors per level and hour (96 rows).

    The highest count for each level and hour is capped at the second highest, so a single outage does not
    inflate the forecast. A short history has few weekends, so each factor is shrunk towards 1 according to
    how the difference in daily volume compares with the pooled variance within weekdays and weekends.
    """
    by_count_desc = Window.partitionBy("level", "hour").orderBy(desc("n"))
    second_highest = nth_value("n", 2).over(
        by_count_desc.rowsBetween(Window.unboundedPreceding, 1)
    )
    capped = history.withColumn("n", least("n", second_highest))
    with_volume = capped.withColumn(
        "volume", F.sum("n").over(Window.partitionBy("log_date"))
    )

    daily_volume = col("volume")
    weekend, weekday = (
        when(col("is_weekend") == flag, daily_volume) for flag in (True, False)
    )
    sum_of_squares = sum(
        zeroifnull(var_pop(volume) * count(volume)) for volume in (weekend, weekday)
    )
    pooled_variance = try_divide(sum_of_squares, count(daily_volume) - 2)

    def estimate_factor(volume: Column) -> Column:
        effect = avg(volume) - avg(daily_volume)
        effect_weight = greatest(
            1
            - try_divide(
                _SMOOTHING_WEIGHT * pooled_variance, count(volume) * effect * effect
            ),
            lit(0.0),
        )
        return 1 + zeroifnull(
            effect_weight * (try_divide(avg(volume), avg(daily_volume)) - 1)
        )

    return with_volume.groupBy("level", "hour").agg(
        avg("n").alias("usual"),
        estimate_factor(weekend).alias("weekend_factor"),
        estimate_factor(weekday).alias("weekday_factor"),
    )


def _hourly_counts(entries: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count lines (``n``) per level and hour for the date range and earlier days with logs, zero-filled to 96 a day."""
    key_columns = ["log_date", "level", "hour"]
    counts = materialize(
        entries.filter((col("log_date") <= end_date) & col("level").isin(*LEVELS))
        .withColumn("hour", floor(col("tod_ms") / HOUR_MS))
        .groupBy(*key_columns)
        .agg(row_count().alias("n"))
    )
    forecast_dates = entries.sparkSession.range(1).select(
        explode(sequence(lit(start_date), lit(end_date)))
    )
    dates = counts.select("log_date").union(forecast_dates).distinct()
    grid = dates.withColumn("level", explode(lit(list(LEVELS))))
    grid = grid.withColumn("hour", explode(expr("sequence(0L, 23L)")))
    return grid.join(counts, key_columns, "left").fillna({"n": 0})
