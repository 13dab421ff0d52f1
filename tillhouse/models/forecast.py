"""A two-week sales forecast per region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_sales(
    sales: DataFrame, training_weeks: int = 12, days_ahead: int = 14
) -> DataFrame:
    """Forecast daily sales per region, starting on the table's latest load date.

    The model is least squares with one linear trend and a level per weekday, fitted to the daily
    totals of the weeks before that date, with 0 for days without sales. Over whole weeks it has a
    closed form: a weekday's level is its mean, and the trend is the slope over the week numbers.
    All regions are therefore fitted in a single aggregation.
    """
    if training_weeks < 2:
        raise ValueError("a trend needs at least two training weeks")
    forecast_start = F.lit(sales.agg(F.max("load_date")).first()[0]).cast("date")
    training_start = F.date_sub(forecast_start, 7 * training_weeks)
    mean_week = (training_weeks - 1) / 2
    week_sum_squares = 7 * sum(
        (week - mean_week) ** 2 for week in range(training_weeks)
    )

    event_time = F.col("event_time")
    amount = F.col("sales")
    day_index = F.date_diff(event_time.cast("date"), training_start)
    # Doubling the centred week index makes it an integer, which keeps the sum exact.
    moment = F.sum(
        amount * (F.floor(day_index / 7).cast("int") * 2 - (training_weeks - 1))
    )
    weekday_totals = (
        F.sum(F.when(day_index % 7 == weekday, amount)) for weekday in range(7)
    )
    region_models = (
        sales.filter(event_time >= training_start.cast("timestamp_ntz"))
        .filter(event_time < forecast_start.cast("timestamp_ntz"))
        .groupBy("region")
        .agg(
            (moment.cast("double") / 2 / week_sum_squares).alias("weekly_trend"),
            F.array(*weekday_totals).alias("weekday_totals"),
        )
    )
    day_offset = F.col("ahead")
    level = (
        F.zeroifnull(F.col("weekday_totals")[day_offset % 7].cast("double"))
        / training_weeks
    )
    centred_week = training_weeks + F.floor(day_offset / 7) - mean_week
    horizon = F.explode(F.sequence(F.lit(0), F.lit(days_ahead - 1)))
    return region_models.withColumn("ahead", horizon).select(
        "region",
        F.date_add(forecast_start, day_offset).alias("forecast_date"),
        (level + F.col("weekly_trend") * centred_week).alias("forecast_sales"),
    )
