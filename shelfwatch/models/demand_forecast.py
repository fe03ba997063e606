"""Daily shipping demand per item, forecast as the item's level times a shared weekly seasonality.

Most items are requested only a few times a week, too sparse to estimate per-item seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_date

_DAYS_PER_WEEK = 7


def daily_demand(transactions: DataFrame) -> DataFrame:
    """Count shipping ``requests`` per item and UTC ``day`` of arrival."""
    return (
        transactions.filter("request_type = 'SHIPPING' and item_id is not null")
        .groupBy("item_id", utc_date("logged_at").alias("day"))
        .agg(F.count("*").alias("requests"))
    )


def weekday_shares(history: DataFrame, end_date: date) -> list[float]:
    """Return the mean daily demand for Monday to Sunday as a fraction of total historical demand."""
    weekday_stats = (
        history.groupBy(F.weekday("day"))
        .agg(F.sum("requests"), F.min("day"))
        .take(_DAYS_PER_WEEK)
    )
    if not weekday_stats:
        return [0.0] * _DAYS_PER_WEEK
    requests = {weekday: count for weekday, count, _ in weekday_stats}
    first_day = min(day for *_, day in weekday_stats)
    num_days = (end_date - first_day).days
    total_requests = sum(requests.values())
    shares = []
    for weekday in range(_DAYS_PER_WEEK):
        occurrences = len(
            range(
                (weekday - first_day.weekday()) % _DAYS_PER_WEEK,
                num_days,
                _DAYS_PER_WEEK,
            )
        )
        shares.append(
            requests.get(weekday, 0) / occurrences / total_requests
            if occurrences
            else 1 / num_days
        )
    return shares


def forecast(
    demand: DataFrame, first_day: date, days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, using only demand before that date."""
    history = demand.filter(F.col("day") < first_day)
    shares = F.lit(weekday_shares(history, first_day))
    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
    return (
        history.groupBy("item_id")
        .agg(F.sum("requests").alias("past_requests"))
        .withColumn("day", F.explode(horizon))
        .withColumn(
            "forecast_requests",
            F.col("past_requests") * F.get(shares, F.weekday("day")),
        )
        .drop("past_requests")
    )
