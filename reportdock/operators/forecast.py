"""A seasonal forecast of daily counts.

Report volume follows each market's working week and a shared quarterly earnings season:

    volume = trend(week) x season(week of the quarter) x share(country, weekday)

Trend and seasonality are pooled across countries, which keeps them stable for small markets. All
inputs are daily totals, so their size depends on the date range and not on the number of reports.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEASON_WEEKS = 13
# Pseudo-count of non-seasonal reports that shrinks each seasonal factor towards 1.
_SEASON_PRIOR = 50


def forecast_volumes(
    volumes: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Compute a `forecast` per `country` and `day` from `start_date`, using only earlier data."""
    past_volumes = volumes.filter(F.col("day") < start_date).withColumn(
        "offset", F.datediff("day", F.lit(start_date))
    )
    history = past_volumes.selectExpr(
        "country", "volume", "floor(offset / 7) AS week", "pmod(offset, 7) AS weekday"
    )
    weekly_totals = dict(history.groupBy("week").agg(F.sum("volume")).collect())
    weekly_ratios = _forecast_weekly_ratios(weekly_totals, -(-horizon_days // 7))

    weekday_totals = history.groupBy("country", "weekday").agg(
        F.sum("volume").alias("seen")
    )
    ratio = F.lit(weekly_ratios)[F.expr("offset DIV 7")]
    return (
        past_volumes.select("country")
        .distinct()
        .selectExpr("country", f"explode(sequence(0, {horizon_days - 1})) AS offset")
        .withColumn("weekday", F.expr("offset % 7"))
        .join(weekday_totals, ["country", "weekday"], "left")
        .select(
            "country",
            F.date_add(F.lit(start_date), "offset").alias("day"),
            (F.zeroifnull("seen") * ratio).alias("forecast"),
        )
    )


def _forecast_weekly_ratios(
    weekly_totals: dict[int, int], horizon_weeks: int
) -> list[float]:
    """Forecast the totals of weeks 0, 1, ... as fractions of the overall historical total.

    Weeks between the last observation and week 0 are treated as missing rather than zero, and the
    trend is not extrapolated across that gap.
    """
    if not weekly_totals:
        return [0.0] * horizon_weeks
    weeks = np.arange(min(weekly_totals), max(weekly_totals) + 1)
    totals = np.array([weekly_totals.get(week, 0) for week in weeks], dtype=float)
    # A slope fitted to fewer than two seasonal cycles would mistake seasonality for growth.
    trend_coeffs = np.polyfit(
        weeks, totals, 1 if len(weeks) >= 2 * _SEASON_WEEKS else 0
    )
    fitted = np.polyval(trend_coeffs, weeks).clip(min=0)

    def forecast_week(week: int) -> float:
        same_phase = (weeks - week) % _SEASON_WEEKS == 0
        seasonal_factor = (totals[same_phase].sum() + _SEASON_PRIOR) / (
            fitted[same_phase].sum() + _SEASON_PRIOR
        )
        return max(np.polyval(trend_coeffs, weeks[-1] + 1 + week), 0) * seasonal_factor

    return [float(forecast_week(week) / totals.sum()) for week in range(horizon_weeks)]
