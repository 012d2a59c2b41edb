"""Weekly demand forecasts per product, with the smoothing chosen from the product's own past.

A product's units per week are one short array, newest week first. The forecast is the mean
of the latest weeks; how many is decided by replaying the past: the number that would have
predicted the product's last weeks best. Steady products get long means, changing ones short.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS_AHEAD = 4
SPANS = (26, 16, 8, 4, 2)
REPLAYED = 8


def _mean(weeks: Column) -> Column:
    return F.aggregate(weeks, F.lit(0.0), lambda total, units: total + units) / F.size(weeks)


def _past_error(weeks: str, span: int) -> Column:
    """Mean squared error of the mean of ``span`` weeks as a forecast of the week after, over the latest weeks (NULL: too few)."""
    def miss(week: Column) -> Column:
        off = F.get(weeks, week) - _mean(F.slice(weeks, week + 2, F.lit(span)))
        return off * off
    known = F.least(F.size(weeks) - F.lit(2), F.lit(REPLAYED - 1))
    return F.when(known >= 0, _mean(F.transform(F.sequence(F.lit(0), F.greatest(known, F.lit(0))), miss)))


def weekly_forecast(valid: DataFrame, start: date) -> DataFrame:
    """Forecast and actual units of each product sold before ``start``, for the weeks from then on; ``last_week`` has the units of the 7 days before."""
    week = F.floor(F.datediff("sale_date", F.lit(start)) / 7).cast("int").alias("week")
    weekly = valid.where("product_id IS NOT NULL").groupBy("product_id", week).agg(F.sum("quantity").cast("bigint").alias("units")).where(F.col("week") < WEEKS_AHEAD)
    products = weekly.groupBy("product_id").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units")).where("first < 0")

    def sold(at: Column) -> Column:
        return F.coalesce(F.try_element_at("units", at), F.lit(0))

    past = products.withColumn("past", F.transform(F.sequence(F.lit(-1), F.col("first"), F.lit(-1)), sold))
    choices = F.array(*[F.struct(F.coalesce(_past_error("past", s), F.lit(0.0)).alias("error"), F.lit(-s).alias("shorter")) for s in SPANS])
    best = past.withColumn("span", -F.array_min(choices)["shorter"])  # of equals the longest
    forecast = F.greatest(_mean(F.slice("past", F.lit(1), F.col("span"))), F.lit(0.0))
    ahead = best.select("product_id", forecast.alias("forecast_units"), "units", F.get("past", F.lit(0)).alias("last_week"), F.explode(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD - 1))).alias("week"))
    return ahead.select("product_id", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "forecast_units", sold(F.col("week")).alias("actual_units"), "last_week")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared errors of the forecast, of repeating the last week and of expecting nothing."""
    def error(guess: Column) -> Column:
        return F.avg((guess - F.col("actual_units")) * (guess - F.col("actual_units")))
    return forecast.agg(error(F.col("forecast_units")).alias("forecast"), error(F.col("last_week")).alias("last_week_repeated"), error(F.lit(0.0)).alias("nothing"))
