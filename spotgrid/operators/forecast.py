"""Next-day hourly forecasts from the fact table's history.

Prices are forecast by :func:`day_ahead_prices`, for every past day as well, so
that the same forecasts can be scored.  The model for production is robust to the heavy-tailed values of spot markets (spikes of
hundreds of EUR).  The whole history counts, in periods of ``days`` days back
from the last day: each period's median weighs its number of values times
``FADE`` per period of age.  The forecast for hour h of the next day is that
level, moved toward the same figure for the values seen at hour h by the share
n_h / (n_h + ``shrink``), where n_h is the faded number of those values.  Hours
with little history stay near the level; a well-observed daily cycle (solar
production, evening price peaks) shows through.  Medians come from
``percentile_approx`` summaries, which merge across tasks, so no raw series is
ever gathered in one place.

The forecast day is the day after the last day with data for each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.time import date_start, utc_date, utc_hour

DAYS = 28
#: Number of prices at which an hour's own median weighs as much as the level of the day.
FEW = 2
FADE = 0.1
SHRINK = 10.0
ACCURACY = 10_000


def seasonal_forecast(hourly: DataFrame, keys: list[str], value: str, days: int = DAYS,
                      shrink: float = SHRINK) -> DataFrame:
    """Next-day forecast for each of the 24 UTC hours of each series, from (keys..., hour, value) rows.

    Returns (keys..., forecast_hour, forecast, n_days), ``n_days`` counting
    the days of history at that hour of day.
    """
    hour_of_day = F.floor((F.unix_micros("hour") % 86_400_000_000) / 3_600_000_000)
    rows = hourly.withColumn("date", utc_date(F.col("hour"))).withColumn("hod", hour_of_day)
    # the series' last day, over its aggregated hourly rows (hours of history, not raw rows)
    rows = rows.withColumn("last_date", F.max("date").over(Window.partitionBy(*keys)))
    age = F.floor(F.datediff("last_date", "date") / days)
    rows = rows.withColumn("age", age)
    faded = F.pow(F.lit(FADE), F.col("age")) * F.col("n")

    def typical(by: list[str], name: str) -> DataFrame:
        periods = rows.groupBy(*by, "age").agg(
            F.percentile_approx(value, 0.5, ACCURACY).alias("median"), F.count("*").alias("n"),
            F.count_distinct("date").alias("n_days"))
        return periods.groupBy(*by).agg(
            (F.sum(faded * F.col("median")) / F.sum(faded)).alias(name), F.sum(faded).alias("n_hour"),
            F.sum("n_days").alias("hour_days"))

    level = typical([*keys, "last_date"], "level").drop("n_hour", "hour_days")
    profile = typical([*keys, "last_date", "hod"], "hour_median")
    hours = level.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    out = hours.join(profile, [*keys, "last_date", "hod"], "left")
    n = F.coalesce(F.col("n_hour"), F.lit(0.0))
    offset = F.coalesce(F.col("hour_median") - F.col("level"), F.lit(0.0)) * n / (n + F.lit(shrink))
    forecast_hour = F.timestamp_micros(
        F.unix_micros(date_start(F.date_add(F.col("last_date"), 1))) + F.col("hod").cast("long") * 3_600_000_000)
    return out.select(
        *keys, forecast_hour.alias("forecast_hour"),
        (F.col("level") + offset).alias("forecast"),
        F.coalesce(F.col("hour_days"), F.lit(0)).alias("n_days"),
    )


def _finite(c: str):
    return F.abs(F.col(c)) < float("inf")


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def day_ahead_prices(facts: DataFrame) -> DataFrame:
    """Forecast of every priced hour, and of the 24 hours after each area's last day.

    Whatever a forecast uses lies before 00:00 UTC of its day.  Five simple
    forecasts compete: the last price at that hour of day; the median at that
    hour over ``DAYS`` days; that hour's usual distance from the day's level on
    top of the last level; the mean of these; and the median corrected by how
    far the last day's production lay from usual, as far as prices have followed
    production.  Each day takes the one with the smallest errors lately.

    Returns ``area``, ``day`` (days since 1970), ``hod`` (hour of day), ``price``
    (null for the day to come), ``naive``, ``forecast`` and ``n_days``, the days
    with a price at that hour.
    """
    located = F.col("timestamp").isNotNull() & F.col("price_area").isNotNull()
    hour = F.floor(F.unix_micros("timestamp") / 3_600_000_000)
    place = [F.col("price_area").alias("area"), F.floor(hour / 24).cast("int").alias("day")]
    prices = facts.where(located & _finite("spot_price_eur")).groupBy(*place, F.pmod(hour, F.lit(24)).alias("hod")).agg(
        F.avg("spot_price_eur").alias("price"))
    production = facts.where(located & _finite("production_mwh")).groupBy(*place).agg(F.sum("production_mwh").alias("mwh"))
    to_come = prices.groupBy("area").agg((F.max("day") + 1).alias("day")).select(
        "*", F.explode(F.expr("sequence(0L, 23L)")).alias("hod"), F.lit(None).cast("double").alias("price"))
    hours = prices.unionByName(to_come)

    # From here on rows are hours and days of history, whatever the number of facts.
    days = hours.groupBy("area", "day").agg(F.percentile("price", 0.5).alias("level")).join(
        production, ["area", "day"], "left")
    by_day = Window.partitionBy("area").orderBy("day")
    earlier, lately = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-DAYS, -1)
    long = by_day.rangeBetween(-3 * DAYS, -1)
    usual = F.avg("mwh").over(lately)
    days = days.select(
        "*", F.last("level", True).over(earlier).alias("last_level"), F.percentile("level", 0.5).over(lately).alias("usual_level"),
        F.coalesce(F.try_divide(F.last("mwh", True).over(earlier), usual) - 1, F.lit(0.0)).alias("surplus"))
    followed = F.regr_slope(F.col("level") - F.col("usual_level"), F.col("surplus")).over(long)
    days = days.select("area", "day", "last_level", "usual_level", (F.coalesce(followed, F.lit(0.0)) * F.col("surplus")).alias("effect"))

    by_hour = Window.partitionBy("area", "hod").orderBy("day")
    before, recent = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rangeBetween(-DAYS, -1)
    rows = hours.select(
        "*", F.last("price", True).over(before).alias("naive"), F.count("price").over(before).alias("n_days"),
        F.percentile("price", 0.5).over(recent).alias("at_hour"), F.count("price").over(recent).alias("n")).join(days, ["area", "day"])
    level = F.coalesce("usual_level", "last_level")
    last = F.coalesce("naive", level)
    # An hour with few prices stays near the level of the day.
    typical = level + F.coalesce(F.col("at_hour") - level, F.lit(0.0)) * F.col("n") / (F.col("n") + FEW)
    shifted = F.coalesce(F.col("last_level") + typical - F.col("usual_level"), typical)
    guesses = F.array(last, typical, shifted, (last + typical + shifted) / 3, typical + F.col("effect"))
    rows = rows.select("area", "day", "hod", "price", "naive", "n_days", guesses.alias("guesses"))

    errors = rows.groupBy("area", "day").agg(*(F.sum(F.abs(F.col("price") - F.col("guesses")[k])).alias(f"e{k}") for k in range(5)))
    # Without past errors the mean of the simple forecasts comes first.
    ranked = F.array(*(F.struct(F.sum(f"e{k}").over(long).alias("error"), F.lit(k).alias("k")) for k in (3, 1, 2, 0, 4)))
    best = errors.select("area", "day", F.coalesce(F.array_min(F.filter(ranked, lambda r: r["error"].isNotNull()))["k"], F.lit(3)).alias("best"))
    return rows.join(best, ["area", "day"]).select(
        "area", "day", "hod", "price", "naive", F.get("guesses", F.col("best")).alias("forecast"), "n_days")


def price_forecast(facts: DataFrame) -> DataFrame:
    """Next-day hourly spot price per area: (area, forecast_hour, price_forecast, n_days)."""
    hour = F.timestamp_seconds((F.col("day") * 24 + F.col("hod")) * 3600)
    return day_ahead_prices(facts).where("price is null").select(
        "area", hour.alias("forecast_hour"), F.col("forecast").alias("price_forecast"), "n_days")


def price_forecast_backtest(facts: DataFrame) -> DataFrame:
    """Errors of the forecasts made for every past hour: (area, n_hours, mae_naive, mae_forecast).

    The naive forecast is the last earlier price at the same hour of day; hours
    without one are left out.
    """
    scored = day_ahead_prices(facts).where("price is not null and naive is not null")
    return scored.groupBy("area").agg(
        F.count("*").alias("n_hours"), F.avg(F.abs(F.col("price") - F.col("naive"))).alias("mae_naive"),
        F.avg(F.abs(F.col("price") - F.col("forecast"))).alias("mae_forecast"))


def production_forecast(facts: DataFrame, days: int = DAYS, shrink: float = SHRINK) -> DataFrame:
    """Next-day hourly production per area and type: (area, production_type, forecast_hour, production_forecast, n_days)."""
    rows = facts.where(_valid("production_mwh") & F.col("timestamp").isNotNull()
                       & F.col("price_area").isNotNull() & F.col("production_type").isNotNull())
    hourly = rows.groupBy(F.col("price_area").alias("area"), "production_type",
                          utc_hour(F.col("timestamp")).alias("hour")).agg(F.sum("production_mwh").alias("mwh"))
    out = seasonal_forecast(hourly, ["area", "production_type"], "mwh", days, shrink)
    return out.withColumnRenamed("forecast", "production_forecast")
