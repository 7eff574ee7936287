"""Bidding areas compared with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.operators.series import INTRADAY_PRICE_VOLATILITY_SQL

#: Relative spread that rounding alone can give to equal prices.
ROUNDING = 1e-12


def area_price_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of hourly spot prices for every two areas.

    The areas of one hour meet in one row, so the only thing that grows with
    the facts is the first aggregation; pairs grow with the hours of history
    and the number of areas.  Returns ``area_a`` and ``area_b`` in code-point
    order, ``n_hours`` with prices in both, and ``correlation``, null below
    three hours or where either area's prices are all equal.
    """
    price = F.col("spot_price_eur")
    rows = facts.where(
        F.col("timestamp").isNotNull() & F.col("price_area").isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")))
    hourly = rows.groupBy("timestamp", F.col("price_area").alias("area")).agg(F.avg(price).alias("price"))
    hours = hourly.groupBy("timestamp").agg(F.array_sort(F.collect_list(F.struct("area", "price"))).alias("areas"))
    pairs = hours.select(F.posexplode("areas").alias("place", "a"), "areas").select(
        "a", F.explode(F.slice("areas", F.col("place") + 2, F.size("areas"))).alias("b"))
    a, b = F.col("a.price"), F.col("b.price")

    def varies(x):
        return F.max(x) - F.min(x) > ROUNDING * F.max(F.abs(x))

    found = pairs.groupBy(F.col("a.area").alias("area_a"), F.col("b.area").alias("area_b")).agg(
        F.count("*").alias("n_hours"), F.covar_pop(a, b).alias("together"), F.stddev_pop(a).alias("spread_a"),
        F.stddev_pop(b).alias("spread_b"), (varies(a) & varies(b)).alias("varied"))
    # Equal prices have no spread; ``corr`` would end the job with a division by zero.
    r = F.try_divide("together", F.col("spread_a") * F.col("spread_b"))
    bounded = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return found.select("area_a", "area_b", "n_hours", F.when((F.col("n_hours") >= 3) & F.col("varied"), bounded).alias("correlation"))


def area_daily_price_range_rank(volatility: DataFrame) -> DataFrame:
    """Areas of each day ranked by intraday price range, widest first; equal ranges share a rank.

    ``volatility`` has one row per day and area.  A range that is not a number
    ranks last.
    """
    spread = F.col("spread")
    widest = Window.partitionBy("date").orderBy(F.isnan(spread), spread.desc())
    return volatility.select(
        "date", "area", F.rank().over(widest).alias("rank"), spread.alias("price_range"), "n_prices")


AREA_DAILY_PRICE_RANGE_RANK_SQL = f"""
SELECT date, area, CAST(RANK() OVER (PARTITION BY date ORDER BY isnan(spread), spread DESC) AS INTEGER) AS rank,
       spread AS price_range, n_prices
FROM ({INTRADAY_PRICE_VOLATILITY_SQL})"""
