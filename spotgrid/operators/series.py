"""Time-series views of the fact table: volatility, mix, intensity, coverage,
smoothing, running totals, cross-area spreads and approximate statistics.

All of them aggregate before anything else, with partial (map-side)
aggregation, so a hot area never sends its raw rows through a shuffle.
Windows only run over already-aggregated daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.time import utc_date, utc_hour


#: Share of the volumes added up that rounding can leave of a total of 0.
_ROUNDING = 1e-12


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _located() -> Column:
    return F.col("timestamp").isNotNull() & F.col("price_area").isNotNull()


def intraday_price_volatility(facts: DataFrame) -> DataFrame:
    """Per (UTC day, area): count, min, max, spread and sample stddev of prices (NaN left out)."""
    rows = facts.where(_valid("spot_price_eur") & _located())
    p = F.col("spot_price_eur")
    return (
        rows.groupBy(utc_date(F.col("timestamp")).alias("date"), F.col("price_area").alias("area"))
        .agg(F.count("*").alias("n_prices"), F.min(p).alias("min_price"), F.max(p).alias("max_price"),
             F.stddev_samp(p).alias("stddev"))
        .select("date", "area", "n_prices", "min_price", "max_price",
                (F.col("max_price") - F.col("min_price")).alias("spread"),
                F.when(F.col("n_prices") > 1, F.col("stddev")).alias("stddev"))
    )


def production_mix_share(facts: DataFrame) -> DataFrame:
    """Production per (day, area, type) and its share of the (day, area) total.

    The share is null when the total is 0, up to the rounding of adding volumes that cancel out.
    """
    rows = facts.where(_valid("production_mwh") & _located() & F.col("production_type").isNotNull())
    by_type = rows.groupBy(
        utc_date(F.col("timestamp")).alias("date"), F.col("price_area").alias("area"), "production_type"
    ).agg(F.sum("production_mwh").alias("production_mwh"), F.sum(F.abs("production_mwh")).alias("_volume"))
    of_day = Window.partitionBy("date", "area")
    total, volume = F.sum("production_mwh").over(of_day), F.sum("_volume").over(of_day)
    return by_type.select(
        "date", "area", "production_type", "production_mwh",
        F.when(F.abs(total) > _ROUNDING * volume, F.col("production_mwh") / total).alias("share"),
    )


def co2_intensity_daily(facts: DataFrame) -> DataFrame:
    """Production-weighted CO2 intensity per (day, area) over rows with positive volume."""
    rows = facts.where(
        _valid("production_mwh") & (F.col("production_mwh") > 0) & _valid("co2_per_kwh") & _located()
    )
    return (
        rows.groupBy(utc_date(F.col("timestamp")).alias("date"), F.col("price_area").alias("area"))
        .agg(F.sum("production_mwh").alias("total_mwh"),
             F.sum(F.col("production_mwh") * F.col("co2_per_kwh")).alias("_weighted"),
             F.min("co2_per_kwh").alias("_low"), F.max("co2_per_kwh").alias("_high"))
        # rounding may not carry a mean outside the range of its values
        .select("date", "area", "total_mwh", F.greatest("_low", F.least(
            "_high", F.col("_weighted") / F.col("total_mwh"))).alias("co2_per_kwh"))
    )


def negative_price_hours(facts: DataFrame) -> DataFrame:
    """Per area: price rows, negative rows, distinct negative hours and the lowest price."""
    rows = facts.where(_valid("spot_price_eur") & _located())
    neg = F.col("spot_price_eur") < 0
    return rows.groupBy(F.col("price_area").alias("area")).agg(
        F.count("*").alias("n_price_rows"),
        F.count_if(neg).alias("n_negative_rows"),
        F.count_distinct(F.when(neg, F.col("timestamp"))).alias("n_negative_hours"),
        F.min("spot_price_eur").alias("min_price"),
    )


def price_hour_gaps(facts: DataFrame) -> DataFrame:
    """Per area: first and last priced UTC hour, hours expected between them, present and missing."""
    rows = facts.where(F.col("spot_price_eur").isNotNull() & _located())
    hour = utc_hour(F.col("timestamp"))
    g = rows.groupBy(F.col("price_area").alias("area")).agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
        F.count_distinct(hour).alias("n_present"),
    )
    expected = ((F.unix_micros("last_hour") - F.unix_micros("first_hour")) / 3_600_000_000).cast("long") + 1
    return g.select("area", "first_hour", "last_hour", expected.alias("n_expected"), "n_present",
                    (expected - F.col("n_present")).alias("n_missing"))


def daily_mean_price(facts: DataFrame) -> DataFrame:
    """Unweighted mean price per (area, UTC day) over the whole history, NaN left out."""
    rows = facts.where(_valid("spot_price_eur") & _located())
    return rows.groupBy(F.col("price_area").alias("area"), utc_date(F.col("timestamp")).alias("date")).agg(
        F.avg("spot_price_eur").alias("avg_price")
    )


def rolling_7day_price(facts: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean price with its trailing ``days``-calendar-day mean (missing days are not filled)."""
    daily = daily_mean_price(facts).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("area").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "area", "date", "avg_price",
        F.avg("avg_price").over(w).alias("avg_price_7d"),
        F.count("avg_price").over(w).cast("int").alias("n_days_7d"),
    )


def cumulative_production(facts: DataFrame) -> DataFrame:
    """Daily production per area and its running total over the whole history."""
    rows = facts.where(_valid("production_mwh") & _located())
    daily = rows.groupBy(F.col("price_area").alias("area"), utc_date(F.col("timestamp")).alias("date")).agg(
        F.sum("production_mwh").alias("total_production")
    )
    w = Window.partitionBy("area").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("area", "date", "total_production",
                        F.sum("total_production").over(w).alias("cumulative_production"))


def area_price_spread(facts: DataFrame, area_a: str = "DK1", area_b: str = "DE") -> DataFrame:
    """Per timestamp where both areas have prices: each area's mean price and their difference.

    One conditional aggregation keyed by timestamp, no self-join.
    """
    rows = facts.where(_valid("spot_price_eur") & F.col("timestamp").isNotNull()
                       & F.col("price_area").isin(area_a, area_b))
    p = F.col("spot_price_eur")
    g = rows.groupBy(F.col("timestamp").alias("hour")).agg(
        F.avg(F.when(F.col("price_area") == area_a, p)).alias("price_a"),
        F.avg(F.when(F.col("price_area") == area_b, p)).alias("price_b"),
    )
    return g.where(F.col("price_a").isNotNull() & F.col("price_b").isNotNull()).select(
        "hour", "price_a", "price_b", (F.col("price_a") - F.col("price_b")).alias("spread")
    )


def hourly_supply_price(facts: DataFrame) -> DataFrame:
    """Per (area, hour) with both feeds: mean price, price count and total production."""
    rows = facts.where(_located() & (_valid("spot_price_eur") | _valid("production_mwh")))
    price = F.when(~F.isnan("spot_price_eur"), F.col("spot_price_eur"))
    prod = F.when(~F.isnan("production_mwh"), F.col("production_mwh"))
    g = rows.groupBy(F.col("price_area").alias("area"), F.col("timestamp").alias("hour")).agg(
        F.avg(price).alias("avg_price"), F.count(price).alias("n_prices"),
        F.sum(prod).alias("total_production"), F.count(prod).alias("_n_prod"),
    )
    return g.where((F.col("n_prices") > 0) & (F.col("_n_prod") > 0)).select(
        "area", "hour", "avg_price", "n_prices", "total_production"
    )


def approx_price_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per area: exact price count and approximate p50, p90, p99 (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    full history is summarised without sorting it.
    """
    rows = facts.where(_valid("spot_price_eur") & F.col("price_area").isNotNull())
    q = F.percentile_approx("spot_price_eur", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("price_area").alias("area")).agg(
        F.count("*").alias("n_prices"), q.alias("_q")
    ).select("area", "n_prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def approx_distinct_hours(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area: exact price-row count and a HyperLogLog++ estimate of distinct hours (capped at the row count)."""
    rows = facts.where(F.col("spot_price_eur").isNotNull() & _located())
    return rows.groupBy(F.col("price_area").alias("area")).agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("timestamp", rsd).alias("_d")
    ).select("area", "n_rows", F.least(F.col("_d"), F.col("n_rows")).alias("distinct_hours"))


_UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_OK = "NOT isnan({c}) AND {c} IS NOT NULL"
_LOC = "\"timestamp\" IS NOT NULL AND price_area IS NOT NULL"

INTRADAY_PRICE_VOLATILITY_SQL = f"""
SELECT {_UTC_DATE} AS date, price_area AS area, COUNT(*) AS n_prices,
       MIN(spot_price_eur) AS min_price, MAX(spot_price_eur) AS max_price,
       MAX(spot_price_eur) - MIN(spot_price_eur) AS spread,
       CASE WHEN COUNT(*) > 1 THEN stddev_samp(spot_price_eur) END AS stddev
FROM market_records WHERE {_OK.format(c='spot_price_eur')} AND {_LOC}
GROUP BY 1, 2"""

PRODUCTION_MIX_SHARE_SQL = f"""
WITH t AS (
  SELECT {_UTC_DATE} AS date, price_area AS area, production_type, SUM(production_mwh) AS production_mwh,
         SUM(ABS(production_mwh)) AS volume
  FROM market_records
  WHERE {_OK.format(c='production_mwh')} AND {_LOC} AND production_type IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT date, area, production_type, production_mwh,
       CASE WHEN ABS(SUM(production_mwh) OVER (PARTITION BY date, area))
                 > {_ROUNDING} * SUM(volume) OVER (PARTITION BY date, area)
            THEN production_mwh / SUM(production_mwh) OVER (PARTITION BY date, area) END AS share
FROM t"""

CO2_INTENSITY_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS date, price_area AS area, SUM(production_mwh) AS total_mwh,
       SUM(production_mwh * co2_per_kwh) / SUM(production_mwh) AS co2_per_kwh
FROM market_records
WHERE {_OK.format(c='production_mwh')} AND production_mwh > 0 AND {_OK.format(c='co2_per_kwh')} AND {_LOC}
GROUP BY 1, 2"""

NEGATIVE_PRICE_HOURS_SQL = f"""
SELECT price_area AS area, COUNT(*) AS n_price_rows,
       COUNT(*) FILTER (WHERE spot_price_eur < 0) AS n_negative_rows,
       COUNT(DISTINCT CASE WHEN spot_price_eur < 0 THEN "timestamp" END) AS n_negative_hours,
       MIN(spot_price_eur) AS min_price
FROM market_records WHERE {_OK.format(c='spot_price_eur')} AND {_LOC}
GROUP BY 1"""

PRICE_HOUR_GAPS_SQL = f"""
WITH t AS (SELECT price_area AS area, date_trunc('hour', timezone('UTC', "timestamp")) AS h
           FROM market_records WHERE spot_price_eur IS NOT NULL AND {_LOC})
SELECT area, timezone('UTC', MIN(h)) AS first_hour, timezone('UTC', MAX(h)) AS last_hour,
       CAST(epoch(MAX(h) - MIN(h)) / 3600 AS BIGINT) + 1 AS n_expected,
       COUNT(DISTINCT h) AS n_present,
       CAST(epoch(MAX(h) - MIN(h)) / 3600 AS BIGINT) + 1 - COUNT(DISTINCT h) AS n_missing
FROM t GROUP BY area"""

ROLLING_7DAY_PRICE_SQL = f"""
WITH d AS (SELECT price_area AS area, {_UTC_DATE} AS date, AVG(spot_price_eur) AS avg_price
           FROM market_records WHERE {_OK.format(c='spot_price_eur')} AND {_LOC} GROUP BY 1, 2)
SELECT area, date, avg_price,
       AVG(avg_price) OVER w AS avg_price_7d, CAST(COUNT(avg_price) OVER w AS INTEGER) AS n_days_7d
FROM d WINDOW w AS (PARTITION BY area ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

CUMULATIVE_PRODUCTION_SQL = f"""
WITH d AS (SELECT price_area AS area, {_UTC_DATE} AS date, SUM(production_mwh) AS total_production
           FROM market_records WHERE {_OK.format(c='production_mwh')} AND {_LOC} GROUP BY 1, 2)
SELECT area, date, total_production,
       SUM(total_production) OVER (PARTITION BY area ORDER BY date ROWS UNBOUNDED PRECEDING)
       AS cumulative_production
FROM d"""

AREA_PRICE_SPREAD_SQL = f"""
WITH a AS (SELECT "timestamp" AS hour, AVG(spot_price_eur) AS price_a FROM market_records
           WHERE {_OK.format(c='spot_price_eur')} AND "timestamp" IS NOT NULL AND price_area = 'DK1' GROUP BY 1),
     b AS (SELECT "timestamp" AS hour, AVG(spot_price_eur) AS price_b FROM market_records
           WHERE {_OK.format(c='spot_price_eur')} AND "timestamp" IS NOT NULL AND price_area = 'DE' GROUP BY 1)
SELECT hour, price_a, price_b, price_a - price_b AS spread FROM a JOIN b USING (hour)"""

HOURLY_SUPPLY_PRICE_SQL = f"""
WITH p AS (SELECT price_area AS area, "timestamp" AS hour, AVG(spot_price_eur) AS avg_price,
                  COUNT(*) AS n_prices FROM market_records
           WHERE {_OK.format(c='spot_price_eur')} AND {_LOC} GROUP BY 1, 2),
     q AS (SELECT price_area AS area, "timestamp" AS hour, SUM(production_mwh) AS total_production
           FROM market_records WHERE {_OK.format(c='production_mwh')} AND {_LOC} GROUP BY 1, 2)
SELECT area, hour, avg_price, n_prices, total_production FROM p JOIN q USING (area, hour)"""


def area_price_convergence(facts: DataFrame, area_a: str = "DK1", area_b: str = "DE",
                           tolerance: float = 0.005) -> DataFrame:
    """Per UTC day: hours with prices in both areas, hours where they clear at the same price, and the share.

    Two areas are coupled in an hour when their mean prices differ by less
    than ``tolerance`` (half a cent by default); built on
    :func:`area_price_spread`, so no self-join.
    """
    spread = area_price_spread(facts, area_a, area_b)
    return spread.groupBy(utc_date(F.col("hour")).alias("date")).agg(
        F.count("*").alias("n_hours"),
        F.count_if(F.abs(F.col("spread")) < tolerance).alias("n_converged"),
    ).select("date", "n_hours", "n_converged", (F.col("n_converged") / F.col("n_hours")).alias("share"))


AREA_PRICE_CONVERGENCE_SQL = f"""
WITH s AS ({AREA_PRICE_SPREAD_SQL})
SELECT CAST(timezone('UTC', hour) AS DATE) AS date, COUNT(*) AS n_hours,
       COUNT(*) FILTER (WHERE abs(spread) < 0.005) AS n_converged,
       COUNT(*) FILTER (WHERE abs(spread) < 0.005) / COUNT(*) AS share
FROM s GROUP BY 1"""


def production_hour_gaps(facts: DataFrame) -> DataFrame:
    """Per (area, production type): first and last declared UTC hour, hours expected, present and missing.

    A production row counts when its volume is not null (NaN included) and
    its time, area and type are known.
    """
    rows = facts.where(F.col("production_mwh").isNotNull() & _located() & F.col("production_type").isNotNull())
    hour = utc_hour(F.col("timestamp"))
    g = rows.groupBy(F.col("price_area").alias("area"), "production_type").agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
        F.count_distinct(hour).alias("n_present"),
    )
    expected = ((F.unix_micros("last_hour") - F.unix_micros("first_hour")) / 3_600_000_000).cast("long") + 1
    return g.select("area", "production_type", "first_hour", "last_hour", expected.alias("n_expected"),
                    "n_present", (expected - F.col("n_present")).alias("n_missing"))


PRODUCTION_HOUR_GAPS_SQL = f"""
WITH t AS (SELECT price_area AS area, production_type, date_trunc('hour', timezone('UTC', "timestamp")) AS h
           FROM market_records
           WHERE production_mwh IS NOT NULL AND {_LOC} AND production_type IS NOT NULL)
SELECT area, production_type, timezone('UTC', MIN(h)) AS first_hour, timezone('UTC', MAX(h)) AS last_hour,
       CAST(epoch(MAX(h) - MIN(h)) / 3600 AS BIGINT) + 1 AS n_expected,
       COUNT(DISTINCT h) AS n_present,
       CAST(epoch(MAX(h) - MIN(h)) / 3600 AS BIGINT) + 1 - COUNT(DISTINCT h) AS n_missing
FROM t GROUP BY area, production_type"""


#: Time zone of the delivery days.
LOCAL_ZONE = "Europe/Copenhagen"


def peak_offpeak_price(facts: DataFrame, peak_start: int = 8, peak_end: int = 20) -> DataFrame:
    """Per local delivery day and area: mean price in the peak block and outside it, and the premium.

    Local time is Danish time with its daylight saving, derived from the event
    time; the peak block is Monday to Friday, ``peak_start`` to ``peak_end``
    local time, the usual base/peak product split.  Rows without a time are left
    out, and NaN prices too.
    """
    local = F.from_utc_timestamp("timestamp", LOCAL_ZONE)
    rows = facts.where(_valid("spot_price_eur") & _located()).select(
        F.col("price_area").alias("area"), "spot_price_eur", utc_date(local).alias("date"),
        F.floor(F.pmod(F.unix_micros(local), F.lit(86_400_000_000)) / 3_600_000_000).alias("_hour"))
    weekday = F.dayofweek("date").between(2, 6)
    peak = weekday & (F.col("_hour") >= peak_start) & (F.col("_hour") < peak_end)
    p = F.col("spot_price_eur")
    g = rows.groupBy("date", "area").agg(
        F.count_if(peak).alias("n_peak"), F.avg(F.when(peak, p)).alias("peak_avg_price"),
        F.count_if(~peak).alias("n_offpeak"), F.avg(F.when(~peak, p)).alias("offpeak_avg_price"),
    )
    return g.select("*", (F.col("peak_avg_price") - F.col("offpeak_avg_price")).alias("peak_premium"))


PEAK_OFFPEAK_PRICE_SQL = f"""
WITH l AS (
  SELECT price_area AS area, spot_price_eur, timezone('{LOCAL_ZONE}', timestamp) AS t
  FROM market_records WHERE {_OK.format(c='spot_price_eur')} AND {_LOC}),
p AS (SELECT area, spot_price_eur, CAST(t AS DATE) AS date, isodow(t) <= 5 AND hour(t) >= 8 AND hour(t) < 20 AS peak FROM l)
SELECT date, area, COUNT(*) FILTER (WHERE peak) AS n_peak,
       AVG(spot_price_eur) FILTER (WHERE peak) AS peak_avg_price,
       COUNT(*) FILTER (WHERE NOT peak) AS n_offpeak,
       AVG(spot_price_eur) FILTER (WHERE NOT peak) AS offpeak_avg_price,
       AVG(spot_price_eur) FILTER (WHERE peak) - AVG(spot_price_eur) FILTER (WHERE NOT peak) AS peak_premium
FROM p GROUP BY date, area"""
