"""Report jobs over the fact table: newest rows, top-k and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import areas as A
from spotgrid.operators import latest as L
from spotgrid.operators import production as P
from spotgrid.operators import series as S
from spotgrid.operators.forecast import price_forecast, price_forecast_backtest, production_forecast
from spotgrid.sources.tables import read_market_records


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_market_records(spark, tables_dir)


def latest_prices_job(spark: SparkSession, tables_dir: str, n: int = L.LATEST_PRICE_ROWS) -> DataFrame:
    """The newest spot price observations."""
    return L.latest_prices(_facts(spark, tables_dir), n)


def latest_production_job(spark: SparkSession, tables_dir: str, n: int = L.LATEST_PRODUCTION_ROWS) -> DataFrame:
    """The newest declared production observations."""
    return L.latest_production(_facts(spark, tables_dir), n)


def recent_production_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest production observations summed by date, area and type."""
    return L.recent_production_by_type(L.latest_production(_facts(spark, tables_dir)))


def top_price_hours_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest price observations of each area."""
    return L.top_price_hours(_facts(spark, tables_dir), k)


def intraday_price_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread and variability of prices within each day and area."""
    return S.intraday_price_volatility(_facts(spark, tables_dir))


def production_mix_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each production type's volume and share of its day and area."""
    return S.production_mix_share(_facts(spark, tables_dir))


def co2_intensity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production-weighted CO2 intensity per day and area."""
    return S.co2_intensity_daily(_facts(spark, tables_dir))


def negative_price_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative price observations and hours per area."""
    return S.negative_price_hours(_facts(spark, tables_dir))


def price_hour_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly price coverage per area: hours expected, present and missing."""
    return S.price_hour_gaps(_facts(spark, tables_dir))


def rolling_7day_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean price per area with its trailing seven-day mean."""
    return S.rolling_7day_price(_facts(spark, tables_dir))


def cumulative_production_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily production per area with its running total."""
    return S.cumulative_production(_facts(spark, tables_dir))


def area_price_spread_job(spark: SparkSession, tables_dir: str, area_a: str = "DK1", area_b: str = "DE") -> DataFrame:
    """Hourly price difference between two areas."""
    return S.area_price_spread(_facts(spark, tables_dir), area_a, area_b)


def hourly_supply_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean price beside total production, per area and hour."""
    return S.hourly_supply_price(_facts(spark, tables_dir))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per area."""
    return S.approx_price_quantiles(_facts(spark, tables_dir))


def approx_distinct_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct priced hours per area."""
    return S.approx_distinct_hours(_facts(spark, tables_dir))


def price_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly spot price forecast per area."""
    return price_forecast(_facts(spark, tables_dir))


def production_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly production forecast per area and production type."""
    return production_forecast(_facts(spark, tables_dir))


def area_price_convergence_job(spark: SparkSession, tables_dir: str, area_a: str = "DK1",
                               area_b: str = "DE") -> DataFrame:
    """Daily share of hours in which two areas clear at the same price."""
    return S.area_price_convergence(_facts(spark, tables_dir), area_a, area_b)


def production_hour_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-hour coverage per area and production type: hours expected, present and missing."""
    return S.production_hour_gaps(_facts(spark, tables_dir))


def peak_offpeak_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and off-peak mean price per local delivery day and area, and the peak premium."""
    return S.peak_offpeak_price(_facts(spark, tables_dir))


def area_price_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly prices between every two areas."""
    return A.area_price_correlation(_facts(spark, tables_dir))


def area_daily_price_range_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of each day ranked by intraday price range."""
    return A.area_daily_price_range_rank(S.intraday_price_volatility(_facts(spark, tables_dir)))


def price_forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the price forecast and of a naive one, per area."""
    return price_forecast_backtest(_facts(spark, tables_dir))


def capture_price_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted price that each production type earned per month and area."""
    return P.capture_price_by_type(_facts(spark, tables_dir))


def production_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One production figure per hour, area, type and allocation method."""
    return P.production_settlement(_facts(spark, tables_dir))
