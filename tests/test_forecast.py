"""Forecasts: exact on a built series, and better than a naive mean on held-out days."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotgrid.functions.time import utc_hour
from spotgrid.operators.forecast import day_ahead_prices, price_forecast, price_forecast_backtest, production_forecast
from spotgrid.schemas import MARKET_RECORDS
from spotgrid.sources.tables import read_market_records


def test_profile_on_built_series(spark):
    rows = []
    for d in range(10):
        for h in range(24):
            ts = dt.datetime(2024, 3, 1 + d, h)
            rows.append((f"p{d}-{h}", ts, "elspot_topic", "DK1", None, None, None, 10.0 + h, "{}", ts))
            rows.append((f"q{d}-{h}", ts, "declaration_topic", "DK1", "Wind", 100.0 * h, 1.0, None, "{}", ts))
    facts = spark.createDataFrame(rows, MARKET_RECORDS)
    got = {r.forecast_hour: (r.price_forecast, r.n_days) for r in price_forecast(facts).collect()}
    assert len(got) == 24
    for h in range(24):  # ten equal days forecast an eleventh
        price, n = got[dt.datetime(2024, 3, 11, h)]
        assert n == 10 and price == pytest.approx(10.0 + h, abs=2)
    prod = production_forecast(facts).collect()
    assert {(r.area, r.production_type) for r in prod} == {("DK1", "Wind")}
    by_hour = sorted((r.forecast_hour.hour, r.production_forecast) for r in prod)
    assert [p for _, p in by_hour] == sorted(p for _, p in by_hour)


def test_held_out_accuracy_beats_naive_mean(spark, sf001):
    facts = read_market_records(spark, sf001)
    valid = F.col("spot_price_eur").isNotNull() & ~F.isnan("spot_price_eur") & F.col("price_area").isNotNull()
    actual = (facts.where(valid & F.col("timestamp").isNotNull())
              .groupBy(F.col("price_area").alias("area"), utc_hour(F.col("timestamp")).alias("forecast_hour"))
              .agg(F.avg("spot_price_eur").alias("actual")))
    scored = None
    for k in range(30):  # forecast origins every four days from March to June
        cut = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=4 * k)
        train = facts.where(F.col("timestamp") < F.lit(cut))
        naive = train.where(valid).groupBy(F.col("price_area").alias("area")).agg(
            F.avg("spot_price_eur").alias("naive"))
        part = price_forecast(train).join(actual, ["area", "forecast_hour"]).join(naive, "area")
        scored = part if scored is None else scored.unionByName(part)
    stats = scored.agg(F.avg(F.abs(F.col("price_forecast") - F.col("actual"))).alias("mae"),
                       F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
                       F.count("*").alias("n")).first()
    assert stats.n >= 20
    assert stats.mae < stats.naive_mae


def hourly_facts(spark, prices, production=None, start=dt.datetime(2024, 1, 1)):
    """Made-up facts with one price an hour and, if given, one production figure."""
    rows = []
    for h, price in enumerate(prices):
        ts = start + dt.timedelta(hours=h)
        rows.append((f"p{h}", ts, "elspot_topic", "DK1", None, None, None, float(price), "{}", ts))
        if production is not None:
            rows.append((f"q{h}", ts, "declaration_topic", "DK1", "Wind", float(production[h]), None, None, "{}", ts))
    return spark.createDataFrame(rows, MARKET_RECORDS)


def test_backtest_scores_every_hour_with_an_earlier_price(spark, sf001):
    facts = read_market_records(spark, sf001)
    table = facts.select("timestamp", "price_area", "spot_price_eur").toPandas().dropna()
    table = table[np.isfinite(table["spot_price_eur"])]
    table["hour"] = table["timestamp"].dt.floor("h")
    hourly = table.groupby(["price_area", "hour"])["spot_price_eur"].mean().reset_index()
    hourly["naive"] = hourly.groupby(["price_area", hourly["hour"].dt.hour])["spot_price_eur"].shift()
    hourly = hourly.dropna()
    expected = {a: (len(g), (g["spot_price_eur"] - g["naive"]).abs().mean()) for a, g in hourly.groupby("price_area")}
    found = price_forecast_backtest(facts).collect()
    assert {r.area: (r.n_hours, pytest.approx(r.mae_naive)) for r in found} == expected
    assert sum(r.n_hours * r.mae_forecast for r in found) < sum(r.n_hours * r.mae_naive for r in found)


def test_forecasts_see_earlier_days_only(spark):
    rng = np.random.default_rng(3)
    prices, wind = 50 + 9 * rng.normal(size=24 * 40), 100 + 30 * rng.normal(size=24 * 40)
    changed = prices.copy()
    changed[24 * 30:] *= -7
    before, after = (
        {(r.day, r.hod): r.forecast for r in day_ahead_prices(hourly_facts(spark, p, wind)).collect()} for p in (prices, changed))
    first = min(day for day, _ in before)
    assert all(after[k] == v for k, v in before.items() if k[0] <= first + 30)
    assert any(after[k] != v for k, v in before.items())


def test_backtest_beats_naive_on_usual_series(spark):
    rng, hours = np.random.default_rng(4), np.arange(24 * 60)
    noise = rng.normal(size=len(hours))
    windy = np.repeat(np.convolve(rng.normal(size=61), [1, 0.9], "valid"), 24)
    for prices in (50 + 10 * noise, 50 + 20 * np.sin(hours * np.pi / 12) + 5 * noise, 50 + hours / 20 + 3 * noise, 50 - 20 * windy + 4 * noise):
        row = price_forecast_backtest(hourly_facts(spark, prices, 500 + 100 * windy)).first()
        assert row.n_hours == len(hours) - 24 and row.mae_forecast < row.mae_naive
