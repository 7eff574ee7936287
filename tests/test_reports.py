"""Newest rows, top-k and time-series reports against DuckDB SQL of the same result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spotgrid.operators import latest as L
from spotgrid.operators import series as S
from spotgrid.plans import reports as R
from spotgrid.schemas import MARKET_RECORDS
from spotgrid.sources.tables import read_market_records
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (R.latest_prices_job, L.LATEST_PRICES_SQL, True),
    (R.latest_production_job, L.LATEST_PRODUCTION_SQL, True),
    (R.recent_production_by_type_job, L.RECENT_PRODUCTION_BY_TYPE_SQL, False),
    (R.top_price_hours_job, L.TOP_PRICE_HOURS_SQL, False),
    (R.intraday_price_volatility_job, S.INTRADAY_PRICE_VOLATILITY_SQL, False),
    (R.production_mix_share_job, S.PRODUCTION_MIX_SHARE_SQL, False),
    (R.co2_intensity_daily_job, S.CO2_INTENSITY_DAILY_SQL, False),
    (R.negative_price_hours_job, S.NEGATIVE_PRICE_HOURS_SQL, False),
    (R.price_hour_gaps_job, S.PRICE_HOUR_GAPS_SQL, False),
    (R.rolling_7day_price_job, S.ROLLING_7DAY_PRICE_SQL, False),
    (R.cumulative_production_job, S.CUMULATIVE_PRODUCTION_SQL, False),
    (R.area_price_spread_job, S.AREA_PRICE_SPREAD_SQL, False),
    (R.hourly_supply_price_job, S.HOURLY_SUPPLY_PRICE_SQL, False),
    (R.area_price_convergence_job, S.AREA_PRICE_CONVERGENCE_SQL, False),
    (R.production_hour_gaps_job, S.PRODUCTION_HOUR_GAPS_SQL, False),
    (R.peak_offpeak_price_job, S.PEAK_OFFPEAK_PRICE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=ordered)


def test_quantiles_within_rank_error(spark, odd):
    facts = read_market_records(spark, odd)
    got = {r.area: r for r in S.approx_price_quantiles(facts).collect()}
    rows = facts.where(F.col("spot_price_eur").isNotNull() & ~F.isnan("spot_price_eur")
                       & F.col("price_area").isNotNull()).select("price_area", "spot_price_eur").collect()
    by_area = {}
    for a, p in rows:
        by_area.setdefault(a, []).append(p)
    assert set(got) == set(by_area)
    for area, values in by_area.items():
        values.sort()
        n = len(values)
        r = got[area]
        assert r.n_prices == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (area, q, v)


def test_distinct_hours_within_five_percent(spark, odd):
    facts = read_market_records(spark, odd)
    got = {r.area: (r.n_rows, r.distinct_hours) for r in S.approx_distinct_hours(facts).collect()}
    exact = {r[0]: (r[1], r[2]) for r in facts.where(
        F.col("spot_price_eur").isNotNull() & F.col("timestamp").isNotNull() & F.col("price_area").isNotNull()
    ).groupBy("price_area").agg(F.count("*"), F.count_distinct("timestamp")).collect()}
    assert set(got) == set(exact)
    for area, (n, d) in exact.items():
        gn, gd = got[area]
        assert gn == n and gd <= n and abs(gd - d) <= 0.05 * d


def test_top_k_plan_limits_before_shuffle(spark, sf001):
    plan = R.top_price_hours_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_plan_is_take_ordered(spark, sf001):
    plan = R.latest_prices_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_totals_that_cancel_out_have_no_shares(spark):
    when = dt.datetime(2024, 3, 1)
    rows = [(f"e{i}", when, "declaration_topic", "DK1", t, v, None, None, "{}", when)
            for i, (t, v) in enumerate([("Wind", 0.1), ("Solar", 0.2), ("Hydro", -0.3)])]  # made-up volumes
    found = S.production_mix_share(spark.createDataFrame(rows, MARKET_RECORDS)).collect()
    assert [r.share for r in found] == [None] * 3
