"""Areas compared with one another, against pandas and hand-worked rows."""

import datetime as dt

import numpy as np
import pytest

from spotgrid.operators import areas as A
from spotgrid.operators.series import intraday_price_volatility
from spotgrid.schemas import MARKET_RECORDS
from spotgrid.sources.tables import read_market_records
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def prices(spark, rows):
    """Made-up prices: (hour, area, price)."""
    start = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([
        (f"e{i}", None if h is None else start + dt.timedelta(hours=h), "elspot_topic", a, None, None, None, p, "{}", start)
        for i, (h, a, p) in enumerate(rows)], MARKET_RECORDS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_correlation_equals_pandas(spark, folder, request):
    facts = read_market_records(spark, request.getfixturevalue(folder))
    table = facts.select("timestamp", "price_area", "spot_price_eur").toPandas().dropna()
    table = table[np.isfinite(table["spot_price_eur"])]
    wide = table.pivot_table(index="timestamp", columns="price_area", values="spot_price_eur", aggfunc="mean")
    expected = []
    for i, a in enumerate(names := sorted(wide.columns)):
        for b in names[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both):
                constant = (np.ptp(both.to_numpy(), axis=0) <= 1e-9).any()
                r = None if len(both) < 3 or constant else float(np.corrcoef(both[a], both[b])[0, 1])
                expected.append((a, b, len(both), r))
    assert_same_rows(spark_rows(A.area_price_correlation(facts)), expected)


def test_correlation_of_constant_scaled_and_odd_prices(spark):
    rows = [(h, "A", float(h * h)) for h in range(6)] + [(h, "B", 1e6 + 3.0 * h * h) for h in range(6)]
    rows += [(h, "C", x) for h in range(6) for x in (0.1, 0.2, 0.3)[: 1 + h % 3]]  # means differ from hour to hour
    rows += [(h, "D", x) for h in range(6) for x in [0.1] * (1 + h % 3)]  # means are equal up to rounding
    rows += [(0, "E", float("nan")), (1, "E", float("inf")), (2, "E", 5.0), (None, "A", 1.0), (3, None, 1.0)]
    found = {(r.area_a, r.area_b): (r.n_hours, r.correlation) for r in A.area_price_correlation(prices(spark, rows)).collect()}
    assert found["A", "B"] == (6, pytest.approx(1.0)) and found["A", "B"][1] <= 1
    assert found["A", "D"] == found["C", "D"] == (6, None)
    assert found["A", "E"] == (1, None)
    assert found["A", "C"][1] is not None and len(found) == 10


def test_correlation_of_exactly_equal_prices_is_null(spark):
    rows = [(h, "A", float(h * h)) for h in range(4)] + [(h, "B", 5.0) for h in range(4)] + [(h, "C", 5.0) for h in range(2)]
    found = {(r.area_a, r.area_b): (r.n_hours, r.correlation) for r in A.area_price_correlation(prices(spark, rows)).collect()}
    assert found == {("A", "B"): (4, None), ("A", "C"): (2, None), ("B", "C"): (2, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_range_rank_matches_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = A.area_daily_price_range_rank(intraday_price_volatility(read_market_records(spark, tables)))
    assert_same_rows(spark_rows(found), duckdb_rows(A.AREA_DAILY_PRICE_RANGE_RANK_SQL, tables)[1])


def test_equal_ranges_share_a_rank(spark):
    inf = float("inf")
    rows = [(0, "A", 1.0), (1, "A", 4.0), (0, "B", 2.0), (1, "B", 5.0), (0, "C", 7.0), (0, "D", inf), (1, "D", inf), (0, "E", inf)]
    found = A.area_daily_price_range_rank(intraday_price_volatility(prices(spark, rows)))
    assert {r.area: r["rank"] for r in found.collect()} == {"A": 1, "B": 1, "C": 3, "D": 4, "E": 4}
