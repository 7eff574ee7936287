"""Settled production and the prices it earned, against SQL, plain Python and hand-worked rows."""

import datetime as dt
import json
import math

import pytest

from spotgrid.operators import production as P
from spotgrid.schemas import MARKET_RECORDS
from spotgrid.sources.tables import read_market_records
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])
START = dt.datetime(2024, 3, 1)


@FOLDERS
def test_capture_price_matches_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = P.capture_price_by_type(read_market_records(spark, tables))
    assert_same_rows(spark_rows(found), duckdb_rows(P.CAPTURE_PRICE_BY_TYPE_SQL, tables)[1])


def test_capture_price_by_hand(spark):
    # Made-up facts: (hour, area, type, production, price).
    rows = [(0, "A", None, None, 10.0), (0, "A", None, None, 20.0), (1, "A", None, None, 45.0), (2, "A", None, None, 90.0),
            (0, "A", "Wind", 3.0, None), (1, "A", "Wind", 1.0, None), (1, "A", "Hydro", 2.0, None), (1, "A", "Hydro", -9.0, None),
            (3, "A", "Wind", 500.0, None), (2, "A", "Solar", 0.0, None), (2, "A", "Solar", math.nan, None),
            (0, "B", "Wind", 1.0, None), (2, "A", None, None, math.inf), (None, "A", "Wind", 1.0, 1.0), (0, None, "Wind", 1.0, 1.0)]
    facts = spark.createDataFrame([
        (f"e{i}", None if h is None else START + dt.timedelta(hours=h), "t", a, kind, mwh, None, price, "{}", START)
        for i, (h, a, kind, mwh, price) in enumerate(rows)], MARKET_RECORDS)
    month = START.date()
    assert_same_rows(spark_rows(P.capture_price_by_type(facts)), [
        (month, "A", "Wind", 4.0, (3 * 15 + 45) / 4, 50.0), (month, "A", "Hydro", 2.0, 45.0, 50.0)])


def test_final_declarations_replace_preliminary_ones(spark):
    # Made-up declarations: (version, method, production, ingest hour).
    rows = [("Final", "125%", 5.0, 0), ("Preliminary", "125%", 7.0, 3), ("Preliminary", "125%", 6.0, 1),
            ("Preliminary", None, 1.0, 2), (None, None, 2.0, 4), (7, None, 3.0, 4)]
    facts = spark.createDataFrame([
        (f"e{i}", START, "t", "A", "Wind", mwh, None, None, json.dumps({"Version": v, "FuelAllocationMethod": m}),
         START + dt.timedelta(hours=h)) for i, (v, m, mwh, h) in enumerate(rows)], MARKET_RECORDS)
    found = P.production_settlement(facts).drop("hour", "area", "production_type")
    assert_same_rows(spark_rows(found), [("125%", 5.0, "Final", 7.0, "e0", 3), (None, 3.0, None, 1.0, "e5", 3)])
