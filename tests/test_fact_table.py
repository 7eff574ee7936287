"""The standing fact table over repeated runs, and the way from responses to the dashboard."""

import datetime as dt
import tempfile

import pytest
from spotgrid.operators.records import compact_facts
from spotgrid.schemas import MARKET_RECORDS

VALUES = ["timestamp", "price_area", "production_type", "production_mwh", "co2_per_kwh", "spot_price_eur"]


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="spotgrid-store-")


# ------------------------------------------------------------------ quarantine


# ------------------------------------------------------------------ compaction


def test_records_are_compared_as_values(spark):
    when = dt.datetime(2024, 3, 1)
    payloads = ['{"a": 100, "b": null}', '{"b":null,"a":1e2}', '{"a": 100.0, "b": null}', '{"a": 100}', '{"a": "100", "b": null}',
                '{"a": NaN}', '{"a":NaN}', '{"a": NaN}', '{"a": 1, "a": 1}']  # made-up payloads
    rows = [(f"e{i}", None if i == 0 else when, "t", None, None, None, None, None, p, when + dt.timedelta(hours=i // 2))
            for i, p in enumerate(payloads)]
    found = compact_facts(spark.createDataFrame(rows, MARKET_RECORDS)).collect()
    assert {r.event_id: r.n_copies for r in found} == {"e1": 3, "e3": 1, "e4": 1, "e5": 2, "e6": 1, "e8": 1}
