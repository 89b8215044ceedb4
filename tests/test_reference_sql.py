"""Each job equals its reference SQL on the sf0.01 tables."""

import pytest

from airtrend.plans import  stations
from airtrend.sources.tables import read_table
from tests.compare import assert_same


def test_nearest_sites_match_sql(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("weather_stations", "co2_sites")]
    assert_same(stations.nearest_sites(*tables), sf001, stations.NEAREST_SITES_SQL)
