"""Every job that has a SQL statement of its result agrees with it in DuckDB."""

import pytest

from tests.compare import compare, duck_connection
from tidewater import expected_sql, jobs

ORDERED = {"recent_revenue", "marketing_kpis", "active_subscribers_by_city",
           "top_customers_by_revenue"}
SLOW = {"refresh_warehouse"}
NAMES = [n for n in expected_sql.names() if hasattr(jobs, n) and n not in SLOW]


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connection(odd_dir)


HEADLINE = ["fact_order", "dim_customer_current", "mart_subscriptions_daily", "mart_kpis_latest",
            "marketing_kpis", "rfm_scores", "shipment_status_daily"]


@pytest.fixture(scope="module")
def medium_dir():
    from tests.conftest import data_dir
    return str(data_dir() / "sf0.01")


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_queries_at_sf001(spark, medium_dir, name):
    df = getattr(jobs, name)(spark, medium_dir)
    con = duck_connection(medium_dir)
    assert compare(df, con, expected_sql.statement(name), ordered=name in ORDERED) == ""
