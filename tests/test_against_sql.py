"""Tests that every query with a reference SQL statement returns the same columns, types and rows as that statement."""

import pytest

from tests.support import assert_same_rows, run_sql
from tickweave.queries import catalog
from tickweave.statements import load_statement, statement_files

QUERIES_WITH_SQL = [name for name in catalog() if name in statement_files()]

# Queries with reference SQL that switch to a different plan when their data exceeds a size threshold.
SIZE_DEPENDENT = [
    "composite_coin_price",
    "convertible_asset_groups",
    "feed_outages",
    "implied_usd_prices",
    "ingest_latency",
    "large_trades",
    "late_trade_report",
    "price_change",
    "price_drawdown",
    "price_spikes",
    "trade_usd_repair",
    "trades_at_prevailing_price",
]


def assert_matches_sql(spark, data_dir, query_name):
    expected = run_sql(load_statement(query_name), data_dir)
    actual = catalog()[query_name](spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", catalog())
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert catalog()[name](spark, empty_dir).collect() == []
