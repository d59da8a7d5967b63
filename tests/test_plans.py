"""Test physical plan properties that cannot be verified from query results on small datasets."""

import contextlib
import io
import re

import pytest

from tickweave.feeds.trades import decode_trades, live_trade_rows
from tickweave.operators.slices import SLICE_COLUMN
from tickweave.queries import catalog, reports
from tickweave.sources.tables import Tables

REPORTS = [
    name for name, query in catalog().items() if query.__module__ == reports.__name__
]


def get_query_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partition_sorts_and_row_wise_python_udfs(
    spark, awkward_dir, name
):
    plan = get_query_plan(catalog()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ExistingRDD", plan
    )
    # A single-partition sort is allowed for slice summaries (one row per slice), but never for the underlying rows.
    assert set(re.findall(r"Sort \[(\w+).*\n.*Exchange SinglePartition", plan)) <= {
        SLICE_COLUMN
    }


def test_messages_are_parsed_once_without_shuffle(spark, awkward_dir):
    plan = get_query_plan(
        live_trade_rows(decode_trades(Tables(spark, awkward_dir)["trade_messages"]))
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_live_chart_pushes_down_coin_filter(spark, awkward_dir):
    plan = get_query_plan(
        reports.selected_coin_live_chart(spark, awkward_dir, coin="beta"), "formatted"
    )
    assert plan.count("EqualTo(base,beta)") == 2


@pytest.mark.parametrize(
    "panel",
    [
        reports.traded_volume,
        reports.price_change,
        reports.price_trend,
        reports.recent_buys_and_sells,
        reports.latest_price,
        reports.buy_sell_split,
        reports.exchange_price_volume_24h,
    ],
)
def test_live_panels_push_down_coin_filter(spark, awkward_dir, panel):
    assert re.search(
        r"PushedFilters: .*EqualTo\(base,beta\)",
        get_query_plan(panel(spark, awkward_dir, "beta"), "formatted"),
    )


def test_volume_panel_reads_four_columns_and_shuffles_once(spark, awkward_dir):
    volume_df = reports.traded_volume(spark, awkward_dir)
    assert (
        "struct<base:string,volume:double,ts:timestamp_ntz,price_usd:double>"
        in get_query_plan(volume_df, "formatted")
    )
    assert get_query_plan(volume_df).count("Exchange") == 1


def test_recent_trades_apply_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(reports.recent_buys_and_sells(spark, awkward_dir)),
    )
