"""Test that approximate aggregations stay within their error bounds relative to exact results."""

import math

from tests.support import collect_rows, run_sql
from tickweave.functions.clock import DAY
from tickweave.plans.estimates import SIZE_QUANTILES
from tickweave.queries import jobs, reports
from tickweave.statements import load_statement


def test_approx_size_quantiles_have_rank_error_within_half_percent(spark, data_dir):
    sizes_sql = f"SELECT base, list_sort(list(volume * price_usd)) FROM ({load_statement('valued_trades')}) GROUP BY base"
    exact = dict(collect_rows(run_sql(sizes_sql, data_dir)))
    estimated = collect_rows(reports.approx_trade_size_quantiles(spark, data_dir))
    assert sorted(base for base, *_ in estimated) == sorted(exact)
    for base, count, *quantiles, max_size in estimated:
        assert (count, max_size) == (len(exact[base]), exact[base][-1])
        for probability, estimate in zip(
            SIZE_QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert estimate in exact[base][min_rank - 1 : max_rank]


def test_approx_active_market_counts_are_within_five_percent(spark, data_dir):
    hourly_markets_sql = """
        SELECT date_trunc('hour', ts), list(hash(exchange, base, quote))
        FROM stored_trades WHERE exchange || base || quote IS NOT NULL GROUP BY ALL
    """
    exact = dict(collect_rows(run_sql(hourly_markets_sql, data_dir)))
    estimated = collect_rows(jobs.approx_active_markets(spark, data_dir))
    assert sorted(hour for hour, *_ in estimated) == sorted(exact)
    for hour, trade_count, estimate_1h, estimate_24h in estimated:
        markets_24h = {
            market
            for start, markets in exact.items()
            if hour - DAY < start <= hour
            for market in markets
        }
        assert trade_count == len(exact[hour])
        for estimate, exact_count in (
            (estimate_1h, len(set(exact[hour]))),
            (estimate_24h, len(markets_24h)),
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
