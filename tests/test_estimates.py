"""Tests that approximate queries stay within tolerance of the exact results."""

import pytest

from tests.support import get_data_dir, collect_rows, run_sql
from tickloom.plans.market import price_levels_approx
from tickloom.plans.results import error_quantiles_approx
from tickloom.plans.shared_sql import CLOSES, POSTED_PREDICTIONS, day, with_frames
from tickloom.plans.signals import rsi_levels_approx

RSI_SQL = (
    f"SELECT symbol, rsi AS value FROM {with_frames(CLOSES)} WHERE rsi IS NOT NULL"
)
PREDICTION_ERRORS_SQL = (
    f"SELECT symbol, error_pct AS value FROM {POSTED_PREDICTIONS} WHERE price > 0"
)


@pytest.fixture(params=["sf0.1", "made up"])
def folder(request, odd_folder):
    return odd_folder if request.param == "made up" else get_data_dir(request.param)


@pytest.mark.parametrize(
    "query, exact",
    [(rsi_levels_approx, RSI_SQL), (error_quantiles_approx, PREDICTION_ERRORS_SQL)],
    ids=["rsi", "errors"],
)
def test_approx_quantiles_are_within_rank_tolerance(spark, folder, query, exact):
    groups = run_sql(
        f"SELECT symbol, list(value) AS all FROM ({exact}) GROUP BY symbol", folder
    )
    values_by_symbol = {group["symbol"]: group["all"] for group in groups}
    for row in collect_rows(query(spark, folder)):
        (_, symbol), (_, count), *estimates = row.items()
        values = values_by_symbol.pop(symbol)
        assert count == len(values)
        for column, estimate in estimates:
            quantile = int(column.removeprefix("p")) / 100
            count_below = sum(value < estimate - 1e-9 for value in values)
            count_at_or_below = sum(value <= estimate + 1e-9 for value in values)
            assert count_below < count_at_or_below
            assert count_below <= (quantile + 0.001) * count + 1
            assert count_at_or_below >= (quantile - 0.001) * count - 1
    assert not values_by_symbol


def test_approx_price_levels_are_close_to_exact_distinct_counts(spark, folder):
    exact = run_sql(
        f"""SELECT symbol, coalesce({day()}::VARCHAR, 'all') AS period, count(*) AS ticks,
            count(DISTINCT close) AS price_levels
        FROM {CLOSES} GROUP BY symbol, ROLLUP ({day()}) ORDER BY symbol, period""",
        folder,
    )
    estimated = collect_rows(price_levels_approx(spark, folder), "symbol", "period")
    assert all(1 <= row["price_levels"] <= row["ticks"] for row in estimated)
    for row in exact:
        row["price_levels"] = pytest.approx(row["price_levels"], rel=0.03)
    assert estimated == exact
