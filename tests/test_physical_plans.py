"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import get_data_dir
from tickloom.plans import dashboard, indicators, market, predictions, results, topic


@pytest.fixture
def plan(spark, capsys):
    def explain(query, mode="simple"):
        query(spark, get_data_dir("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [indicators.rsi, indicators.technical_indicators])
def test_indicators_share_one_shuffle_and_one_sort(plan, query):
    plan_text = plan(query)
    assert (plan_text.count("Exchange"), plan_text.count("Sort [")) == (1, 1)


def test_splitting_series_adds_no_extra_tick_shuffle(plan, as_if_large):
    plan_text = plan(indicators.rsi)
    (shuffle,) = re.findall(" Exchange .*", plan_text)
    assert "_task" in shuffle
    assert "Arrow" not in plan_text


@pytest.mark.parametrize(
    "query", [indicators.indicators_single_series, market.price_in_btc]
)
def test_single_long_series_is_distributed_across_partitions(plan, as_if_large, query):
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan(query))


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan(predictions.next_tick_forecast, "formatted")
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp,close:double>"
        in plan_text
    )
    (pushed_filters,) = re.findall("PushedFilters.*", plan_text)
    assert "In(symbol" in pushed_filters and "IsNotNull(ts)" in pushed_filters


@pytest.mark.parametrize(
    "query", [results.worst_predictions, dashboard.dashboard_chart_series]
)
def test_payloads_are_parsed_once(plan, query):
    assert plan(query).count("from_json") == 1


def test_only_malformed_messages_are_reparsed(plan):
    plan_text = plan(topic.tick_decode)
    assert plan_text.count("from_json") == 2
    assert re.search(
        r"from_json.*WHEN isnull\(lambda \S+\.damage\) THEN .* ELSE .*from_json",
        plan_text,
    )


def test_rankings_are_limited_before_the_shuffle(plan):
    assert re.search("WindowGroupLimit.*Partial", plan(results.worst_predictions))
