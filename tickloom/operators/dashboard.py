"""Dashboard datasets: the selected symbol's records, metric cards and five charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import price_axis, price_metrics
from tickloom.functions.cards import metric_cards
from tickloom.functions.documents import parse_json_document, settled
from tickloom.functions.market import OVERBOUGHT, OVERSOLD, error_pct, rsi_zone
from tickloom.operators.blocks import Blocks, whole
from tickloom.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    add_bands,
    add_indicators,
    add_macd,
    add_rsi,
)
from tickloom.operators.records import record_columns
from tickloom.schemas import build_record_json_schema

_NUMERIC_FIELDS = ("price", "close", "volume", "predicted_price")
_SERIES_KEYS = ("refresh_id", "symbol")
_ORDER_COLUMNS = ("ts", "position")
_MACD_LINES = ("macd", "macd_signal", "macd_hist")


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into the selected symbol's records, or all records if none match.

    Failed fetches and bodies that are not a complete array of objects produce no rows. The fallback
    is evaluated on the parsed array before it is exploded, which avoids a shuffle.
    """
    records = parse_json_document(
        "body", f"array<{build_record_json_schema(_NUMERIC_FIELDS)}>"
    )
    return (
        snapshots.where("status = 200")
        .select("refresh_id", "chosen_symbol", records.alias("records"))
        .where("size(array_compact(records)) = size(records)")
        .selectExpr(
            "*", "array_contains(records.symbol, chosen_symbol) IS NOT TRUE AS fallback"
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (index, record)")
        .where("fallback OR record.symbol = chosen_symbol")
        .withColumns(
            {
                "position": F.col("index") + 1,
                **record_columns("record", _NUMERIC_FIELDS),
            }
        )
        .select(
            "refresh_id",
            "position",
            "fallback",
            settled("symbol", "ts", *_NUMERIC_FIELDS),
        )
    )


def symbol_view(records: DataFrame, chosen_symbol: str | None) -> DataFrame:
    """Return one symbol's chart data from the full store, or all records if none match."""
    matching = records.where(F.col("symbol") == F.lit(chosen_symbol))
    use_fallback = matching.isEmpty()
    return (records if use_fallback else matching).select(
        F.lit(chosen_symbol).cast("string").alias("chosen_symbol"),
        "post_id",
        F.lit(use_fallback).alias("fallback"),
        "symbol",
        "ts",
        "price",
        error_pct("price", "predicted_price").alias("error_pct"),
        rsi_zone("rsi").alias("zone"),
    )


def compute_metric_cards(shown: DataFrame) -> DataFrame:
    """Compute the metrics, metric cards and price axis per refresh and symbol."""
    return (
        shown.dropna(subset=["symbol", "ts", "price"])
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("records"), *price_metrics(_ORDER_COLUMNS), *price_axis()
        )
        .withColumns(metric_cards())
    )


def chart_series(shown: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Recompute the data for all five charts from each refresh's closes in a single pass."""
    return _select_chart_points(
        add_indicators(_build_chart_blocks(shown), windows),
        "price",
        "predicted_price",
        error_pct("price", "predicted_price").alias("error_pct"),
        "rsi",
        rsi_zone("rsi").alias("zone"),
        *_MACD_LINES,
        "bb_high",
        "bb_low",
    )


def price_chart(shown: DataFrame) -> DataFrame:
    """Return chart data for the actual and predicted prices."""
    return _select_chart_points(_build_chart_blocks(shown), "price", "predicted_price")


def error_chart(shown: DataFrame) -> DataFrame:
    """Return chart data for the prediction error."""
    return _select_chart_points(
        _build_chart_blocks(shown),
        error_pct("price", "predicted_price").alias("error_pct"),
    )


def rsi_chart(shown: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Return chart data for the RSI and its constant overbought and oversold levels."""
    levels = F.lit(OVERBOUGHT).alias("overbought"), F.lit(OVERSOLD).alias("oversold")
    return _select_chart_points(
        add_rsi(_build_chart_blocks(shown), windows.rsi), "rsi", *levels
    )


def macd_chart(shown: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Return chart data for the close and its MACD line, signal and histogram."""
    return _select_chart_points(
        add_macd(_build_chart_blocks(shown), windows), "close", *_MACD_LINES
    )


def bands_chart(shown: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Return chart data for the price and the Bollinger Bands."""
    return _select_chart_points(
        add_bands(_build_chart_blocks(shown), windows.bollinger),
        "price",
        "bb_high",
        "bb_low",
    )


def _build_chart_blocks(shown: DataFrame) -> Blocks:
    """Build one block per series; each comes from a single snapshot, so it needs no splitting."""
    ticks = shown.dropna(subset=["symbol", "ts", "close"]).drop("fallback", "volume")
    return whole(ticks, _SERIES_KEYS, _ORDER_COLUMNS)


def _select_chart_points(blocks: Blocks, *columns: Column | str) -> DataFrame:
    return blocks.own_rows().select("refresh_id", "position", "symbol", "ts", *columns)
