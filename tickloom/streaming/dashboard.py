"""The dashboard's cards, price axis and five charts, refreshed from the results store."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.aggregates import (
    PARTIAL_METRICS_SCHEMA,
    merge_price_metrics,
    price_axis,
    partial_price_metrics,
)
from tickloom.functions.cards import CARDS, metric_cards
from tickloom.functions.market import error_pct, rsi_zone
from tickloom.functions.times import utc_day
from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows
from tickloom.operators.live import TAILS_SCHEMA, continue_indicators, series_tails
from tickloom.schemas import build_columns_ddl
from tickloom.session import materialize, run_concurrently
from tickloom.sources.files import ensure_window_sizes_match
from tickloom.streaming.posts import ResultsStore

DEFAULT_SYMBOL = "BTCUSDT"

_CHART_COLUMNS = ("price", "predicted_price", "error_pct", "rsi")
_EXTRA_CHART_COLUMNS = ("bb_high", "bb_low", "macd", "macd_signal", "macd_hist")
_AXIS_SCHEMA = "axis_low double, axis_high double"


class DashboardView(NamedTuple):
    """Dashboard data: a row of cards and axis bounds per symbol, and a chart point per record."""

    cards: DataFrame
    charts: DataFrame


class LiveDashboard(ResultsStore):
    """A results store that refreshes ``cards`` and ``charts`` for all symbols after each batch.

    Indicators are recomputed from close prices, ordered by event time and then post ID, so a late
    record corrects the points after it. Lookback state and partial aggregates are stored per day,
    so a refresh only reads the store from the earliest changed day onward. ``cards`` is committed
    last, with the store version that it reflects as its batch ID.
    """

    interval_seconds = 60

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        beside: str = "",
        windows: Windows = DEFAULT_WINDOWS,
    ):
        super().__init__(spark, folder, beside)
        ensure_window_sizes_match(spark, folder, windows)
        self.windows = windows
        chart_schema = f"{TAILS_SCHEMA}, {build_columns_ddl(_CHART_COLUMNS + _EXTRA_CHART_COLUMNS, 'double')}, zone string"
        self.charts = self.table("charts", chart_schema, day_of="ts", in_series=True)
        self.cards = self.table(
            "cards",
            f"symbol string, direction string, {_AXIS_SCHEMA}, {build_columns_ddl(CARDS, 'string')}",
        )
        self._tails = self.table("tails", TAILS_SCHEMA, day_of="ts")
        self._figures = self.table(
            "figures",
            f"symbol string, {PARTIAL_METRICS_SCHEMA}, {_AXIS_SCHEMA}",
            day_of="first.ts",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        self.refresh()

    def refresh(self) -> None:
        """Bring cards and charts up to date with the store."""
        if self.cards.holds_batch(self.records.version):
            return
        if changed_days := self.records.days_changed_since(self.cards.last_batch):
            run_concurrently(
                self.spark,
                lambda: self._redraw(changed_days[0]),
                lambda: self._sum_up(changed_days),
            )
        axis_bounds = F.min("axis_low").alias("axis_low"), F.max("axis_high").alias(
            "axis_high"
        )
        metrics = (
            self._figures.read()
            .groupBy("symbol")
            .agg(*merge_price_metrics(), *axis_bounds)
        )
        self.cards.replace(
            metrics.withColumns(metric_cards()), batch_id=self.records.version
        )

    def view(self, symbol: str | None = DEFAULT_SYMBOL) -> DashboardView:
        """Return the latest cards and charts for a symbol, or for all symbols if it has no data."""
        chart_cols = (
            "seq AS post_id",
            "symbol",
            "ts",
            *_CHART_COLUMNS,
            "zone",
            *_EXTRA_CHART_COLUMNS,
        )
        full_view = DashboardView(
            self.cards.read(), self.charts.read().selectExpr(*chart_cols)
        )
        symbol_view = DashboardView(
            *(df.where(F.col("symbol") == F.lit(symbol)) for df in full_view)
        )
        return full_view if all(df.isEmpty() for df in symbol_view) else symbol_view

    def _stored(self, days: list[int], *value_cols: str) -> DataFrame:
        """Read the given days' records, dropping rows where the first value column is null."""
        records = self.records.read(days).dropna(subset=value_cols[0])
        return records.selectExpr("post_id AS seq", "symbol", "ts", *value_cols)

    def _redraw(self, first_day: int) -> None:
        days = [day for day in self.records.days() if day >= first_day]
        prior_tails = self._tails.read(
            [day for day in self._tails.days() if day < first_day]
        )
        tails = materialize(series_tails(prior_tails, self.windows))
        closes = self._stored(days, "close", "price", "predicted_price")
        derived_cols = {
            "error_pct": error_pct("price", "predicted_price"),
            "zone": rsi_zone("rsi"),
        }
        points = continue_indicators(closes, tails, self.windows).withColumns(
            derived_cols
        )
        points = self.charts.replace(points, days)
        self._tails.replace(
            series_tails(points, self.windows, per=("symbol", utc_day("ts"))), days
        )

    def _sum_up(self, days: list[int]) -> None:
        prices = self._stored(days, "price", "volume", "predicted_price")
        by_symbol_and_day = prices.groupBy("symbol", utc_day("ts"))
        self._figures.replace(
            by_symbol_and_day.agg(*partial_price_metrics(), *price_axis()), days
        )
