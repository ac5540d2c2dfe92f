"""Serving tables for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.cards import CARDS
from tickloom.functions.times import DAY, time_bucket
from tickloom.operators.dashboard import compute_metric_cards, explode_snapshots
from tickloom.schemas import INDICATOR_FIELDS, build_columns_ddl
from tickloom.session import cached
from tickloom.sources.tables import Table

REFRESHES_SCHEMA = (
    "refresh_id bigint, symbol string, records bigint, price_change_pct double, direction string, "
    "lowest_price double, highest_price double, volume double, axis_low double, axis_high double, "
    + build_columns_ddl(CARDS, "string")
)

# Column group -> (predicate selecting the records that populate it, columns).
_COLUMN_GROUPS = {
    "quote": ("true", ("price", "volume")),
    "indicators": ("kind = 'indicator'", INDICATOR_FIELDS),
    "prediction": ("kind = 'prediction'", ("predicted_price",)),
}


def refresh_dashboard(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the metric cards and price axis bounds for each snapshot and return the stored rows."""
    cards = compute_metric_cards(explode_snapshots(snapshots))
    return Table(snapshots.sparkSession, path, REFRESHES_SCHEMA).replace(cards)


class ChartTable:
    """A table of indicator and prediction records, upserted into one row per symbol and second.

    Each column group stores its source ``post_id`` and is overwritten only by a later post, so
    loads are order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        groups_ddl = ", ".join(
            f"{group} struct<post_id bigint, {build_columns_ddl(columns, 'double')}>"
            for group, (_, columns) in _COLUMN_GROUPS.items()
        )
        self.table = Table(
            spark, path, f"symbol string, ts timestamp, {groups_ddl}", day_of="ts"
        )

    def load(self, records: DataFrame) -> None:
        """Upsert records into the table, creating it if it does not exist."""
        group_exprs = (
            f"if({predicate}, struct(post_id, {', '.join(columns)}), NULL) AS {group}"
            for group, (predicate, columns) in _COLUMN_GROUPS.items()
        )
        self.table.fold(
            records.selectExpr("symbol", "ts", *group_exprs), _get_latest_column_groups
        )

    def load_daily(self, records: DataFrame) -> None:
        """Upsert records in one batch per UTC day of ``posted_at``."""
        with cached(
            records.withColumn("posted_on", time_bucket("posted_at", DAY))
        ) as records_with_day:
            for (day,) in sorted(
                records_with_day.select("posted_on").distinct().collect()
            ):
                self.load(records_with_day.where(F.col("posted_on") == day))

    def read(self) -> DataFrame:
        """Return the chart rows."""
        metric_columns = (
            f"{group}.{name}"
            for group, (_, columns) in _COLUMN_GROUPS.items()
            for name in columns
        )
        return self.table.read().selectExpr(
            "symbol", "ts", *metric_columns, "quote.post_id last_post_id"
        )


def _get_latest_column_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol", "ts").agg(
        *(F.max(group).alias(group) for group in _COLUMN_GROUPS)
    )
