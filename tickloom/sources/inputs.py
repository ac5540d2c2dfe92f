"""Input tables, stored as ``<name>.parquet`` in one folder and read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import ensure_parallelism
from tickloom.sources.files import read_files, stream_files

TABLE_SCHEMAS = {
    "ticks": schemas.TICKS,
    "tick_messages": schemas.TICK_MESSAGES,
    "ticker_responses": schemas.TICKER_RESPONSES,
    "result_posts": schemas.RESULT_POSTS,
    "store_snapshots": schemas.STORE_SNAPSHOTS,
    "market_symbols": schemas.MARKET_SYMBOLS,
    "price_models": schemas.PRICE_MODELS,
}


@dataclass(frozen=True)
class Inputs:
    """A folder of input tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return read_files(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def payloads(self, name: str) -> DataFrame:
        """Read a table of JSON payloads with enough partitions to parse them on all cores."""
        return ensure_parallelism(self.table(name))

    def stream(self, name: str, any_order: bool = False) -> DataFrame:
        """Stream a table of JSON payloads with enough partitions to parse them on all cores."""
        df = stream_files(
            self.spark, self.path(name), TABLE_SCHEMAS[name], any_order=any_order
        )
        return ensure_parallelism(df, like=self.table(name))
