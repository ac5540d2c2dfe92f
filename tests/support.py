"""Test helpers for comparing results and building small tables."""

import importlib
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.blocks import MAX_SERIES_ROWS
from tickloom.operators.skew import MAX_BROADCAST_BYTES, MAX_UNSPLIT_ROWS
from tickloom.plans.catalog import discover_queries
from tickloom.sources.tables import Table

START = datetime(2024, 3, 9, 23, 50, tzinfo=timezone.utc)
LARGE_SCALE_CONF = {
    MAX_SERIES_ROWS: 40,
    MAX_BROADCAST_BYTES: 0,
    MAX_UNSPLIT_ROWS: 2,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}

# These columns subtract nearly equal values, so their tolerance scales with the operands' magnitude.
_CANCELLATION_PRONE_COLUMNS = {
    "macd",
    "macd_signal",
    "macd_hist",
    "stddev",
    "rolling_stddev",
    "bb_high",
    "bb_low",
}
_MAGNITUDE_COLUMNS = ("close", "price", "bb_high", "bb_mid", "rolling_mean")
_NEAR_ZERO_SUFFIXES = (
    "_pct",
    "_rmse",
    "correlation",
    "intercept",
    "weight_1",
    "weight_2",
)


def get_data_dir(scale: str) -> str:
    """Return the folder of the sample tables at one scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is shortly before midnight UTC."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or mappings."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries, sorted by the ``order_by`` columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def load_expected_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if undefined."""
    sql_module = importlib.import_module(
        f"{discover_queries()[query_name].__module__}_sql"
    )
    return getattr(sql_module, query_name.upper(), None)


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return conn.sql(statement).to_arrow_table().to_pylist()


@contextmanager
def failing_commit(table: Table) -> Iterator[None]:
    """Inject a failure between writing and committing a table's files, and assert it is raised."""
    with mock.patch.object(table, "_publish", side_effect=OSError("stopped halfway")):
        with pytest.raises(Exception, match="stopped halfway"):
            yield


def track_row_reads(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, counting them in ``accumulator`` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order; doubles must agree to nine digits."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_cols = [
            name
            for name in expected_row
            if not _is_close(name, actual_row[name], expected_row)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    float_cols = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    sort_cols = sorted(rows[0], key=float_cols.__contains__) if rows else []
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_cols]
    )


def _is_close(name: str, value: object, expected_row: dict) -> bool:
    if not (isinstance(value, float) and isinstance(expected_row[name], float)):
        return type(value) is type(expected_row[name]) and value == expected_row[name]
    abs_tol = 1e-9 if name.endswith(_NEAR_ZERO_SUFFIXES) else 0.0
    if name in _CANCELLATION_PRONE_COLUMNS:
        abs_tol = 1e-11 * max(
            abs(expected_row.get(col) or 0.0) for col in _MAGNITUDE_COLUMNS
        )
    return math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=abs_tol)


def make_tick_series(
    spark: SparkSession, closes: Mapping[str, list[float]], step: float = 1
) -> DataFrame:
    """Build ticks from each symbol's closing prices, ``step`` seconds apart."""
    rows = [
        (
            tick_index * len(closes) + symbol_index,
            symbol,
            at(tick_index * step),
            float(close),
        )
        for symbol_index, (symbol, values) in enumerate(closes.items())
        for tick_index, close in enumerate(values)
    ]
    return frame(spark, rows, "seq bigint, symbol string, ts timestamp, close double")
