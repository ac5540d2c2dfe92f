"""Validate saved price models and score each row with the model for its symbol."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.lstm import LstmWeights, predict_price
from tickloom.functions.numbers import is_finite
from tickloom.operators.skew import fits_broadcast, lookup_join
from tickloom.session import materialize

_WEIGHTS_EXPR = (
    "concat(kernel, recurrent_kernel, bias, dense_kernel, array(dense_bias))"
)
_MAX_BROADCAST_MODELS = 5_000
_GROUP_ROWS = 200_000
# Small enough for a layer's arrays to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512

Weights = Mapping[str, Sequence[np.ndarray]]


class ForecastSpec(NamedTuple):
    """A model's input columns, oldest first, and the output columns for its predictions.

    Forecasts are autoregressive: each output after the first predicts one step further, using the
    previous prediction as its latest input.
    """

    inputs: Sequence[str]
    outputs: Sequence[str]


def filter_valid_models(saved_models: DataFrame) -> DataFrame:
    """Keep the ``PRICE_MODELS`` rows whose weights are finite and correctly sized for ``units``."""
    return saved_models.where(
        "symbol IS NOT NULL AND units >= 1 AND size(dense_kernel) = units "
        "AND size(kernel) = 4D * units AND size(bias) = 4D * units "
        "AND size(recurrent_kernel) = 4D * units * units"
    ).where(F.forall(F.expr(_WEIGHTS_EXPR), is_finite))


class PriceModels:
    """The valid models in a model table, one per symbol.

    The scoring strategy depends on their total size, which is measured up front. A small set is
    broadcast, so rows are scored without a shuffle. A large set stays in its table and is cogrouped
    with the rows, which are salted to bound the group size.
    """

    def __init__(self, saved_models: DataFrame):
        self.table = filter_valid_models(saved_models)
        model_count, size_bytes = self.table.selectExpr(
            "count(*)", f"8 * sum(size({_WEIGHTS_EXPR}))"
        ).first()
        self._broadcast = None
        if model_count <= _MAX_BROADCAST_MODELS and fits_broadcast(
            saved_models, size_bytes
        ):
            models = _weights_by_symbol(self.table.toArrow())
            self._broadcast = saved_models.sparkSession.sparkContext.broadcast(models)
            symbol_count = len(models)
        else:
            symbol_count = self.table.select("symbol").distinct().count()
        if symbol_count < model_count:
            raise ValueError("a symbol has more than one model")

    def supported(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose symbol has a model."""
        if self._broadcast is None:
            return df.join(self.table, "symbol", "semi").select(*df.columns)
        return df.where(F.col("symbol").isin(*self._broadcast.value))

    def unsupported(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose symbol is null or has no model."""
        if self._broadcast is None:
            return df.join(self.table, "symbol", "anti").select(*df.columns)
        return df.where(~F.col("symbol").isin(*self._broadcast.value).eqNullSafe(True))

    def forecast(self, df: DataFrame, *specs: ForecastSpec) -> DataFrame:
        """Add the output columns of ``specs``; null if a row has no model or has a null input."""
        output_fields = [
            StructField(name, DoubleType()) for spec in specs for name in spec.outputs
        ]
        schema = StructType([*df.schema, *output_fields])
        broadcast_models = self._broadcast

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _score(batch, broadcast_models.value, specs)

        def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
            scored = _score(
                group.drop_columns("_salt"), _weights_by_symbol(model), specs
            )
            return scored.cast(to_arrow_schema(schema))

        if broadcast_models is not None:
            return df.mapInArrow(score_batches, schema)
        # Wrap the symbol in a struct to make the join key null-safe.
        keyed = df.withColumn("_key", F.struct("symbol"))
        salt_counts = materialize(
            keyed.groupBy("_key").agg(
                F.ceil(F.count("*") / _GROUP_ROWS).alias("_salts")
            )
        )
        salt = F.pmod(F.xxhash64(*df.columns), "_salts").alias("_salt")
        salted = lookup_join(keyed, salt_counts, ["_key"]).select(*df.columns, salt)
        symbol_salts = salt_counts.selectExpr(
            "_key.symbol", "explode(sequence(0, _salts - 1)) AS _salt"
        )
        replicated_models = self.table.join(symbol_salts, "symbol")
        groups = salted.groupBy("symbol", "_salt").cogroup(
            replicated_models.groupBy("symbol", "_salt")
        )
        return groups.applyInArrow(score_group, schema)


def _weights_by_symbol(models: pa.Table) -> Weights:
    """Map each symbol to its model's weight arrays.

    Uses only built-in and NumPy types, so workers can unpickle the broadcast without this package.
    """
    rows = models.to_pylist()
    return {
        row["symbol"]: [np.asarray(row[name]) for name in LstmWeights._fields]
        for row in rows
    }


def _score(
    batch: pa.RecordBatch | pa.Table, models: Weights, specs: Sequence[ForecastSpec]
):
    symbols = batch["symbol"].to_pandas()
    chunks = [
        (
            LstmWeights(*models[symbol]),
            row_indices[start : start + _INFERENCE_BATCH_SIZE],
        )
        for symbol, row_indices in symbols.groupby(symbols).indices.items()
        if symbol in models
        for start in range(0, len(row_indices), _INFERENCE_BATCH_SIZE)
    ]
    for inputs, outputs in specs:
        prices = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in inputs]
        )
        for name in outputs:
            predictions = np.full(len(batch), np.nan)
            for model, row_indices in chunks:
                predictions[row_indices] = predict_price(model, prices[:, row_indices])
            batch = batch.append_column(name, pa.array(predictions, from_pandas=True))
            prices = np.vstack([prices[1:], predictions])
    return batch
