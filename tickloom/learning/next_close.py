"""Train one next-close LSTM per symbol, in the format that ``PriceModels`` loads.

Each model is fitted to all of its symbol's unquantized examples, grouped into bounded-size blocks.
In each iteration, executors sum the loss, gradient and Hessian per block, and one optimizer step
per symbol is solved from the totals. Iterations continue for symbols that have not converged.
Summation order is fixed, so the weights do not depend on how the data is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import error_pct
from tickloom.functions.numbers import is_finite
from tickloom.learning.holdout import split_train_test
from tickloom.learning.lstm_fit import (
    Search,
    unflatten_weights,
    compute_normal_equations,
    fit_in_memory,
)
from tickloom.operators.blocks import BY_SYMBOL
from tickloom.operators.models import ForecastSpec, PriceModels
from tickloom.operators.predictions import (
    RECENT_CLOSES,
    SEQUENCE_LENGTH,
    model_input_columns,
    add_lag_lead_columns,
)
from tickloom.operators.skew import lookup_join
from tickloom.schemas import PRICE_MODELS
from tickloom.session import materialize, stored
from tickloom.sources.tables import Table

# Clip moves to this multiple of the input price range (``span``) so spikes don't dominate the fit.
_LARGEST_MOVE = 2
_BLOCK_EXAMPLES = 2**16
# Tree aggregation fan-in: the maximum number of partial sums merged in one group.
_SUMS_AT_ONCE = 256
# Quantization steps per span for the warm-start inputs and targets, respectively.
_GRID, _TARGET_STEPS = 32, 2**12

_SEARCHES = (
    "symbol string, weights array<double>, sums array<double>, trial array<double>, "
    "damping double, settled boolean"
)


def build_next_close_examples(ticks: DataFrame, min_examples: int = 200) -> DataFrame:
    """Build an example from each non-constant window of three closes, targeting the next close."""
    span = F.greatest(*RECENT_CLOSES) - F.least(*RECENT_CLOSES)
    is_valid = F.expr("close_2 IS NOT NULL AND next_close IS NOT NULL AND span > 0")
    columns = *ticks.columns, *RECENT_CLOSES, "next_close", "span"
    with_span = add_lag_lead_columns(ticks).with_columns({"span": span})
    return split_train_test(
        with_span.where(is_valid & is_finite("span"), *columns), min_examples
    )


def train_price_models(examples: DataFrame, units: int = 4) -> DataFrame:
    """Train one model per symbol and return the weights as ``PRICE_MODELS`` rows."""
    low, span = F.least(*RECENT_CLOSES), F.col("span")
    clipped_move = F.expr(
        f"greatest(least((next_close - close) / span, {_LARGEST_MOVE}), -{_LARGEST_MOVE})"
    )
    inputs = [((F.col(name) - low) / span).alias(name) for name in RECENT_CLOSES]
    target = ((F.col("close") - low) / span + clipped_move).alias("target")
    scaled = materialize(examples.groupBy("symbol", *inputs, target).count())
    blocks = materialize(_build_example_blocks(scaled))
    states = materialize(_fit_warm_starts(scaled, units))
    max_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    while not (unconverged := states.where("NOT settled")).isEmpty():
        trials = lookup_join(blocks, unconverged.select("symbol", "trial"), BY_SYMBOL)
        updated_states = _step_optimizers(
            unconverged.join(_aggregate_trial_sums(trials, max_blocks, units), "symbol")
        )
        states = stored(updated_states.unionByName(states.where("settled")))
    weight_indices = unflatten_weights(
        np.arange(1, 4 * units**2 + 9 * units + 2), units
    )._asdict()
    model_columns = {
        name: F.slice("weights", int(indices[0]), len(indices))
        for name, indices in weight_indices.items()
    }
    model_columns |= {
        "units": F.lit(units),
        "dense_bias": model_columns["dense_bias"][0],
    }
    return states.withColumns(model_columns).select("symbol", "units", *weight_indices)


def _build_example_blocks(scaled: DataFrame) -> DataFrame:
    """Hash each symbol's distinct examples and counts into bounded-size blocks, one per row."""
    example = F.array(*RECENT_CLOSES, "target", F.col("count").cast("double"))
    block_counts = scaled.groupBy("symbol").agg(
        F.ceil(F.count("*") / _BLOCK_EXAMPLES).alias("blocks")
    )
    return (
        lookup_join(scaled, block_counts, BY_SYMBOL)
        .groupBy("symbol", F.pmod(F.xxhash64(example), "blocks").alias("block"))
        .agg(F.flatten(F.sort_array(F.collect_list(example))).alias("examples"))
    )


def _fit_warm_starts(scaled: DataFrame, units: int) -> DataFrame:
    """Fit each symbol's initial weights on quantized examples, which saves most full-data passes.

    Min-max scaled closes always include a 0 and a 1, so they occupy at most ``6 * _GRID`` cells.
    """
    quantized_inputs = [
        F.expr(f"int(rint({name} * {_GRID})) AS {name}") for name in RECENT_CLOSES
    ]
    summary = scaled.groupBy("symbol", *quantized_inputs).agg(
        F.sum("count").alias("count"),
        F.expr(f"sum(count * bigint(rint(target * {_TARGET_STEPS})))").alias("targets"),
    )

    def fit_symbol(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in RECENT_CLOSES])
        sequences = np.array([table[name].to_numpy() for name in RECENT_CLOSES]) / _GRID
        counts = table["count"].to_numpy()
        warm_start = fit_in_memory(
            sequences,
            table["targets"].to_numpy() / counts / _TARGET_STEPS,
            counts,
            units,
        )
        state = Search.starting(warm_start.weights, 0.01 * counts.sum())
        return pa.table(_search_to_record_batch(table["symbol"][0], state))

    num_partitions = scaled.sparkSession.sparkContext.defaultParallelism
    return (
        summary.repartition(num_partitions, "symbol")
        .groupBy("symbol")
        .applyInArrow(fit_symbol, _SEARCHES)
    )


def _aggregate_trial_sums(trials: DataFrame, max_blocks: int, units: int) -> DataFrame:
    """Compute each symbol's ``trial_sums`` by tree aggregation over its blocks."""

    def compute_block_sums(batches):
        for row in (row for batch in batches for row in batch.to_struct_array()):
            *inputs, targets, counts = (
                row["examples"].values.to_numpy().reshape(-1, 5).T
            )
            model = unflatten_weights(row["trial"].values.to_numpy(), units)
            sums = compute_normal_equations(model, np.array(inputs), targets, counts)
            yield pa.record_batch(
                {
                    "symbol": [row["symbol"]],
                    "block": [row["block"]],
                    "trial_sums": [sums],
                }
            )

    sums = trials.mapInArrow(
        compute_block_sums, "symbol string, block bigint, trial_sums array<double>"
    )
    while max_blocks > 1:
        max_blocks = -(-max_blocks // _SUMS_AT_ONCE)
        groups = sums.groupBy(
            "symbol", F.expr(f"block DIV {_SUMS_AT_ONCE} AS group")
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(block, trial_sums))).trial_sums AS parts"
            )
        )
        merge_sql = "(total, part) -> zip_with(total, part, (x, y) -> x + y)"
        total_sql = f"aggregate(slice(parts, 2, size(parts)), parts[0], {merge_sql}) AS trial_sums"
        sums = groups.selectExpr("symbol", "group AS block", total_sql)
    return sums.drop("block")


def _step_optimizers(states: DataFrame) -> DataFrame:
    def update_states(batches):
        for row in (row for batch in batches for row in batch.to_struct_array()):
            arrays = (
                row[name].values.to_numpy() for name in ("weights", "sums", "trial")
            )
            state = Search(*arrays, row["damping"].as_py(), settled=False)
            yield _search_to_record_batch(
                row["symbol"], state.after(row["trial_sums"].values.to_numpy())
            )

    return states.mapInArrow(update_states, _SEARCHES)


def _search_to_record_batch(symbol: pa.Scalar, state: Search) -> pa.RecordBatch:
    return pa.record_batch(
        [[value] for value in (symbol, *state)], ["symbol", *Search._fields]
    )


def evaluate_price_models(
    ticks: DataFrame, models_path: str, units: int = 4, *extra_specs: ForecastSpec
) -> DataFrame:
    """Train on each symbol's earlier examples, save the models, and score its later examples."""
    examples = build_next_close_examples(ticks)
    table = Table(ticks.sparkSession, models_path, PRICE_MODELS)
    saved_models = PriceModels(
        table.replace(train_price_models(examples.where("training"), units))
    )
    spec = ForecastSpec(RECENT_CLOSES, ["predicted_close"])
    return saved_models.forecast(examples.where("NOT training"), spec, *extra_specs)


def held_out_loss(guess: str) -> Column:
    """Return the MSE of column ``guess`` against the next close, on span-scaled, clipped errors."""
    error = F.abs(F.col(guess) - F.col("next_close")) / F.col("span")
    return F.avg(F.when(error > _LARGEST_MOVE, _LARGEST_MOVE).otherwise(error) ** 2)


def compare_models(
    ticks: DataFrame,
    current: PriceModels,
    models_path: str,
    units: int = 4,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train candidate models and report whether to promote them for each of two use cases.

    Forecasts use the last three closes as input, as in training, and are evaluated in the ``_loss``
    columns. Prediction jobs use the prices of a single tick and are evaluated in the ``_error_pct``
    columns, on ticks that have those prices. Both are measured against the next close on held-out
    ticks. Promotion for a use case requires beating its current model and the last-close baseline.
    """
    price_columns = model_input_columns(sequence_length)
    scored = current.forecast(
        evaluate_price_models(
            ticks, models_path, units, ForecastSpec(price_columns, ["new_price"])
        ),
        ForecastSpec(RECENT_CLOSES, ["current_close"]),
        ForecastSpec(price_columns, ["current_price"]),
    )

    def mean_error_pct(guess: str) -> Column:
        is_scorable = F.expr("new_price IS NOT NULL AND next_close > 0")
        return F.avg(F.when(is_scorable, error_pct("next_close", guess)))

    return (
        scored.groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            held_out_loss("predicted_close").alias("new_loss"),
            held_out_loss("current_close").alias("current_loss"),
            held_out_loss("close").alias("naive_loss"),
            mean_error_pct("new_price").alias("new_error_pct"),
            mean_error_pct("current_price").alias("current_error_pct"),
            mean_error_pct("close").alias("naive_error_pct"),
        )
        .selectExpr(
            "*",
            "new_loss < least(current_loss, naive_loss) AS promote_for_forecasts",
            "(new_error_pct < least(current_error_pct, naive_error_pct)) IS TRUE AS promote_for_jobs",
        )
    )
