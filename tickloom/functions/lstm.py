"""The price model on NumPy arrays: one LSTM layer and one linear output."""

from typing import NamedTuple

import numpy as np


class Lstm(NamedTuple):
    """The weights of a layer of u units. The four gates lie side by side as i, f, g, o."""

    kernel: np.ndarray
    recurrent_kernel: np.ndarray
    bias: np.ndarray
    dense_kernel: np.ndarray
    dense_bias: np.ndarray


class Step(NamedTuple):
    """The layer's values after one input, each with one row per unit and a column per sequence."""

    input_gate: np.ndarray
    forget_gate: np.ndarray
    candidate: np.ndarray
    output_gate: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def run_layer(model: Lstm, sequences: np.ndarray) -> list[Step]:
    """Feed sequences, one per column, to the layer."""
    units = len(model.dense_kernel)
    recurrent = model.recurrent_kernel.reshape(units, 4 * units).T
    hidden = cell = np.zeros((units, sequences.shape[1]))
    steps = []
    for values in sequences:
        sums = np.outer(model.kernel, values) + recurrent @ hidden + model.bias[:, None]
        i, f, g, o = np.split(sums, 4)
        i = _sigmoid(i)
        f = _sigmoid(f)
        g = np.tanh(g)
        o = _sigmoid(o)
        cell = f * cell + i * g
        hidden = o * np.tanh(cell)
        steps.append(Step(i, f, g, o, cell, hidden))
    return steps


def output(model: Lstm, steps: list[Step]) -> np.ndarray:
    """Return the model's output for each sequence that the layer has run over."""
    return model.dense_kernel @ steps[-1].hidden + model.dense_bias


def predict_price(model: Lstm, prices: np.ndarray) -> np.ndarray:
    """Scale each sequence to the range 0 to 1, run the model, and scale its output back."""
    low = prices.min(axis=0)
    span = np.ptp(prices, axis=0)
    span[span == 0] = 1.0
    return output(model, run_layer(model, (prices - low) / span)) * span + low


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
