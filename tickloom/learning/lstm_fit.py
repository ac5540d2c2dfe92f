"""Fitting one small LSTM by Levenberg-Marquardt, from sums that blocks of examples add up to."""

from typing import NamedTuple

import numpy as np

from tickloom.functions.lstm import Lstm, Step, output, run_layer

# The pull of the weights towards 0, which keeps a symbol with few examples from fitting its noise.
_PENALTY = 1.0
# The loss has settled when a step gains less than this share of it, or none can gain the second.
_SETTLED, _HOPELESS = 1e-3, 1e-9
_EXAMPLES_AT_ONCE = 2048


class Search(NamedTuple):
    """The best ``weights`` so far with their ``sums``, and the ``trial`` whose sums are wanted."""

    weights: np.ndarray
    sums: np.ndarray
    trial: np.ndarray
    damping: float
    settled: bool

    @classmethod
    def starting(cls, weights: np.ndarray, damping: float) -> "Search":
        """Begin a search by trying ``weights`` themselves."""
        return cls(weights, np.array([np.inf]), weights, damping, False)

    def after(self, trial_sums: np.ndarray) -> "Search":
        """Keep the trial if it is better, else damp more strongly, and choose the next one."""
        loss = self.sums[-1] + _PENALTY * self.weights @ self.weights
        tried = trial_sums[-1] + _PENALTY * self.trial @ self.trial
        weights = self.weights
        sums = self.sums
        damping = self.damping * 8
        if tried < loss:
            weights = self.trial
            sums = trial_sums
            damping = self.damping / 3
        products = sums.reshape(len(weights) + 1, -1)
        gradient = products[-1, :-1] + _PENALTY * weights
        curvature = products[:-1, :-1] + (_PENALTY + damping) * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        promising = gradient @ step > _HOPELESS * min(loss, tried)
        settled = 0 < loss - tried < _SETTLED * tried or not promising
        return Search(weights, sums, weights - step, damping, bool(settled))


def as_model(weights: np.ndarray, units: int) -> Lstm:
    """Cut a flat list of weights into the model's parts."""
    return Lstm(
        *np.split(weights, np.cumsum([4 * units, 4 * units**2, 4 * units, units]))
    )


def error_sums(
    model: Lstm, sequences: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum all products of slopes and errors, counting each sequence (a column) ``counts`` times.

    The flattened matrix holds the curvature, in its last row the gradient, and at the end the loss.
    """
    sums = 0.0
    for first in range(0, len(targets), _EXAMPLES_AT_ONCE):
        part = slice(first, first + _EXAMPLES_AT_ONCE)
        steps = run_layer(model, sequences[:, part])
        slopes = output_slopes(model, sequences[:, part], steps)
        terms = np.vstack([slopes, output(model, steps) - targets[part]])
        sums += (terms * counts[part]) @ terms.T
    return sums.ravel()


def fit_table(
    sequences: np.ndarray, targets: np.ndarray, counts: np.ndarray, units: int
) -> Search:
    """Search from random weights until the loss on one small table settles."""
    weights = np.random.default_rng(0).normal(0, 0.4, 4 * units**2 + 9 * units + 1)
    search = Search.starting(weights, 0.01 * counts.sum())
    while not search.settled:
        search = search.after(
            error_sums(as_model(search.trial, units), sequences, targets, counts)
        )
    return search


def output_slopes(model: Lstm, sequences: np.ndarray, steps: list[Step]) -> np.ndarray:
    """Return the derivative of each sequence's output by each weight, one weight per row."""
    units, count = steps[-1].hidden.shape
    recurrent = model.recurrent_kernel.reshape(units, 4 * units)
    start = Step(*np.zeros((6, units, count)))
    by_hidden = model.dense_kernel[:, None]
    by_cell = 0.0
    by_kernel = by_recurrent = by_bias = 0.0
    for values, step, before in reversed(list(zip(sequences, steps, [start, *steps]))):
        i, f, g, o, cell, _ = step
        squashed = np.tanh(cell)
        by_cell = by_cell + by_hidden * o * (1 - squashed**2)
        by_sums = np.vstack(
            [
                by_cell * g * i * (1 - i),
                by_cell * before.cell * f * (1 - f),
                by_cell * i * (1 - g**2),
                by_hidden * squashed * o * (1 - o),
            ]
        )
        by_kernel = by_kernel + by_sums * values
        by_recurrent = by_recurrent + (before.hidden[:, None] * by_sums).reshape(
            -1, count
        )
        by_bias = by_bias + by_sums
        by_hidden = recurrent @ by_sums
        by_cell = by_cell * f
    return np.vstack(
        [by_kernel, by_recurrent, by_bias, steps[-1].hidden, np.ones(count)]
    )
