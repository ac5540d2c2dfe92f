"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

Symbol arrays have one row per position and one column per window. Short windows are padded with
``PAD``.
"""

from collections.abc import Iterable

import numpy as np

PAD = 256

# Per direction: input weights for the update gate, reset gate and candidate state; recurrent
# weights for the same three; readout weights for the classes. The last array is the class biases.
Weights = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def init_weights(units: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Return small random weights. ``PAD`` gets zeros, so a zero state stays zero over padding."""
    inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, units))
    inputs[:, 0] -= np.linspace(-1, 3, units)
    inputs[:, :, PAD] = 0
    recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
    readout = rng.normal(0, units**-0.5, (2, n_classes, units))
    return tuple(
        param.astype(np.float32)
        for param in (inputs, recurrent, readout, np.zeros(n_classes))
    )


def probabilities(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return probabilities indexed by position, class and window, with 0 at padded positions.

    If ``tape`` is given, append each step's activations to it for backpropagation.
    """
    inputs, recurrent, readout, bias = weights
    seq_len, n_windows = symbols.shape
    logits = np.zeros((seq_len, len(bias), n_windows), bias.dtype) + bias[:, None]
    for direction, order in enumerate((range(seq_len), range(seq_len - 1, -1, -1))):
        state = np.zeros((n_windows, recurrent.shape[-1]), bias.dtype)
        for position in order:
            input_proj = inputs[direction].take(symbols[position], axis=1)
            state_proj = state @ recurrent[direction]
            gates, candidate = input_proj[:2], input_proj[2]
            gates += state_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[0]
            next_state += state
            logits[position] += readout[direction] @ next_state.T
            if tape is not None:
                tape.append(
                    (direction, position, state, *input_proj, state_proj[2], next_state)
                )
            state = next_state
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= ((symbols != PAD) / logits.sum(axis=1))[:, None]
    return logits


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    _, recurrent, readout, _ = weights
    tape, non_padding = [], symbols != PAD
    d_logits = probabilities(weights, symbols, tape)
    d_logits[:, labels, np.arange(len(labels))] -= non_padding
    d_logits /= non_padding.sum()
    d_inputs, d_recurrent, d_readout, _ = (np.zeros_like(param) for param in weights)
    d_states = np.zeros((2, len(labels), recurrent.shape[-1]), d_logits.dtype)
    d_input_proj = np.empty((2, 3, len(symbols), *d_states.shape[1:]), d_logits.dtype)
    for (
        direction,
        position,
        state,
        update,
        reset,
        candidate,
        state_proj,
        next_state,
    ) in reversed(tape):
        d_readout[direction] += d_logits[position] @ next_state
        d_next_state = d_states[direction] + d_logits[position].T @ readout[direction]
        d_candidate = d_next_state * update * (1 - candidate * candidate)
        d_update = d_next_state * (next_state - state) * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj[direction, :, position] = d_state_proj = np.array(
            [d_update, d_reset, d_candidate]
        )
        d_state_proj[2] *= reset
        d_recurrent[direction] += state.T @ d_state_proj
        d_states[direction] = d_next_state * (1 - update) + (
            d_state_proj @ recurrent[direction].mT
        ).sum(0)
    unique_symbols = np.unique(symbols[non_padding])
    one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(d_logits.dtype)
    d_inputs[:, :, unique_symbols] = one_hot @ d_input_proj.reshape(
        2, 3, symbols.size, -1
    )
    return d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, one step per batch of symbols and labels."""
    moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for param, grad, (mean, mean_sq) in zip(
            weights, compute_gradients(weights, *batch), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
