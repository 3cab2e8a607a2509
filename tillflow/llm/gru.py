"""A bidirectional gated recurrent layer in NumPy, trained by backpropagation through time.

Arrays hold features in rows and sequences in columns, so each step is a few
operations over long contiguous rows.  The input of a step is the column of a
gate table (three gates by vocabulary) that its symbol selects.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run(gates: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps, units, sequences) for symbols (steps, sequences).

    ``trace`` receives what ``backward`` needs of every step.
    """
    steps, batch = symbols.shape
    units = recurrent.shape[1]
    state = np.zeros((units, batch), np.float32)
    states = np.empty((steps, units, batch), np.float32)
    pre = np.empty((3 * units, batch), np.float32)
    back = np.empty((3 * units, batch), np.float32)
    for t in range(steps):
        np.take(gates, symbols[t], axis=1, out=pre, mode="clip")
        np.matmul(recurrent, state, out=back)
        zr = pre[: 2 * units]
        zr += back[: 2 * units]
        zr *= 0.5
        np.tanh(zr, out=zr)
        zr += 1
        zr *= 0.5
        update, reset, new = zr[:units], zr[units:], pre[2 * units :]
        new += reset * back[2 * units :]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((pre.copy(), back[2 * units :].copy(), state))
        state = np.multiply(state - new, update, out=states[t])
        state += new
    return states


def backward(recurrent: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the selected gate columns (steps, 3 units, sequences) and of ``recurrent``."""
    units = recurrent.shape[1]
    d_gates = np.empty((len(trace), 3 * units, d_states.shape[2]), np.float32)
    d_recurrent = np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for t in range(len(trace) - 1, -1, -1):
        acts, back_new, before = trace[t]
        update, reset, new = acts[:units], acts[units : 2 * units], acts[2 * units :]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - update) * (1 - new * new)
        d = d_gates[t]
        d[:units] = d_state * (before - new) * update * (1 - update)
        d[units : 2 * units] = d_new * back_new * reset * (1 - reset)
        d[2 * units :] = d_new
        d_back = d.copy()
        d_back[2 * units :] *= reset
        d_recurrent += d_back @ before.T
        d_state = d_state * update + recurrent.T @ d_back
    return d_gates, d_recurrent


def gate_table_gradient(d_gates: np.ndarray, symbols: np.ndarray, vocabulary: int) -> np.ndarray:
    """Sums the gate gradients of every step that used the same symbol."""
    where = symbols.ravel()
    rows = d_gates.transpose(1, 0, 2).reshape(d_gates.shape[1], -1)
    return np.stack([np.bincount(where, row, vocabulary) for row in rows]).astype(np.float32)


class Adam:
    """Adam over a dictionary of arrays, with the gradient norm held to 1."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        shrink = 1 / max(1.0, float(np.sqrt(sum((g * g).sum() for g in grads.values()))))
        rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, grad in grads.items():
            grad = grad * shrink
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.001 * (grad * grad - self.square[name])
            self.params[name] -= (rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)).astype(np.float32)
