"""A bidirectional gated recurrent network in numpy, with its gradients.

Gates and states use x / (1 + |x|), scaled where a gate needs 0 to 1; it costs a fraction of tanh. Arrays are laid out
as steps x windows x features, so each step works on many windows at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A gate input this large is exactly 1 after the activation: the state passes an empty place unchanged.
HOLD = np.float32(1e9)

Parameters = dict[str, np.ndarray]


def soft(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place."""
    x /= np.abs(x) + 1
    return x


def soft_slope(y: np.ndarray) -> np.ndarray:
    """Slope of ``soft`` where it returned ``y``."""
    return np.square(1 - np.abs(y))


def start(rng: np.random.Generator, inputs: int, width: int, prefix: str) -> Parameters:
    """Random parameters of one direction."""
    scale = 1 / np.sqrt(width)
    return {
        f"{prefix}_in": (rng.normal(0, 1 / np.sqrt(inputs), (inputs, 3 * width))).astype("f4"),
        f"{prefix}_bias": np.zeros(3 * width, "f4"),
        f"{prefix}_gates": rng.normal(0, scale, (width, 2 * width)).astype("f4"),
        f"{prefix}_state": rng.normal(0, scale, (width, width)).astype("f4"),
    }


def run(
    p: Parameters, prefix: str, steps: int, n: int, inputs: Callable[[int], tuple[np.ndarray, np.ndarray]], trace: dict | None = None
) -> np.ndarray:
    """States of ``n`` windows after each step.

    ``inputs`` gives a step's inputs, already multiplied by the input weights: for the gates (windows x 2 widths) and
    for the state (windows x width). ``trace`` gets what ``gradients`` needs.
    """
    width = p[f"{prefix}_state"].shape[0]
    states = np.empty((steps, n, width), "f4")
    before = np.zeros((n, width), "f4")
    gates_w, state_w = p[f"{prefix}_gates"], p[f"{prefix}_state"]
    kept: list[tuple[np.ndarray, ...]] = []
    spare = np.empty((n, 2 * width), "f4")
    for t in range(steps):
        gate_in, state_in = inputs(t)
        gates = before @ gates_w
        gates += gate_in
        np.abs(gates, out=spare)
        spare += 1
        gates /= spare
        gates += 1
        gates *= 0.5
        carried = before @ state_w
        new = carried * gates[:, width:]
        new += state_in
        soft(new)
        if trace is not None:
            kept.append((before, gates, carried, new))
        state = states[t]
        np.subtract(before, new, out=state)
        state *= gates[:, :width]
        state += new
        before = state
    if trace is not None:
        trace[prefix] = kept
    return states


def gradients(p: Parameters, prefix: str, trace: dict, wanted: np.ndarray, into: Parameters) -> np.ndarray:
    """Backpropagation through time: adds to ``into`` and returns the gradient of the inputs (3 widths)."""
    steps, n, width = wanted.shape
    gates_w, state_w = p[f"{prefix}_gates"], p[f"{prefix}_state"]
    d_gates_w, d_state_w = np.zeros_like(gates_w), np.zeros_like(state_w)
    inputs = np.empty((steps, n, 3 * width), "f4")
    later = np.zeros((n, width), "f4")
    for t in range(steps - 1, -1, -1):
        before, gates, carried, new = trace[prefix][t]
        keep, reset = gates[:, :width], gates[:, width:]
        d = wanted[t] + later
        d_new = d * (1 - keep) * soft_slope(new)
        d_carried = d_new * reset
        d_gates = np.concatenate([d * (before - new), d_new * carried], axis=1)
        d_gates *= 0.5 * soft_slope(2 * gates - 1)
        d_gates_w += before.T @ d_gates
        d_state_w += before.T @ d_carried
        later = d * keep + d_gates @ gates_w.T + d_carried @ state_w.T
        inputs[t, :, : 2 * width] = d_gates
        inputs[t, :, 2 * width :] = d_new
    into[f"{prefix}_gates"] = d_gates_w
    into[f"{prefix}_state"] = d_state_w
    return inputs


class Adam:
    """Adam steps over named parameters, with gradients cut to unit length."""

    def __init__(self, p: Parameters, rate: float) -> None:
        self.p, self.rate, self.steps = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, g: Parameters, rate: float = 1.0) -> None:
        self.steps += 1
        length = np.sqrt(sum(float(np.square(v).sum()) for v in g.values()))
        rate *= self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, v in g.items():
            v = v / max(1.0, length)
            self.mean[k] += 0.1 * (v - self.mean[k])
            self.square[k] += 0.001 * (v * v - self.square[k])
            self.p[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype("f4")


def add_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of the ``values`` that share a row number."""
    return np.stack([np.bincount(rows, values[:, k], count) for k in range(values.shape[1])], axis=1).astype("f4")
