"""A gated recurrent network over a fixed set of symbols, with a class-factored softmax.

A symbol's probability is P(class) * P(symbol | class), so the cost of a prediction scales with the
square root of the vocabulary size. Sequences are processed in parallel, one per batch slot. Each
slot carries its hidden state across windows and resets it at document boundaries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from newsmill.llm.arrays import (
    lengths_to_offsets,
    reduce_segments,
    segment_ids,
    sigmoid,
)

END = 0
"""End-of-document symbol. As an input, it marks the start of the next document."""
PADDING = -1

# Batch size and symbols per softmax: large enough to amortize numpy overhead, yet fit in CPU cache.
_MAX_LANES, _SYMBOLS_AT_ONCE = 256, 8192
_MIN_UPDATES = 64


class GRUWeights(NamedTuple):
    """Views into one flat parameter array. Gate rows are stacked as reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


@dataclass
class GRUNetwork:
    width: int
    class_bounds: np.ndarray
    """Class ``n`` contains the symbols in ``[class_bounds[n], class_bounds[n + 1])``."""
    values: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, width: int, seed: int) -> GRUNetwork:
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        cum_mass = np.append(0, np.cumsum(np.sqrt(counts)))
        cutoffs = np.linspace(0, cum_mass[-1], math.isqrt(len(counts) // 2) + 2)
        bounds = np.unique(np.searchsorted(cum_mass, cutoffs))
        num_params = sum(map(math.prod, _weight_shapes(width, bounds)))
        values = np.random.default_rng(seed).normal(
            0, 0.5 / math.sqrt(width), num_params
        )
        network = cls(width, bounds, values.astype(np.float32))
        weights = network.views(network.values)
        weights.embedding[:] *= math.sqrt(width)
        weights.to_class[:] *= 0.1
        weights.to_symbol[:] = weights.gate_bias[:] = 0
        # Spread the update gate biases so that units start with different memory timescales.
        weights.gate_bias[width : 2 * width, 0] = np.linspace(-1, 3, width)
        weights.class_bias[:, 0] = np.log(reduce_segments(np.add, counts, bounds))
        weights.symbol_bias[:, 0] = np.log(counts)
        return network

    def views(self, values: np.ndarray) -> GRUWeights:
        shapes = _weight_shapes(self.width, self.class_bounds)
        parts = np.split(values, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return GRUWeights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood. Documents never span batch slots."""
        lengths = np.diff(offsets)
        slots = min(_MAX_LANES, math.ceil(len(symbols) / lengths.max()))
        next_free = list(range(slots))
        starts = np.empty(len(lengths), np.int64)
        for doc in np.argsort(-lengths):
            starts[doc] = heapq.heapreplace(
                next_free, next_free[0] + slots * int(lengths[doc])
            )
        cells = np.repeat(starts - slots * offsets[:-1], lengths) + slots * np.arange(
            len(symbols)
        )
        packed = np.full((max(next_free) // slots + 1, slots), PADDING, np.int32)
        packed[1:].ravel()[cells] = symbols

        inputs = packed[:-1].clip(END)
        targets = packed[1:]
        log_probs = np.empty(targets.shape, self.values.dtype)
        state = self.blank_state(slots)
        window_steps = max(1, _SYMBOLS_AT_ONCE // slots)
        for start in range(0, len(targets), window_steps):
            window = slice(start, start + window_steps)
            log_probs[window], state = self.run(inputs[window], targets[window], state)
        return reduce_segments(
            np.add, log_probs.ravel()[cells].astype(np.float64), offsets
        )

    def learn(
        self, streams: Iterable[np.ndarray], window_steps: int, learning_rate: float
    ) -> int:
        """Take one Adam step per window of each document stream; return the total symbol count."""
        moment1 = np.zeros_like(self.values)
        moment2 = np.zeros_like(self.values)
        num_updates = num_symbols = 0
        for symbols in streams:
            num_symbols += len(symbols)
            slots = min(
                _MAX_LANES, math.ceil(len(symbols) / (window_steps * _MIN_UPDATES))
            )
            padded = np.full(
                1 + math.ceil(len(symbols) / slots) * slots, PADDING, np.int32
            )
            padded[1 : len(symbols) + 1] = symbols
            inputs, targets = (
                p.reshape(slots, -1).T for p in (padded[:-1].clip(END), padded[1:])
            )
            # Smaller batches give noisier gradients, so scale the learning rate down.
            state = self.blank_state(slots)
            lr = learning_rate * (slots / _MAX_LANES) ** 0.125
            for start in range(0, len(targets), window_steps):
                window = slice(start, start + window_steps)
                gradient = np.zeros_like(self.values)
                _, state = self.run(inputs[window], targets[window], state, gradient)
                num_updates += 1
                moment1 += 0.1 * (gradient - moment1)
                moment2 += 0.01 * (gradient * gradient - moment2)
                # The large epsilon damps updates to weights that few symbols affect.
                self.values -= (
                    lr * moment1 / (np.sqrt(moment2 / (1 - 0.99**num_updates)) + 0.3)
                )
        return num_symbols

    def blank_state(self, slots: int) -> np.ndarray:
        return np.zeros((self.width, slots), self.values.dtype)

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities and final hidden state for one (steps, slots) window.

        If ``gradient`` is given, the negative log-likelihood gradient is accumulated into it.
        Backpropagation is truncated: no gradient flows into the window's initial state.
        """
        weights = self.views(self.values)
        width = self.width
        grads = None if gradient is None else self.views(gradient)
        embedded = weights.embedding.take(inputs, axis=0)
        input_projs = (
            weights.from_input @ embedded.transpose(0, 2, 1) + weights.gate_bias
        )
        state_mask = (inputs != END).astype(state.dtype)
        states, cache = np.empty_like(embedded), []
        for step, input_proj in enumerate(input_projs):
            prev_state = state * state_mask[step]
            state_proj = weights.from_state @ prev_state
            gates = sigmoid(input_proj[:-width] + state_proj[:-width])
            candidate = np.tanh(
                input_proj[-width:] + gates[:width] * state_proj[-width:]
            )
            state = candidate + gates[width:] * (prev_state - candidate)
            states[step] = state.T
            if grads:
                cache.append((prev_state, state_proj[-width:], gates, candidate))
        log_probs, d_states = self._predict(
            weights, states.reshape(-1, width), targets.ravel(), grads
        )
        if grads:
            d_states = d_states.reshape(states.shape)
            d_input_projs = _backpropagate_through_time(
                weights, grads, cache, d_states, state_mask
            )
            grads.gate_bias[:, 0] += d_input_projs.sum(axis=0).sum(axis=1)
            grads.from_input[:] += (d_input_projs @ embedded).sum(axis=0)
            flat_indices = inputs[:, :, None].astype(np.intp) * width + np.arange(width)
            d_embedded = d_input_projs.transpose(0, 2, 1) @ weights.from_input
            np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return log_probs.reshape(targets.shape), state

    def _predict(
        self,
        weights: GRUWeights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: GRUWeights | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return target log probabilities and, if ``grads`` is given, hidden state gradients."""
        valid_idx = np.flatnonzero(targets != PADDING)
        classes = segment_ids(self.class_bounds).astype(np.uint8)[targets[valid_idx]]
        order = np.argsort(classes, kind="stable")
        valid_idx = valid_idx[order]
        classes = classes[order]
        sorted_states = states.take(valid_idx, axis=0)
        sorted_targets = targets[valid_idx]
        sorted_log_probs = np.zeros(len(valid_idx), states.dtype)
        d_sorted_states = np.zeros_like(sorted_states)

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weight_name = f"to_{layer}"
            bias_name = f"{layer}_bias"
            logits = getattr(weights, weight_name)[outputs] @ sorted_states[rows].T
            logits += getattr(weights, bias_name)[outputs]
            logits -= logits.max(axis=0)
            label_idx = labels, np.arange(len(labels))
            sorted_log_probs[rows] += logits[label_idx]
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            sorted_log_probs[rows] -= np.log(sum_exp)
            if grads:
                logits *= 1 / sum_exp
                logits[label_idx] -= 1
                getattr(grads, weight_name)[outputs] += logits @ sorted_states[rows]
                getattr(grads, bias_name)[outputs, 0] += logits @ np.ones_like(sum_exp)
                d_sorted_states[rows] += (
                    logits.T @ getattr(weights, weight_name)[outputs]
                )

        apply_softmax("class", slice(None), slice(None), classes)
        row_ranges = pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        for (first, last), (start, end) in zip(
            pairwise(self.class_bounds.tolist()), row_ranges
        ):
            if end > start and last > first + 1:
                rows = slice(start, end)
                apply_softmax(
                    "symbol", slice(first, last), rows, sorted_targets[rows] - first
                )
        log_probs = np.zeros(len(targets), states.dtype)
        d_states = np.zeros_like(states)
        log_probs[valid_idx] = sorted_log_probs
        if grads:
            d_states[valid_idx] = d_sorted_states
        return log_probs, d_states


def _weight_shapes(width: int, class_bounds: np.ndarray) -> list[tuple[int, int]]:
    n_symbols = int(class_bounds[-1])
    n_classes = len(class_bounds) - 1
    gate_size = 3 * width
    gru_shapes = [
        (n_symbols, width),
        (gate_size, width),
        (gate_size, width),
        (gate_size, 1),
    ]
    return [
        *gru_shapes,
        (n_classes, width),
        (n_classes, 1),
        (n_symbols, width),
        (n_symbols, 1),
    ]


def _backpropagate_through_time(
    weights: GRUWeights,
    grads: GRUWeights,
    cache: list,
    d_states: np.ndarray,
    state_mask: np.ndarray,
) -> np.ndarray:
    """Accumulate the recurrent weight gradient and return each step's gate input gradients."""
    steps, slots, width = d_states.shape
    d_input_projs = np.empty((steps, 3 * width, slots), d_states.dtype)
    d_next = 0
    for step in reversed(range(steps)):
        prev_state, candidate_proj, gates, candidate = cache[step]
        d_state = np.ascontiguousarray(d_states[step].T) + d_next
        d_input_proj = d_input_projs[step]
        d_carry = d_state * gates[width:]
        d_input_proj[-width:] = (d_state - d_carry) * (1 - candidate * candidate)
        d_input_proj[:width] = d_input_proj[-width:] * candidate_proj
        d_input_proj[width:-width] = d_state * (prev_state - candidate)
        d_input_proj[:-width] *= gates * (1 - gates)
        d_state_proj = d_input_proj.copy()
        d_state_proj[-width:] *= gates[:width]
        grads.from_state[:] += d_state_proj @ prev_state.T
        d_next = (d_carry + weights.from_state.T @ d_state_proj) * state_mask[step]
    return d_input_projs
