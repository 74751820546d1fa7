"""A byte-level bidirectional GRU (Cho et al., 2014) for sequence labelling.

Token windows have shape (time, window). Both directions are computed in the same vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earshot.llm.training import scatter_add

PAD_TOKEN = 256
"""The padding token for positions before and after the text."""

_VOCAB_SIZE = 257


class ByteGru(NamedTuple):
    """GRU weights. Axis 0 of ``inputs`` and ``recurrent`` indexes the reset gate, update gate and candidate state."""

    inputs: np.ndarray  # (3, direction * token, unit)
    recurrent: np.ndarray  # (3, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> ByteGru:
        shapes = [
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        ]
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        # Initialize the update gates at about 0.5 or below so that units retain state over different timescales.
        network.inputs[1] -= np.linspace(0, 1.5, units, dtype=np.float32)
        return network

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (time, label, window)."""
        return self._label(self._run(self._both_ways(tokens)))

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> ByteGru:
        """Compute gradients of the weighted per-position cross-entropy loss by backpropagation through time."""
        input_ids, cache = self._both_ways(tokens), []
        states = self._run(input_ids, cache)
        d_logits = self._label(states)
        d_logits -= labels[:, None] == np.arange(len(self.bias))[:, None]
        d_logits *= loss_weights[:, None]
        d_stacked_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_stacked_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((3, *d_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(input_ids))):
            (reset, update, candidate), hidden_proj = cache[step]
            d_state += d_states[step]
            d_gated_state = d_state * update
            d_inputs[2, step] = d_candidate = d_gated_state * (
                1 - candidate * candidate
            )
            d_inputs[1, step] = (
                2 * d_gated_state * (1 - update) * (candidate - states[step])
            )
            d_inputs[0, step] = 2 * d_candidate * hidden_proj * reset * (1 - reset)
            d_hidden_proj = d_inputs[:, step].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
            d_state += (d_hidden_proj @ recurrent_transposed).sum(
                axis=0
            ) - d_gated_state
        d_embeddings = np.stack(
            [scatter_add(input_ids, d_gate, 2 * _VOCAB_SIZE) for d_gate in d_inputs]
        )
        return ByteGru(
            d_embeddings,
            d_recurrent,
            (d_stacked_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    @staticmethod
    def _both_ways(tokens: np.ndarray) -> np.ndarray:
        return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states as (step, direction, window, unit), starting with zeros. This is the inference hot loop."""
        states = np.zeros(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step_ids, state, next_state in zip(input_ids, states, states[1:]):
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, (reset, update, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            # (1 + tanh x) / 2 equals sigmoid(2x), and the tanh form is faster in NumPy.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = self.outputs[0] @ states[1:, 0].swapaxes(1, 2)
        scores += self.outputs[1] @ states[:0:-1, 1].swapaxes(1, 2)
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
