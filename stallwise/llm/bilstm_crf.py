"""A bidirectional LSTM with a CRF output layer (Lample et al., 2016), in numpy, for batches of equal-length windows.

The model runs on every character of a corpus, so it avoids exponentials by using piecewise-linear gates and a clipped
cell state. Arrays are time-major with the batch axis last; both directions are computed in one matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Gates use a hard sigmoid, so their inputs are scaled by the slope of the logistic function it approximates.
_GATE_SLOPE = 0.25


@dataclass(frozen=True)
class BiLstmCrf:
    """BiLSTM-CRF sequence tagger.

    A symbol's embedding is the sum of the ``embedding`` vectors of its features (``traits``), so similar symbols share
    parameters. For each direction, ``gates`` maps (embedding, 1, hidden state) to the input, forget and output gates
    and the cell candidate. ``transitions[i, j]`` is the score of tag j following tag i. Tag 0 is the background tag,
    which nearly all positions have.
    """

    traits: np.ndarray
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        traits: np.ndarray,
        num_tags: int,
        embed_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> BiLstmCrf:
        gates = rng.normal(0, 0.3, (2, 4 * hidden_dim, embed_dim + 1 + hidden_dim))
        gates[:, :, embed_dim] = (
            np.repeat([0.5, 0.75, 0.6, 0], hidden_dim) / _GATE_SLOPE
        )
        is_shared = traits.sum(axis=0) > 1
        init_mask = is_shared | ~traits[traits[:, is_shared].any(axis=1)].any(axis=0)
        embedding = rng.normal(0, 0.7, (embed_dim, traits.shape[1])) * init_mask
        output = rng.normal(0, 0.3, (2, num_tags, hidden_dim))
        tag_bias = np.eye(num_tags, 1) * 2
        params = (
            traits,
            embedding,
            gates,
            output,
            tag_bias,
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.gates,
            self.output,
            self.tag_bias,
            self.transitions,
        ]

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window of ``symbols[time, window]``.

        If tag 0 leads at every position by more than any transition scores could offset, the all-zero path is
        provably optimal, so Viterbi decoding runs only on the remaining windows.
        """
        scores = self.emissions(symbols)
        gain = self.transitions - self.transitions[0, 0]
        max_gain = (gain[:, 1:].max(axis=0) + np.maximum(gain[1:, 0], 0))[:, None]
        candidate_windows = np.flatnonzero(
            ((scores[:, 1:] - scores[:, :1]).max(axis=0) + max_gain > 0).any(axis=0)
        )
        tags = np.zeros(symbols.shape, np.int16)
        if len(candidate_windows):
            tags[:, candidate_windows] = viterbi(
                scores[:, :, candidate_windows], self.transitions
            )
        return tags

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (time, tag, window)."""
        return self._scores(self._run(symbols))

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed negative log-likelihood of ``tags``, in the same order as ``weights``."""
        embed_dim = len(self.embedding)
        hidden_dim = self.output.shape[2]
        cache: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        states = self._run(symbols, cache)
        d_scores, d_transitions = marginals(self._scores(states), self.transitions)
        d_scores -= tags[:, None] == np.arange(len(self.transitions))[:, None]
        np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)

        d_scores_by_direction = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = (
            d_scores_by_direction @ states[1:, :, -hidden_dim:].swapaxes(2, 3)
        ).sum(axis=0)
        d_preactivations = self._back_through_time(
            self.output.swapaxes(1, 2) @ d_scores_by_direction, cache
        )
        d_gates = (d_preactivations @ states[:-1].swapaxes(2, 3)).sum(axis=0)
        d_inputs = self.gates[:, :, :embed_dim].swapaxes(1, 2) @ d_preactivations
        d_inputs = (
            (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1).reshape(embed_dim, -1)
        )
        d_symbols = np.array(
            [np.bincount(symbols.ravel(), row, len(self.traits)) for row in d_inputs]
        )
        return [
            d_symbols @ self.traits,
            d_gates,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _slopes(self) -> np.ndarray:
        return np.repeat([_GATE_SLOPE] * 3 + [1], self.output.shape[2]).astype(
            self.gates.dtype
        )[:, None]

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return each direction's input per step: (embedding, 1, previous hidden state)."""
        (seq_len, batch_size), embed_dim, hidden_dim = (
            symbols.shape,
            len(self.embedding),
            self.output.shape[2],
        )
        states = np.empty(
            (seq_len + 1, 2, embed_dim + 1 + hidden_dim, batch_size), self.gates.dtype
        )
        symbols = symbols.astype(np.intp, order="C")
        for dim, embedding_row in enumerate(self.embedding @ self.traits.T):
            embedded = embedding_row.take(symbols)
            states[:-1, 0, dim], states[:-1, 1, dim] = embedded, embedded[::-1]
        states[:, :, embed_dim], states[0, :, -hidden_dim:] = 1, 0
        weights = self.gates * self._slopes()
        cell = np.zeros((2, hidden_dim, batch_size), self.gates.dtype)
        clip_min = np.repeat([0, 0, 0, -1], hidden_dim).astype(cell.dtype)[
            :, None
        ] * np.ones((2, 1, batch_size), cell.dtype)
        for step in range(seq_len):
            activations = weights @ states[step]
            np.minimum(
                np.maximum(activations, clip_min, out=activations), 1, out=activations
            )
            in_gate, forget_gate, out_gate, candidate = activations.reshape(
                2, 4, hidden_dim, batch_size
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += in_gate * candidate
            np.minimum(np.maximum(cell, -1, out=cell), 1, out=cell)
            np.multiply(out_gate, cell, out=states[step + 1, :, -hidden_dim:])
            if cache is not None:
                cache.append((activations, prev_cell, cell))
        return states

    def _scores(self, states: np.ndarray) -> np.ndarray:
        hidden = states[1:, :, -self.output.shape[2] :]
        scores = self.output[0] @ hidden[:, 0]
        scores += self.output[1] @ hidden[::-1, 1]
        scores += self.tag_bias
        return scores

    def _back_through_time(self, d_hidden: np.ndarray, cache: list) -> np.ndarray:
        seq_len, _, hidden_dim, batch_size = d_hidden.shape
        recurrent_weights = self.gates[:, :, -hidden_dim:].swapaxes(1, 2)
        slopes = self._slopes()
        clip_min = np.repeat([0, 0, 0, -1], hidden_dim).astype(self.gates.dtype)[
            :, None
        ]
        d_preactivations = np.zeros(
            (seq_len + 1, 2, 4 * hidden_dim, batch_size), self.gates.dtype
        )
        d_cell = np.zeros((2, hidden_dim, batch_size), self.gates.dtype)
        for step in reversed(range(seq_len)):
            activations, prev_cell, cell = cache[step]
            in_gate, forget_gate, out_gate, candidate = activations.reshape(
                2, 4, hidden_dim, batch_size
            ).swapaxes(0, 1)
            d_state = d_hidden[step] + recurrent_weights @ d_preactivations[step + 1]
            d_cell = (d_cell + d_state * out_gate) * (np.abs(cell) < 1)
            d_activations = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_state * cell,
                    d_cell * in_gate,
                ],
                1,
            )
            d_preactivations[step] = (
                d_activations * slopes * ((activations > clip_min) & (activations < 1))
            )
            d_cell = d_cell * forget_gate
        return d_preactivations[:-1]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags with shape (time, window), given ``scores`` with shape (time, tag, window)."""
    best_scores = np.array(scores, order="C")
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in reversed(range(len(best_scores) - 1)):
        tags[step] = (best_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return tag marginals with shape (time, tag, window) and expected transition counts."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    transition_potentials = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, len(scores)):
        forward[step] *= transition_potentials.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward[-1 - step] *= transition_potentials @ (
            backward[-step] / backward[-step].sum(axis=0)
        )
    joint = forward.copy()
    joint[:-1] *= transition_potentials @ backward[1:]
    normalizer = joint.sum(axis=1, keepdims=True)
    expected_counts = transition_potentials * (
        (forward / normalizer)[:-1] @ backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return (joint / normalizer).astype(scores.dtype), expected_counts
