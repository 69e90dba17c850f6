"""Hidden Markov model forward-backward algorithm, vectorized over variable-length sequences."""

from typing import NamedTuple

import numpy as np

from paceline.llm.arrays import lengths_to_offsets, expand_ranges, segment_sums

_SELF_TRANSITION_PROB = 0.9
_PSEUDO_COUNT = 0.1
_BACKOFF_PER_SYMBOL = 0.5


class _Steps(NamedTuple):
    """Sequences packed in time-major order, longest first, so each time step is one array slice.

    Step `t` spans `bounds[t]:bounds[t + 1]`, and input symbol `i` is stored at `places[i]`.
    """

    symbols: np.ndarray
    bounds: list[int]
    places: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "_Steps":
        lengths = np.diff(offsets)
        seq_ids, times = expand_ranges(np.zeros_like(lengths), lengths)
        step_offsets = lengths_to_offsets(np.bincount(times))
        positions = (
            step_offsets[times]
            + np.argsort(np.argsort(-lengths, kind="stable"))[seq_ids]
        )
        packed = np.empty(len(symbols), np.intp)
        packed[positions] = symbols
        return cls(packed, step_offsets.tolist(), positions)


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities: `initial[state]`, `transitions[state, next]`, `emissions[symbol, state]`.

    Methods take concatenated non-empty sequences, where sequence `i` is
    `symbols[offsets[i]:offsets[i + 1]]`.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with sticky transitions and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), num_states)
        )
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _SELF_TRANSITION_PROB) / num_states
        )
        emissions = _normalize(frequencies[:, None] * noise, 0)
        return cls(np.full(num_states, 1 / num_states), transitions, emissions)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate the model from summed `expected_counts` (M-step).

        Emissions back off to the unigram distribution pooled over all states.
        """
        num_states = counts.shape[1]
        initial, transitions, emissions = np.split(counts, [1, 1 + num_states])
        unigram = _normalize(emissions.sum(axis=1, keepdims=True) + 1, 0)
        return cls(
            _normalize(initial[0] + _PSEUDO_COUNT, 0),
            _normalize(transitions + _PSEUDO_COUNT, 1),
            _normalize(emissions + _BACKOFF_PER_SYMBOL * len(emissions) * unigram, 0),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the `expected_counts` matrix, which has one column per state.

        The first row holds initial counts, followed by a row per source state and a row per symbol.
        """
        return 1 + len(self.initial) + len(self.emissions), len(self.initial)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        steps = _Steps.of(symbols, offsets)
        _, scales = self._forward(steps)
        return segment_sums(np.log10(scales[steps.places, 0]), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected initial-state, transition and emission counts (E-step)."""
        steps = _Steps.of(symbols, offsets)
        state_probs, scales = self._forward(steps)
        # The backward pass updates `backward_probs` to the scaled probability of each symbol and
        # all later ones, and `state_probs` to the state posteriors.
        backward_probs = self.emissions.take(steps.symbols, axis=0)
        backward_probs /= scales
        pair_weights = np.zeros(self.transitions.shape)
        transitions_t = self.transitions.T.copy()
        rev_offsets = steps.bounds[::-1]
        for end, start, prev_start in zip(
            rev_offsets, rev_offsets[1:], rev_offsets[2:]
        ):
            prev_step = slice(prev_start, prev_start + end - start)
            next_probs = backward_probs[start:end]
            pair_weights += state_probs[prev_step].T.dot(next_probs)
            beta = next_probs.dot(transitions_t)
            state_probs[prev_step] *= beta
            backward_probs[prev_step] *= beta

        emission_counts = [
            np.bincount(steps.symbols, probs, len(self.emissions))
            for probs in state_probs.T
        ]
        initial_counts = state_probs[: steps.bounds[1]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                pair_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )

    def _forward(self, steps: _Steps) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the filtered state probabilities and scaling factors.

        Each scaling factor is the probability of a symbol given the preceding symbols.
        """
        state_probs = self.emissions.take(steps.symbols, axis=0)
        scales = np.empty_like(state_probs[:, :1])
        ones = np.ones_like(self.initial)[:, None]
        predicted = self.initial[None]
        for start, end in zip(steps.bounds, steps.bounds[1:]):
            current = state_probs[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, out=scales[start:end])
            predicted = current.dot(self.transitions)
        return state_probs, scales
