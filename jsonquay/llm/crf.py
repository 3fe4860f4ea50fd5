"""A linear-chain conditional random field (CRF) for BIO sequence tagging."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from jsonquay.llm import arrays
from jsonquay.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with one feature per template for each token.

    ``emissions`` holds one table per template, with each feature's BEGIN and INSIDE weights; the
    OUTSIDE weight is fixed at 0. ``transitions`` is indexed by ``[previous_tag, next_tag]``.
    Every sequence has an implicit OUTSIDE start and end state.
    """

    emissions: tuple[np.ndarray, ...]
    transitions: np.ndarray

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's BEGIN and INSIDE emission scores."""
        return sum(
            table.take(ids, axis=0) for table, ids in zip(self.emissions, features)
        )

    def tag(self, features: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Predict the most likely tags for sequences with the given ``lengths``.

        A span of BEGIN and INSIDE tags must outscore tagging the same tokens OUTSIDE. Tokens are
        pruned to OUTSIDE if an upper bound on that gain rules out every span containing them.
        The rest are decoded with Viterbi.
        """
        scores = self.scores(features)
        entry_gain = (
            self.transitions[:, 1:].max(axis=0) - self.transitions[OUTSIDE, OUTSIDE]
        )
        exit_gain = (
            self.transitions[1:, OUTSIDE].max() - self.transitions[OUTSIDE, OUTSIDE]
        )
        gains = np.maximum(scores[:, 0] + entry_gain[0], scores[:, 1] + entry_gain[1])
        cum_gains = np.r_[0, np.cumsum(gains)]
        max_span_gain = np.maximum.accumulate(cum_gains[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(cum_gains[:-1])
        is_candidate = max_span_gain + exit_gain > -1e-3
        span_starts = np.flatnonzero(
            (is_candidate & ~arrays.lag_lists(is_candidate, lengths, 1))[is_candidate]
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        span_lengths = np.diff(span_starts, append=np.count_nonzero(is_candidate))
        tags[is_candidate] = viterbi(
            scores[is_candidate], self.transitions, span_lengths
        )
        return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags, vectorised across a batch of sequences."""
    trellis = np.pad(scores.astype(float), [(0, 0), (1, 0)])
    timesteps = list(_timestep_indices(lengths))
    for step, indices in enumerate(timesteps):
        if step:
            trellis[indices] += (trellis[indices - 1, :, None] + transitions).max(
                axis=1
            )
        else:
            trellis[indices] += transitions[OUTSIDE]
    tags = np.full(len(trellis) + 1, OUTSIDE, np.int8)
    has_next = arrays.lag_lists(np.ones(len(trellis), np.int8), lengths, -1)
    for indices in reversed(timesteps):
        next_tags = tags[indices + 1] * has_next[indices]
        tags[indices] = (trellis[indices] + transitions.T[next_tags]).argmax(axis=1)
    return tags[:-1]


def fit_tagger(
    features: Sequence[np.ndarray],
    template_sizes: Sequence[int],
    tags: np.ndarray,
    lengths: np.ndarray,
    penalty: float = 0.3,
) -> Tagger:
    """Fit a tagger by L2-regularised maximum likelihood, given each template's feature count."""
    observed_ids, codes = zip(
        *(np.unique(ids, return_inverse=True) for ids in features)
    )
    offsets = arrays.offsets([len(ids) for ids in observed_ids])
    gold = np.eye(3)[tags]
    gold_counts = _transition_counts(gold, gold, lengths)

    def build_tagger(params: np.ndarray) -> Tagger:
        emissions = np.split(params[9:].reshape(-1, 2), offsets[1:-1])
        return Tagger(tuple(emissions), params[:9].reshape(3, 3))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(params)
        scores = tagger.scores(codes)
        log_z, marginals, expected_counts = forward_backward(
            scores, tagger.transitions, lengths
        )
        loss = (
            log_z
            - (scores * gold[:, 1:]).sum()
            - (tagger.transitions * gold_counts).sum()
        )
        residuals = np.ascontiguousarray((marginals - gold).T[1:])
        emission_grads = [
            np.transpose([np.bincount(ids, row) for row in residuals]) for ids in codes
        ]
        gradient = np.r_[
            (expected_counts - gold_counts).ravel(),
            np.concatenate(emission_grads).ravel(),
        ]
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    fitted = build_tagger(minimize(objective, 9 + 2 * offsets[-1], steps=80))
    tables = tuple(np.zeros((size, 2), np.float32) for size in template_sizes)
    for table, ids, weights in zip(tables, observed_ids, fitted.emissions):
        table[ids] = weights
    return Tagger(tables, fitted.transitions)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log partition function, per-token marginals and expected transitions."""
    exp_emissions = np.exp(np.pad(scores, [(0, 0), (1, 0)]))
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    scale = np.empty((len(exp_emissions), 1))
    timesteps = list(_timestep_indices(lengths))
    ones = np.ones((3, 1))
    state = np.tile(np.eye(3)[OUTSIDE], (len(lengths), 1))
    for indices in timesteps:
        state = (
            state[: len(indices)]
            @ exp_transitions
            * exp_emissions.take(indices, axis=0)
        )
        scale[indices] = total = state @ ones
        forward[indices] = state = state / total
    last_indices = np.cumsum(lengths)[lengths > 0] - 1
    end_scale = forward[last_indices] @ exp_transitions[:, OUTSIDE]
    backward = np.empty_like(exp_emissions)
    backward[last_indices] = exp_transitions[:, OUTSIDE] / end_scale[:, None]
    exp_emissions /= scale
    for indices in reversed(timesteps[1:]):
        backward[indices - 1] = (
            backward.take(indices, 0) * exp_emissions.take(indices, 0)
        ) @ exp_transitions.T
    expected_counts = exp_transitions * _transition_counts(
        forward, backward * exp_emissions, lengths, end_scale
    )
    return (
        np.log(scale).sum() + np.log(end_scale).sum(),
        forward * backward,
        expected_counts,
    )


def _transition_counts(
    source: np.ndarray,
    target: np.ndarray,
    lengths: np.ndarray,
    end_scale: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Sum the outer products of adjacent rows, padding both ends of each sequence with OUTSIDE."""
    offsets = arrays.offsets(lengths[lengths > 0])
    previous = np.roll(source, 1, axis=0)
    previous[offsets[:-1]] = np.eye(3)[OUTSIDE]
    pair_counts = previous.T @ target
    pair_counts[:, OUTSIDE] += (source[offsets[1:] - 1].T / end_scale).sum(axis=1)
    return pair_counts


def _timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices of all active sequences at each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = arrays.offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, batch_size in enumerate(batch_sizes):
        yield starts[:batch_size] + step
