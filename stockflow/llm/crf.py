"""A linear-chain conditional random field (CRF) for BIO span tagging.

Each token is a set of feature indices. The score of a tag sequence is the sum of its emission
scores (each token's feature weights for its tag) and the transition scores between consecutive
tags. Every sequence implicitly starts and ends in the OUTSIDE state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Fixed score for the invalid OUTSIDE -> INSIDE transition.
_FORBIDDEN_SCORE = -1e4


class Crf(NamedTuple):
    """Emission weights ``weights[tag, feature]`` and transition scores ``steps[tag, next_tag]``."""

    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score ``features[template, token]`` as ``[tag, token]``; tokens may span several axes."""
        scores = np.zeros((len(TAGS), *features.shape[1:]), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=1)
        return scores


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences delimited by ``is_sequence_start``.

    A token whose OUTSIDE margin exceeds the maximum transition gain is always OUTSIDE on the best
    path. This resolves most tokens exactly, and the short segments left are decoded as one batch.
    """
    span_scores = np.maximum(emissions[BEGIN], emissions[INSIDE])
    # Removing a token from a span may also change the next tag from INSIDE to BEGIN.
    span_scores[:-1] += np.maximum(emissions[INSIDE, 1:] - emissions[BEGIN, 1:], 0)
    unresolved = np.flatnonzero(
        emissions[OUTSIDE] - span_scores <= _max_transition_gain(transitions)
    )
    tags = np.full(emissions.shape[1], OUTSIDE, np.int8)
    if not len(unresolved):
        return tags

    starts = np.flatnonzero(
        (np.diff(unresolved, prepend=-2) > 1) | is_sequence_start[unresolved]
    )
    lengths = np.diff(starts, append=len(unresolved))
    path_scores = emissions[:, unresolved].T.astype(np.float64)
    path_scores[starts] += transitions[OUTSIDE]
    starts_by_length = starts[np.argsort(-lengths)]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))
    rows_by_timestep = [
        starts_by_length[: num_active[t]] + t for t in range(1, lengths.max())
    ]
    for rows in rows_by_timestep:
        path_scores[rows] += (path_scores[rows - 1, :, None] + transitions).max(axis=1)
    best_tags = (path_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for rows in reversed(rows_by_timestep):
        best_tags[rows - 1] = (
            path_scores[rows - 1] + transitions[:, best_tags[rows]].T
        ).argmax(axis=1)
    tags[unresolved] = best_tags
    return tags


def _max_transition_gain(transitions: np.ndarray) -> float:
    """Return the most transition score a valid path can lose by retagging one token as OUTSIDE."""
    retagged = {OUTSIDE: OUTSIDE, BEGIN: BEGIN, INSIDE: BEGIN}
    return max(
        transitions[prev_tag, tag]
        + transitions[tag, next_tag]
        + transitions[next_tag, next_next_tag]
        - transitions[prev_tag, OUTSIDE]
        - transitions[OUTSIDE, retagged[next_tag]]
        - transitions[retagged[next_tag], next_next_tag]
        for prev_tag in TAGS
        for tag in (BEGIN, INSIDE)
        for next_tag in TAGS
        for next_next_tag in TAGS
    )


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    num_updates: int = 300,
    batch_size: int = 256,
    dropout: float = 0.5,
    seed: int = 0,
) -> Crf:
    """Maximise the likelihood of ``tags[seq, token]`` given ``features[template, seq, token]``.

    Trains with AdaGrad on random mini-batches. Dropout replaces a fraction of each batch's features
    with feature 0, so that the model learns to recognise a span from any subset of its features.
    """
    rng = np.random.default_rng(seed)
    observed_ids = np.union1d(0, features)
    features = np.searchsorted(observed_ids, features)
    model = Crf(
        np.zeros((len(TAGS), len(observed_ids)), np.float32),
        np.zeros((len(TAGS), len(TAGS))),
    )
    model.steps[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    grad_sq_sums = [np.ones_like(param) for param in model]
    for _ in range(num_updates):
        batch_indices = rng.integers(len(tags), size=batch_size)
        batch_features = features[:, batch_indices]
        batch_features = batch_features * (
            rng.random(batch_features.shape, np.float32) >= dropout
        )
        grads = compute_gradient(model, batch_features, tags[batch_indices])
        for param, grad_sq_sum, grad in zip(model, grad_sq_sums, grads, strict=True):
            grad_sq_sum += grad * grad
            param += 0.5 * grad / np.sqrt(grad_sq_sum)
        model.weights[:, 0] = 0
    weights = np.zeros((len(TAGS), feature_count), np.float32)
    weights[:, observed_ids] = model.weights
    return Crf(weights, model.steps)


def compute_gradient(model: Crf, features: np.ndarray, tags: np.ndarray) -> Crf:
    """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward."""
    scores = np.moveaxis(model.emissions(features), 0, -1).astype(np.float64)
    num_sequences, length = tags.shape
    boundary = np.tile(np.eye(len(TAGS))[OUTSIDE], (num_sequences, 1, 1))
    exp_emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
    exp_emissions = np.concatenate([boundary, exp_emissions, boundary], axis=1)
    exp_transitions = np.exp(model.steps)

    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for t in range(1, length + 2):
        forward[:, t] = _normalize(
            forward[:, t - 1] @ exp_transitions * exp_emissions[:, t], 1
        )
        backward[:, -t - 1] = _normalize(
            backward[:, -t] @ exp_transitions.T * exp_emissions[:, -t - 1], 1
        )
    expected = _normalize(
        forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :], (2, 3)
    )

    one_hot_tags = np.concatenate([boundary, np.eye(len(TAGS))[tags], boundary], axis=1)
    residuals = one_hot_tags[:, :-1, :, None] * one_hot_tags[:, 1:, None, :] - expected
    residuals_by_tag = residuals.sum(axis=2)[:, :-1].reshape(-1, len(TAGS)).T
    weight_grads = [
        np.bincount(
            features.ravel(),
            np.tile(tag_residuals, len(features)),
            model.weights.shape[1],
        )
        for tag_residuals in residuals_by_tag
    ]
    return Crf(np.array(weight_grads, model.weights.dtype), residuals.sum(axis=(0, 1)))


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
