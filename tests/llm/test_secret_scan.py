"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from stockflow.llm import crf
from stockflow.llm.secret_features import tokenize
from tests.llm.corpus import generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
HEX = "0123456789abcdef"
MIXED = "0123456789abcdefxyzABCDEFXYZ"


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def score(emissions, transitions, tags):
    tag_pairs = pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
    return (
        sum(transitions[pair] for pair in tag_pairs)
        + emissions[tags, range(len(tags))].sum()
    )


def random_steps(rng):
    transitions = rng.normal(size=(3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = -1e4
    return transitions


@pytest.mark.parametrize("outside_bias", [0, 4, 12])
def test_viterbi_matches_brute_force(outside_bias):
    rng = np.random.default_rng(outside_bias)
    for _ in range(40):
        emissions, transitions = rng.normal(scale=5, size=(3, 10)), random_steps(rng)
        emissions[crf.OUTSIDE] += outside_bias * rng.integers(2, size=10)
        tags = crf.viterbi(emissions, transitions, np.isin(np.arange(10), [0, 5, 6]))
        for start, end in pairwise([0, 5, 6, 10]):
            sequence_emissions = emissions[:, start:end]
            paths = product(range(3), repeat=end - start)
            scores = {
                path: score(sequence_emissions, transitions, path) for path in paths
            }
            assert tuple(tags[start:end]) == max(scores, key=scores.get)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = crf.Crf(rng.normal(size=(3, 5)), random_steps(rng))
    features = rng.integers(5, size=(2, 1, 4))
    tags = np.array([[1, 2, 0, 1]])

    def compute_log_likelihood():
        emissions = model.emissions(features[:, 0])
        scores = [
            score(emissions, model.steps, path) for path in product(range(3), repeat=4)
        ]
        return score(emissions, model.steps, tags[0]) - np.logaddexp.reduce(scores)

    for params, gradient in zip(
        model, crf.compute_gradient(model, features, tags), strict=True
    ):
        for index in np.ndindex(params.shape):
            baseline = compute_log_likelihood()
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"",
        b"token =",
        b"= a1 b",
        b"...",
        b"x",
        generate_text(1, 9, "de").encode(),
    ]
    unbatched_features = np.concatenate(
        [tokenize([text]).features for text in texts], axis=1
    )
    assert (tokenize(texts).features == unbatched_features).all()
