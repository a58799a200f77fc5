"""Byte-level prediction by partial matching (PPM): escape method C, exclusion and static counts.

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte in
the lowest position. Shifting out that byte gives the context; masking high bytes gives a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stockflow.llm.batches import WORKING_BYTES

MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF


class TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, stored as sorted arrays.

    For each context, ``totals`` is its frequency, ``kinds`` is the number of distinct bytes that
    follow it, and ``ruled_out`` is the total count of those bytes in the next shorter context,
    which is excluded after an escape. Pruned n-grams contribute to none of these; their weight is
    stored in ``pruned`` and added to the escape count.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray
    pruned: np.ndarray | None = None


def iter_ngram_windows(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, one window at a time, with the text offsets in it."""
    padding = bytes([_START_BYTE]) * order
    stream = np.frombuffer(padding + padding.join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    for start in range(order, len(stream), 2 * WORKING_BYTES):
        window = stream[start - order : start + 2 * WORKING_BYTES]
        ngrams = np.zeros(len(window) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= window[offset : offset + len(ngrams)]
        ngrams = ngrams[window[order:] != _START_BYTE]
        yield ngrams, np.clip(text_offsets, 0, len(ngrams))
        text_offsets = text_offsets - len(ngrams)


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[TreeLevel]:
    """Build the tree levels for orders 0 to ``order`` from the highest-order n-gram counts."""
    levels: list[TreeLevel] = []
    for depth in range(order + 1):
        suffixes, inverse = np.unique(
            _ngram_suffix(ngrams, depth + 1), return_inverse=True
        )
        levels.append(_build_level(suffixes, np.bincount(inverse, counts), levels))
    return levels


def prune(tree: list[TreeLevel], keep: np.ndarray) -> list[TreeLevel]:
    """Retain only the highest-order n-grams selected by ``keep``, preserving their code lengths.

    Pruned n-grams back off to the shorter contexts, whose counts are unchanged.
    """
    *lower_levels, unpruned = tree
    top = _build_level(unpruned.grams[keep], unpruned.counts[keep], lower_levels)
    weights = (unpruned.totals + unpruned.kinds)[
        np.searchsorted(unpruned.contexts, top.contexts)
    ]
    return [*lower_levels, top._replace(pruned=weights - top.totals - top.kinds)]


def _build_level(
    ngrams: np.ndarray, counts: np.ndarray, lower_levels: list[TreeLevel]
) -> TreeLevel:
    contexts, starts, n_distinct = np.unique(
        ngrams >> 8, return_index=True, return_counts=True
    )
    # The order -1 model is uniform: every byte has a count of 1.
    suffix_counts = np.ones(len(ngrams))
    if lower_levels:
        suffix_counts = lower_levels[-1].counts[
            np.searchsorted(
                lower_levels[-1].grams, _ngram_suffix(ngrams, len(lower_levels))
            )
        ]
    totals, excluded = (
        np.add.reduceat(values, starts) for values in (counts, suffix_counts)
    )
    return TreeLevel(ngrams, counts, contexts, totals, n_distinct, excluded)


def code_lengths(tree: list[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context.

    A context assigns a byte the probability count / (total + kinds). The remaining ``kinds`` is the
    escape count for backing off to the next shorter context, which excludes bytes already ruled out.
    """
    bits = np.zeros(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_total = np.zeros(len(ngrams))
    excluded_distinct = np.zeros(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        if not len(level.grams):
            continue
        rows = np.flatnonzero(pending)
        node, has_context = _search_sorted(
            level.contexts, _ngram_suffix(ngrams[rows], depth + 1) >> 8
        )
        rows, node = rows[has_context], node[has_context]
        escape_count = level.kinds[node] - excluded_distinct[rows]
        if level.pruned is not None:
            escape_count += level.pruned[node]
        weight = level.totals[node] - excluded_total[rows] + escape_count
        entry, found = _search_sorted(
            level.grams, _ngram_suffix(ngrams[rows], depth + 1)
        )
        # Escaping costs zero bits when all of a context's bytes are already excluded.
        prob = np.maximum(
            np.where(found, level.counts[entry], escape_count), 1
        ) / np.maximum(weight, 1)
        bits[rows] -= np.log2(prob)
        pending[rows[found]] = False
        excluded_total[rows], excluded_distinct[rows] = (
            level.ruled_out[node],
            level.kinds[node],
        )
    bits[pending] += np.log2(256 - excluded_distinct[pending])
    return bits


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
