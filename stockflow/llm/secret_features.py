"""Tokenization and feature extraction for secret detection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Each feature type has a block of 2**_HASH_BITS indices; block 0 is reserved for masked features.
_HASH_BITS = 16
_NUM_FEATURE_TYPES = 10
FEATURE_COUNT = (_NUM_FEATURE_TYPES + 1) << _HASH_BITS

# Character classes, one bit each. Tokens are runs of the first six; the rest are separators.
_TOKEN_CHAR_CLASSES = [
    b"abcdef",
    b"ghijklmnopqrstuvwxyz",
    b"ABCDEF",
    b"GHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(128, 256)),
]
_SEPARATOR_CHAR_CLASSES = [b" \t", b"\n\r", b"\"'`", b"=:", b"+/_-", b".", b"@"]
_DIGIT, _ASSIGNMENT = 1 << 4, 1 << 3
_LENGTH_BUCKET_BOUNDS = [2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 24, 32, 48]
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Per-token arrays: text index, byte range in that text, and ``features[type, token]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def _build_char_class_table() -> np.ndarray:
    classes = [*_TOKEN_CHAR_CLASSES, *_SEPARATOR_CHAR_CLASSES]
    table = np.full(256, 1 << len(classes), np.uint16)
    for bit, chars in enumerate(classes):
        table[list(chars)] = 1 << bit
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()
_LENGTH_BUCKET_TABLE = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), side="right"
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def tokenize(texts: list[bytes]) -> Tokens:
    """Split UTF-8 texts into alphanumeric tokens and extract features that never span texts.

    The features are the token's shape (character classes and length), its prefix, the separators on
    either side, the previous two tokens, the next token, and file-level statistics: the token count
    and the fractions of tokens that contain digits or precede an assignment, as in a config file.
    """
    stream = b"\n" + b"\n".join(texts) + b"\n" * 8
    classes = _CHAR_CLASS_TABLE.take(np.frombuffer(stream, np.uint8))
    boundaries = np.flatnonzero(np.diff(classes < 1 << len(_TOKEN_CHAR_CLASSES))) + 1
    start, end = boundaries[::2], boundaries[1::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    token_offsets = np.searchsorted(start, text_starts)
    token_counts = np.diff(token_offsets)
    text_idx = np.repeat(np.arange(len(texts)), token_counts)
    first_tokens = token_offsets[:-1][token_counts > 0]
    last_tokens = token_offsets[1:][token_counts > 0] - 1

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, offset)
        shifted[first_tokens if offset > 0 else last_tokens] = 0
        return shifted

    def bucketize_ratio(flags: np.ndarray) -> np.ndarray:
        ratio = np.bincount(text_idx[flags > 0], minlength=len(texts)) / np.maximum(
            token_counts, 1
        )
        return np.searchsorted([0.05, 0.15, 0.4], ratio)

    run_masks = np.bitwise_or.reduceat(classes, boundaries)
    class_mask = run_masks[::2]
    sep_after = run_masks[1::2] >> len(_TOKEN_CHAR_CLASSES)
    sep_after[last_tokens] = 0
    sep_before = lag(sep_after, 1)
    length_bucket = _LENGTH_BUCKET_TABLE.take(end - start, mode="clip")
    coarse_length = np.minimum((end - start) // 6, 2)
    uint64_view = np.ndarray(len(stream) - 7, "<u8", stream, strides=1)
    prefix = uint64_view[start] & _PREFIX_MASKS.take(end - start, mode="clip")
    word_hash = _hash_features(prefix | np.uint64(0x2020202020202020))
    size_bucket = np.searchsorted([30, 300, 3000], token_counts)
    file_feature = (
        size_bucket * 16
        + bucketize_ratio(class_mask & _DIGIT) * 4
        + bucketize_ratio(sep_after & _ASSIGNMENT)
    )

    feature_arrays = [
        class_mask * 16 + length_bucket,
        # Coarser shape features help the model generalize to unseen key formats.
        class_mask * 4 + coarse_length,
        (((class_mask & _DIGIT) > 0) & (class_mask != _DIGIT)) * 4 + coarse_length,
        _hash_features(prefix & _PREFIX_MASKS[4]),
        sep_before,
        sep_after,
        prev_word_hash := lag(word_hash, 1),
        lag(prev_word_hash, 1),
        lag(word_hash, -1),
        file_feature[text_idx],
    ]
    features = np.array(feature_arrays, np.int32)
    features += (
        np.arange(1, _NUM_FEATURE_TYPES + 1, dtype=np.int32)[:, None] << _HASH_BITS
    )
    return Tokens(
        text_idx, start - text_starts[text_idx], end - text_starts[text_idx], features
    )


def _hash_features(values: np.ndarray) -> np.ndarray:
    return ((values * _FIBONACCI_HASH_MULTIPLIER) >> np.uint64(64 - _HASH_BITS)).astype(
        np.int32
    )
