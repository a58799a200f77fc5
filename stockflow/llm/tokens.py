"""Batch-encode texts into token IDs with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

Encoder = Callable[[pa.Array], Iterator[np.ndarray]]

# Pipeline of a tokenizer that lowercases, drops whitespace and encodes each letter run separately.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# A stem is a word's leading letters, provided the last one is still a letter after normalisation
# and is followed only by these digits and punctuation characters.
_STEM_PATTERN = r"^\pL*[\p{Ll}A-Z]$"
_STEM_DELIMITERS = "!\"#$%&'()*+,-./0123456789:;<=>?@"
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def supports_word_level_encoding(definition: str) -> bool:
    """Return whether a word's token IDs are independent of its case and surrounding words."""
    config = json.loads(definition)
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [None])[0]
        == _WORD_SPLIT
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            token["content"].startswith("<") and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )


def text_encoder(definition: str) -> Encoder:
    """Return an encoder that tokenizes one full text at a time. Works with any tokenizer."""
    tokenizer = _load_tokenizer(definition)
    return lambda texts: (
        np.array(_encode_text(tokenizer, text.as_py()), np.uint32) for text in texts
    )


def word_encoder(definition: str) -> Encoder:
    """Return an encoder that tokenizes each distinct word in a batch only once.

    Requires a tokenizer that encodes words independently. Produces the same token IDs as
    :func:`text_encoder` at a fraction of the cost.
    """
    tokenizer = _load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab()
    word_end_suffix = tokenizer.model.end_of_word_suffix
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(word_end_suffix)
        ]
    ] = True

    # Runs of a-z reach the model unchanged, so a plain whitespace split is all they need.
    ascii_tokenizer = Tokenizer(tokenizer.model)
    ascii_tokenizer.pre_tokenizer = WhitespaceSplit()

    def encode_individually(strings: list[str]) -> pa.Array:
        return pa.array(
            [_encode_text(tokenizer, string) for string in strings], _TOKEN_IDS_TYPE
        )

    def encode_joined(stems: list[str]) -> pa.Array:
        joined = " ".join(stems)
        ids = np.array(
            _encode_text(ascii_tokenizer if joined.isascii() else tokenizer, joined),
            np.uint32,
        )
        offsets = np.concatenate([[0], np.flatnonzero(is_word_end[ids]) + 1])
        # Normalisation can split some letters in two, which makes the word boundaries unreliable.
        if len(offsets) != len(stems) + 1:
            return encode_individually(stems)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, words = _dictionary_encode_words(texts)
        stems, suffixes = _split_stems_and_suffixes(words.dictionary)
        stem_ids = _encode_distinct(pc.ascii_lower(stems), encode_joined)
        ids_by_word = _concat_lists_rowwise(
            stem_ids, _encode_distinct(suffixes, encode_individually)
        )
        for start, end in pairwise(offsets):
            yield ids_by_word.take(words.indices[start:end]).flatten().to_numpy()

    return encode


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _dictionary_encode_words(texts: pa.Array) -> tuple[list[int], pa.DictionaryArray]:
    """Return the word offsets of each text and the dictionary-encoded words of all texts."""
    words = pc.ascii_split_whitespace(texts)
    return words.offsets.to_pylist(), words.values.dictionary_encode()


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into its stem (null if it has none) and the remaining suffix."""
    trimmed = pc.ascii_rtrim(words, _STEM_DELIMITERS)
    stems = pc.if_else(pc.match_substring_regex(trimmed, _STEM_PATTERN), trimmed, None)
    _, offsets, data = words.cast(pa.large_string()).buffers()
    split_offsets = np.frombuffer(offsets, np.int64, len(words) + 1).repeat(2)[:-1]
    split_offsets[1::2] += pc.binary_length(stems).fill_null(0).to_numpy()
    segments = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(split_offsets), data
    )
    return stems, segments[1::2]


def _encode_distinct(
    strings: pa.Array, encode: Callable[[list[str]], pa.Array]
) -> pa.Array:
    """Return each string's token IDs, encoding distinct values once and batching ASCII together."""
    dict_array = strings.dictionary_encode()
    order = pc.sort_indices(pc.string_is_ascii(dict_array.dictionary))
    distinct = dict_array.dictionary.take(order)
    chunks = [
        encode(
            distinct[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for start in range(0, len(distinct), _WORDS_PER_CALL)
    ]
    indices = pc.sort_indices(order).take(dict_array.indices)
    return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks().take(indices)


def _concat_lists_rowwise(left: pa.Array, right: pa.Array) -> pa.Array:
    """Concatenate two list arrays row by row, treating nulls as empty lists."""
    indices = np.arange(2 * len(left)).reshape(2, -1).T.ravel()
    interleaved = pa.concat_arrays([left, right]).take(indices)
    return pa.ListArray.from_arrays(
        interleaved.offsets.to_numpy()[::2], interleaved.values
    )
