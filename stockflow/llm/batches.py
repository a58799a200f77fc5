"""Iterate over Arrow batches of texts with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sized
from typing import TypeVar

import pyarrow as pa

# Approximate number of bytes of text to process at a time.
WORKING_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")

Item = TypeVar("Item", bound=Sized)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def batch_by_size(
    items: Iterable[Item], size: int = WORKING_BYTES
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total length reaches ``size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += len(item) + 1
        if batch_size >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def word_runs(text: bytes, size: int = WORKING_BYTES) -> Iterator[list[bytes]]:
    """Yield all words of a text in chunks of about ``size`` bytes."""
    start = 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + size)
        end = boundary.end() if boundary else len(text)
        yield text[start:end].split()
        start = end
