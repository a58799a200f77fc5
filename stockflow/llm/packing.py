"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts, at a
cost that depends on the sequence length rather than the corpus size. Each piece is then joined to
its slot in the plan by its length and its rank among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from stockflow.llm.batches import batch_by_size
from stockflow.llm.columns import sanitize_utf8
from stockflow.llm.lottery import assign_random_keys
from stockflow.llm.tokens import (
    supports_word_level_encoding,
    text_encoder,
    word_encoder,
)
from stockflow.operators.frames import create_local_df
from stockflow.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """A range of sequences with ``each`` adjacent, equal-length slots from ``first_offset`` on."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).

    Each document's full text is encoded and ``eos_id`` is appended, so null or empty text yields
    one token. Only documents longer than ``capacity`` are split, into full pieces and a remainder.
    Null IDs and duplicate rows are tokenized as usual, other columns are ignored, and empty input
    returns an empty DataFrame. The tokenizer file is read on the driver and shipped with the tasks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    make_encoder = (
        word_encoder if supports_word_level_encoding(tokenizer_json) else text_encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder(tokenizer_json)
            ids_with_eos = (
                np.append(ids, eos_id).astype("<u4") for ids in encode(batch["text"])
            )
            doc_ids = iter(batch["doc_id"].to_pylist())
            for documents in batch_by_size(ids_with_eos):
                yield _pieces(zip(documents, doc_ids, strict=False), capacity)
            # Python workers are reused and would otherwise retain memory from the batch's word tables.
            pa.default_memory_pool().release_unused()

    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_utf8()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def _pieces(
    documents: Iterator[tuple[np.ndarray, int | None]], capacity: int
) -> pa.RecordBatch:
    rows = [
        (
            doc_id,
            piece,
            start,
            len(piece_ids := ids[start : start + capacity]),
            piece_ids.tobytes(),
        )
        for ids, doc_id in documents
        for piece, start in enumerate(range(0, len(ids), capacity))
    ]
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = map(pa.array, zip(*rows, strict=True), arrow_types)
    return pa.record_batch(list(columns), ["doc_id", "piece", "start", "length", "ids"])


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based without gaps.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned to slots in a
    seeded random order, and duplicate rows get separate slots. All columns pass through, so drop
    ``ids`` first if only the layout is needed. Any existing ``sequence_id`` or ``offset`` column is
    replaced.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    randomized = assign_random_keys(
        materialized_df, seed, length=col("length").cast("long"), one=lit(1)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(randomized.ledger.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan_df = create_local_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), schema
    )

    ranked_df = randomized.with_total_before("length", "one").withColumnRenamed(
        "length", "own_length"
    )
    join_condition = expr(
        "own_length = length AND before - first_rank BETWEEN 0 AND sequences * each - 1"
    )
    return ranked_df.join(broadcast(plan_df), join_condition).selectExpr(
        "record.*",
        "first_sequence + (before - first_rank) div each AS sequence_id",
        "first_offset + (before - first_rank) % each * length AS offset",
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as ID ranges. Each length splits off at most three
    ranges, and filling a range more than halves its free space, so the plan has O(capacity * log
    capacity) rows regardless of the counts.
    """
    plan: list[SlotRange] = []
    open_ranges: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), ascending
    next_sequence = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_index = bisect_left(open_ranges, (length,))
            if best_fit_index < len(open_ranges):
                free_space, first_sequence, available = open_ranges.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                available = -(-remaining // (capacity // length))
                next_sequence += available
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    first_sequence,
                    used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    open_ranges,
                    (free_space - per_sequence * length, first_sequence, used),
                )
            if available > used:
                insort(
                    open_ranges, (free_space, first_sequence + used, available - used)
                )
    return plan


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    The lengths mark document boundaries, so a trainer can mask cross-document attention.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
