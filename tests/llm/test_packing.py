import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm import queries, tokens
from stockflow.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_into_pieces,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def check_contiguous_lengths(placements):
    """Assert (sequence, offset, length) tuples are contiguous and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def get_sequence_lengths(rows):
    return check_contiguous_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    placements, ranks = [], defaultdict(list)
    for length, first_rank, first_seq, num_seqs, per_seq, offset in plan_best_fit(
        histogram, 24
    ):
        slots = range(num_seqs * per_seq)
        ranks[length] += [first_rank + slot for slot in slots]
        placements += [
            (first_seq + slot // per_seq, offset + slot % per_seq * length, length)
            for slot in slots
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert check_contiguous_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_counts():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**12 // length) for length in range(1, 4097)}
    assert len(plan_best_fit(histogram, 4096)) < 4096 * 12


def test_word_level_encoding_matches_tokenizer():
    fragments = [
        *"the THE É é ß İ Σ ς ǅ 日本 한".split(),
        *"'s 'S 't n't ' . !? < = 1 ½ - _ @ ` <|endoftext|>".split(),
        *[
            "<|ENDOFTEXT|>",
            " ",
            " ",
            " ",
            "\n",
            "\t",
            "\x0b",
            "\x1c",
            "\x85",
            "\xa0",
            "\x00",
        ],
        # Combining marks, letters that normalization decomposes or composes, Unicode spaces and an emoji.
        *map(chr, [0x301, 0x338, 0x958, 0x1100, 0x1161, 0x2003, 0x200B, 0x1F600]),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    tokenizer_json = Path(WORD_BPE_PATH).read_text(encoding="utf-8")
    assert tokens.supports_word_level_encoding(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = tokens.word_encoder(tokenizer_json)
    for batch in (texts, [""], ["..."], ["plain words"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encode(pa.array(batch))] == expected


def test_sample_packing_matches_reference_best_fit(spark, small_dir):
    rows = queries.pack_documents(spark, small_dir).collect()
    expected_chunks = reference_chunks(
        (doc.values() for doc in read_sample_rows(small_dir)), WORD_BPE_PATH, 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*row[:4], crc32(row[4])) for row in expected_chunks
    )
    assert get_sequence_lengths(rows) == reference_best_fit(
        [row.length for row in rows], 4096
    )


def test_sequences_round_trip_with_byte_level_tokenizer(spark):
    texts = {1: "One  Two\n", 2: "three", 3: " Füße!", 4: "a b c d e f"}
    pieces_df = tokenize_into_pieces(
        documents(spark, texts.items()), BYTE_BPE_PATH, 10, 50256
    )
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    decoded = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 10)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        decoded |= zip(row.doc_ids, map(tokenizer.decode, chunks), strict=True)
    assert decoded == texts


def test_duplicate_pieces_get_distinct_slots_under_skew(spark, limit_task_rows):
    limit_task_rows(40)
    pieces_df = spark.range(500).selectExpr(
        "if(id < 300, 3, id % 10 + 1) AS length", "0 AS offset"
    )
    rows = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS before", "'extra' AS each"), 10
    ).collect()
    assert get_sequence_lengths(rows) == reference_best_fit(
        [row.length for row in pieces_df.collect()], 10
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(12).selectExpr("id AS length"), 10)


def test_packs_all_edge_case_rows(odd_docs):
    rows = pack_pieces(
        tokenize_into_pieces(odd_docs, WORD_BPE_PATH, 4096, 1), 4096
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_chunks(EDGE_CASE_ROWS, WORD_BPE_PATH, 4096)
    )
    assert max(get_sequence_lengths(rows)) == 4096


def test_empty_input_returns_no_rows(no_docs):
    assert queries.build_sequence_layout(no_docs).collect() == []
