"""Near-duplicate detection using SimHash and a byte-position inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index holds a
posting list of fingerprints for each (position, byte). Scanning the lists counts the matching bytes
of each pair; pairs with at least 8 - d become candidates, and their exact distance is verified.

A single index would put 1/256 of the corpus in every posting list, so fingerprints are partitioned
into buckets by bands of bytes, chosen so that every close pair shares a bucket. Duplicate
fingerprints are indexed once, oversized buckets are split into tiles, and each task emits only the
edges needed to keep its components connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from stockflow.llm.batches import iter_utf8_texts, word_runs
from stockflow.llm.survivors import document_key, select_documents_by_key
from stockflow.operators.components import connected_components
from stockflow.operators.skew import join_summary, repartition_by_key
from stockflow.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Larger buckets are split into parts of about this many fingerprints; a tile is a pair of parts.
TILE_ROWS = 4096

_FINGERPRINT_BYTES = 8
# Number of posting list entries a task counts per batch.
_MAX_BIT_COUNT_ENTRIES = 1 << 20


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Texts are never truncated. Null texts and texts without words get fingerprint 0 and are matched
    as usual. Duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output.
    """
    rows = _compute_fingerprints(docs, shingle_words)
    component_mins = _min_per_component(rows, col("doc_id"), max_distance)
    labelled = join_summary(rows, component_mins, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each :func:`near_duplicates` component.

    The smallest id is kept, with nulls ordered last. Ties are broken deterministically.
    """
    rows = _compute_fingerprints(docs, shingle_words, document_key())
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "document_key")
    component_mins = _min_per_component(rows, sort_key, max_distance)
    return select_documents_by_key(
        docs, component_mins.filter("own = least").select("least.document_key")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash, the bitwise majority of the shingle hashes, as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield batches of shingles, including duplicates. A text with too few words is one shingle."""
    words, num_words = [], 0
    for run in word_runs(text):
        words = words[max(0, len(words) - length + 1) :] + run
        num_words += len(run)
        yield map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    if 0 < num_words < length:
        yield iter([b" ".join(words)])


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text, shingle_words) for text in iter_utf8_texts(texts)),
            "int64",
        )

    return materialize(
        docs.select("doc_id", fingerprints("text").alias("fingerprint"), *extra_cols)
    )


def _min_per_component(rows: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each fingerprint's minimum ``value`` (``own``) and its component's (``least``)."""
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(value).alias("own")))
    edges = build_similarity_edges(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges.selectExpr("string(a) AS a", "string(b) AS b"))
    labelled = distinct.join(
        labels.selectExpr("bigint(node) AS fingerprint", "label"), "fingerprint"
    )
    component_mins = labelled.groupBy("label").agg(F.min("own").alias("least"))
    node_mins = join_summary(labelled, component_mins, ["label"]).select(
        "fingerprint", "least"
    )
    return distinct.join(node_mins, "fingerprint", "left").withColumn(
        "least", coalesce("least", "own")
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all close pairs."""
    layouts = build_band_layouts(max_distance)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout, band in enumerate(layouts):
                tiles = batch["members"].filter(pc.equal(batch["layout"], layout))
                members = tiles.flatten().to_numpy()
                tile_ids = pc.list_parent_indices(tiles).to_numpy()
                roots = np.arange(len(members))
                for left, right in _find_close_pairs(
                    members, tile_ids, band, max_distance
                ):
                    roots = _union_components(roots, left, right)
                non_root = members != members[roots]
                yield pa.record_batch(
                    {"a": members[non_root], "b": members[roots[non_root]]}
                )

    return _build_tiles(fingerprints, layouts, tile_rows).mapInArrow(
        emit_edges, "a long, b long"
    )


def build_band_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return bands of byte positions such that every close pair matches exactly on at least one.

    The positions are split into ``max_distance + 2`` groups, so at least two have no differing bits.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be from 0 to 5")
    groups = np.array_split(np.arange(_FINGERPRINT_BYTES), max_distance + 2)
    max_width = _FINGERPRINT_BYTES - max_distance - 1
    return sorted(
        {
            tuple(np.concatenate(pair)[:max_width].tolist())
            for pair in combinations(groups, 2)
        }
    )


def _build_tiles(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]], tile_rows: int
) -> DataFrame:
    """Return ``layout`` and a bounded ``members`` array per tile, skipping singleton buckets."""

    def bucket_key(layout: int, band: tuple[int, ...]) -> Column:
        mask = bytes(
            0xFF * (position in band) for position in range(_FINGERPRINT_BYTES)
        )
        band_value = col("fingerprint").bitwiseAND(
            int.from_bytes(mask, "little", signed=True)
        )
        return struct(lit(layout).alias("layout"), band_value.alias("anchor"))

    key_cols = ["layout", "anchor"]
    buckets = array(*(bucket_key(layout, band) for layout, band in enumerate(layouts)))
    entries = fingerprints.select("fingerprint", inline(buckets))
    bucket_sizes = entries.groupBy(*key_cols).count().filter("count > 1")
    part_counts = bucket_sizes.select(
        *key_cols, ceil(col("count") / tile_rows).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), "parts")
    replicated = (
        join_summary(entries, part_counts, key_cols)
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "tile", least(part, "other") * col("parts") + greatest(part, "other")
        )
    )
    members = sort_array(collect_list("fingerprint")).alias("members")
    tiles = (
        repartition_by_key(replicated, *key_cols, "tile")
        .groupBy(*key_cols, "tile")
        .agg(members)
    )
    return tiles.select("layout", "members")


def _find_close_pairs(
    members: np.ndarray, tile_ids: np.ndarray, band: tuple[int, ...], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for same-tile members within ``max_distance``."""
    count = len(members)
    member_bytes = (
        members.astype("<i8").view(np.uint8).reshape(count, _FINGERPRINT_BYTES)
    )
    index = [
        _PostingLists(tile_ids.astype(np.int64) * 256 + member_bytes[:, position])
        for position in range(_FINGERPRINT_BYTES)
        if position not in band
    ]
    batch_ids = (
        np.cumsum(sum(postings.later for postings in index)) // _MAX_BIT_COUNT_ENTRIES
    )
    for probes in np.split(np.arange(count), np.flatnonzero(np.diff(batch_ids)) + 1):
        candidates = np.concatenate([postings.pairs(probes) for postings in index])
        pairs, match_counts = np.unique(candidates, return_counts=True)
        left, right = np.divmod(
            pairs[len(band) + match_counts >= _FINGERPRINT_BYTES - max_distance], count
        )
        is_close = (
            np.unpackbits(member_bytes[left] ^ member_bytes[right], axis=1).sum(axis=1)
            <= max_distance
        )
        yield left[is_close], right[is_close]


class _PostingLists:
    """Posting lists of ascending member indices for each key, concatenated into one array."""

    def __init__(self, keys: np.ndarray):
        self.entries = np.argsort(keys, kind="stable")
        self.place = np.argsort(self.entries)
        self.later = (
            np.searchsorted(keys[self.entries], keys, side="right") - self.place - 1
        )

    def pairs(self, probes: np.ndarray) -> np.ndarray:
        """Pair each probe with every later member of its list, encoding each pair as an integer."""
        lengths = self.later[probes]
        offsets = self.place[probes] + 1 - (np.cumsum(lengths) - lengths)
        matches = self.entries[np.arange(lengths.sum()) + np.repeat(offsets, lengths)]
        return np.repeat(probes, lengths) * len(self.entries) + matches


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each member's root, the lowest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
