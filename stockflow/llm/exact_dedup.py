"""Exact deduplication using a tree merge of sorted digest runs.

Each batch of documents becomes a sorted run of distinct digests, each with its preferred id and a
count. The runs are distributed over ``fan_in ** depth`` logical partitions, keyed by ``holder``. In
each shuffle round, partitions whose ids differ in one digit exchange runs, and each merges
``1 / fan_in`` of their digest range. Every range is thus reduced along a binomial tree of radix
``fan_in`` with a different root, so no partition grows. Duplicates are aggregated at every level,
which avoids skew: a text that makes up a third of the corpus is still only one entry per run.

To guard against hash collisions, entries merge only when the SHA-256 digest, the text length and
an independent checksum all match. The texts themselves are not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id, substring

from stockflow.llm.batches import iter_utf8_texts
from stockflow.llm.survivors import document_key, select_documents_by_key
from stockflow.operators.skew import join_summary
from stockflow.session import get_max_task_rows
from stockflow.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

FAN_IN = 8
_DIGEST_BYTES, _IDENTITY_BYTES = 32, 48
# ``rank`` encodes the id so that the one to keep sorts first. Integers are big-endian so that whole
# entries can be compared as bytes: by identity, then with the preferred candidate first.
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"S{_IDENTITY_BYTES}"),
        ("unnamed", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}
_RUNS_SCHEMA = "holder long, run binary"
_GROUPS_SCHEMA = "identity binary, keep_id long, keep_row long, group_size long"


def find_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256) per row.

    Texts of any length are duplicates if they match after ASCII lowercasing; null is treated as
    empty. Exactly one row per group is kept: the one with the smallest or largest id, with ties
    broken arbitrarily. A row with a null id is kept only if the group has no non-null id. Other
    columns are ignored, and empty input produces empty output.
    """
    digest = substring("identity", 1, _DIGEST_BYTES).alias("digest")
    rows = _materialize_with_row_ids(docs)
    joined_df = join_summary(rows, _tree_merge(rows, keep, fan_in), ["identity"])
    is_kept = (col("row") == col("keep_row")).alias("kept")
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, digest)


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, with all columns unchanged."""
    rows = _materialize_with_row_ids(docs, document_key())
    kept_row_ids = _tree_merge(rows, keep, fan_in).select(col("keep_row").alias("row"))
    return select_documents_by_key(docs, rows.join(kept_row_ids, "row", "left_semi"))


def text_identity(text: bytes) -> bytes:
    """Return the normalised text's digest, plus its length and checksum to detect collisions."""
    normalized = text.lower()
    collision_check = len(normalized).to_bytes(8, "big") + xxhash.xxh3_64_digest(
        normalized
    )
    return hashlib.sha256(normalized).digest() + collision_check


def _materialize_with_row_ids(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Hash the texts and materialize, so ``row`` ids are stable across reads and task retries."""

    @arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_identity, iter_utf8_texts(texts)), pa.binary())

    doc_id = col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(doc_id, hash_texts("text").alias("identity"), *extra_cols)
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def _tree_merge(rows: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Return one row per distinct text, with the row to keep and the group size."""
    if keep not in _RANK_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    mask, depth = _RANK_MASKS[keep], 2
    min_partitions = rows.count() / get_max_task_rows(rows.sparkSession)
    while fan_in**depth < min_partitions:
        depth += 1
    num_partitions = fan_in**depth

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = merge_runs([_batch_to_entries(batch, mask).tobytes()])
            holder = xxhash.xxh3_64_intdigest(run.tobytes()) % num_partitions
            yield from _partition_run(
                run, holder, num_partitions // fan_in, fan_in, num_partitions
            ).to_batches()

    def make_merge_step(stride: int) -> Callable[[pa.Table], pa.Table]:
        def merge(group: pa.Table) -> pa.Table:
            run = merge_runs(group["run"].to_pylist())
            return _partition_run(
                run, group["holder"][0].as_py(), stride, fan_in, num_partitions
            )

        return merge

    def finalize_groups(group: pa.Table) -> pa.Table:
        return _run_to_groups(merge_runs(group["run"].to_pylist()), mask)

    runs = rows.select("doc_id", "identity", "row").mapInArrow(
        build_initial_runs, _RUNS_SCHEMA
    )
    for digit in reversed(range(depth - 1)):
        runs = runs.groupBy("holder").applyInArrow(
            make_merge_step(fan_in**digit), _RUNS_SCHEMA
        )
    return runs.groupBy("holder").applyInArrow(finalize_groups, _GROUPS_SCHEMA)


def merge_runs(runs: list[bytes]) -> np.ndarray:
    """Merge runs into one sorted run, keeping each identity's preferred entry and summing counts.

    NumPy's stable sort on byte strings detects presorted runs and merges them.
    """
    entries = np.frombuffer(b"".join(runs), f"S{_ENTRY_DTYPE.itemsize}")
    merged = np.sort(entries, kind="stable").view(_ENTRY_DTYPE)
    is_group_start = np.ones(len(merged), bool)
    is_group_start[1:] = merged["identity"][1:] != merged["identity"][:-1]
    deduplicated = merged[is_group_start]
    deduplicated["copies"] = np.add.reduceat(
        merged["copies"], np.flatnonzero(is_group_start)
    )
    return deduplicated


def _partition_run(
    run: np.ndarray, holder: int, stride: int, fan_in: int, num_partitions: int
) -> pa.Table:
    """Range-partition a run among ids that match ``holder`` except in the ``stride`` digit."""
    prefixes = run["identity"].astype("S8").view(">u8")
    root_partitions = prefixes // np.uint64(-(-(1 << 64) // num_partitions))
    digits = (root_partitions // stride % fan_in).astype(np.int64)
    unique_digits, starts = np.unique(digits, return_index=True)
    target_partitions = holder + (unique_digits - holder // stride % fan_in) * stride
    segments = [segment.tobytes() for segment in np.split(run, starts)[1:]]
    return pa.table(
        {"holder": target_partitions, "run": pa.array(segments, pa.binary())}
    )


def _batch_to_entries(batch: pa.RecordBatch, mask: np.uint64) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["identity"] = batch["identity"].to_pylist()
    entries["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ mask
    entries["row"] = batch["row"].to_numpy()
    entries["copies"] = 1
    return entries


def _run_to_groups(run: np.ndarray, mask: np.uint64) -> pa.Table:
    identities = np.ascontiguousarray(run["identity"]).view(f"V{_IDENTITY_BYTES}")
    return pa.table(
        {
            "identity": pa.array(identities.tolist(), pa.binary()),
            "keep_id": pa.array(
                (run["rank"] ^ mask).view(np.int64), mask=run["unnamed"].copy()
            ),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["copies"].astype(np.int64),
        }
    )
