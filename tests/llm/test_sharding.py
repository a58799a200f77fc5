from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, sequence, transform

from stockflow.llm import queries
from stockflow.llm.lottery import assign_random_keys
from stockflow.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, uses_python_worker, read_sample_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_positions_match_in_place_shuffle(spark):
    count = col("id")
    targets = transform(
        sequence(count * 0, count - 1), lambda step: swap_index(step, count)
    )
    sizes_df = spark.range(1, 70).union(spark.range(5000, 5001))
    for swaps, positions in sizes_df.select(
        targets, fisher_yates_positions(count, count)
    ).collect():
        items = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            items[step], items[target] = items[target], items[step]
        assert [items[position] for position in positions] == list(range(len(swaps)))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(12_000).select(fisher_yates_positions(lit(4), col("id"))).collect()
    )
    frequencies = Counter(tuple(permutation) for (permutation,) in permutations)
    assert len(frequencies) == 24
    assert sum((count - 500) ** 2 / 500 for count in frequencies.values()) < 50


def test_sharding_preserves_all_sample_documents(spark, sample_dir):
    rows = queries.shard_documents(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(sample_dir)
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'same' AS text")
    sharded_df = shuffle_into_shards(docs, 7)
    baseline = sorted(sharded_df.collect())
    assert_balanced_and_contiguous(baseline, 7)
    assert baseline == sorted(shuffle_into_shards(docs.repartition(3), 7).collect())
    assert len(set(baseline) & set(shuffle_into_shards(docs, 7, seed=1).collect())) < 20
    assert len({row.shard for row in baseline[:60]}) == 7
    assert not uses_python_worker(sharded_df)


def test_duplicate_rows_get_distinct_keys_and_balanced_shards(spark, limit_task_rows):
    limit_task_rows(50)
    docs = spark.range(900).selectExpr(
        "if(id < 600, id, NULL) AS doc_id", "'same' AS text"
    )
    keyed = assign_random_keys(docs, seed=0)
    random_keys = sorted(keyed.rows.select("draw").collect())
    assert len(set(random_keys)) == 900 and random_keys == sorted(
        keyed.ledger.collect()
    )
    assert_balanced_and_contiguous(shuffle_into_shards(docs, 4).collect(), 4)


def test_write_shards_preserves_edge_case_rows_and_refuses_overwrite(
    odd_docs, no_docs, tmp_path
):
    rows = write_shards(
        odd_docs, str(tmp_path / "shards"), 16, bucket_bytes=1000
    ).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {(row["record"], row["draw"], row["a.b"]) for row in rows} == {
        ("extra",) * 3
    }
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_docs, str(tmp_path / "shards"), 16)


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards"), 3).collect() == []
