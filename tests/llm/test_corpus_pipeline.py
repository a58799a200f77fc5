from collections import Counter

import corpus_pipeline
from stockflow.llm import queries
from stockflow.sources.scratch import materialize
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.test_packing import get_sequence_lengths


def assert_stages_take_effect(spark, docs):
    """Run all stages, validate each output against its input, and return the final rows."""
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append(docs.collect())
    raw, lang_filtered, exact_deduped, near_deduped, mixed, packed = results

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(lang_filtered) == count_ids(
        row for row in raw if any(map(str.isalpha, row.text or ""))
    )
    exact_groups = test_exact_dedup.reference_exact_dedup(lang_filtered, max)
    assert count_ids(exact_deduped) == count_ids(row for row in exact_groups if row[3])
    simhash_groups = test_simhash.reference_simhash_dedup(exact_deduped)
    assert count_ids(near_deduped) == count_ids(
        row for row in simhash_groups if row[0] == row[2]
    )
    assert {row[:4] for row in mixed} <= {row[:4] for row in near_deduped}
    assert max(Counter(row[:4] for row in mixed).values(), default=0) <= 3
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)
    assert max(get_sequence_lengths(packed), default=0) <= 4096
    return packed


def test_pipeline_processes_sample_deterministically(spark, small_dir):
    packed = assert_stages_take_effect(spark, queries.read_table(spark, small_dir))
    assert packed and sorted(corpus_pipeline.run(spark, small_dir).collect()) == sorted(
        packed
    )


def test_pipeline_handles_edge_case_rows(spark, odd_docs):
    assert assert_stages_take_effect(spark, odd_docs)


def test_pipeline_handles_empty_input(spark, no_docs):
    assert assert_stages_take_effect(spark, no_docs) == []
