from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockflow.llm import queries
from stockflow.llm.mixing import mix_documents, plan_mix
from stockflow.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows, split_words


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    for source, source_rows in rows_by_source.items():
        [(source_size, target)] = {(row.source_size, row.target) for row in source_rows}
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        copies = [row.copies for row in source_rows if row.size] or [0]
        assert max(copies) <= min(3, min(copies) + 1)


def create_schedules_df(spark, **weights):
    return create_local_df(
        spark, weights.items(), "source string, schedule array<double>"
    )


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = queries.mix_sources(spark, sample_dir).collect()
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_sample_rows(sample_dir)
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)


def test_plan_redistributes_excess_and_is_deterministic(spark, limit_task_rows):
    source_expr = (
        "CASE WHEN id < 10 THEN 'a' WHEN id < 110 THEN 'b' WHEN id < 175 THEN 'c' END"
    )
    docs_df = spark.range(1500).selectExpr(
        "id AS doc_id", "repeat('w ', id % 7) AS text", f"{source_expr} AS source"
    )
    rows = (
        plan_mix(docs_df, queries.build_annealing_schedules(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert_meets_targets(rows)
    assert {row.copies for row in rows[:110] if row.size} == {3}
    limit_task_rows(2)
    rerun_df = plan_mix(
        docs_df.repartition(5), queries.build_annealing_schedules(docs_df)
    )
    assert rerun_df.orderBy("doc_id").collect() == rows


def test_small_sources_meet_targets_within_tolerance(spark, sample_dir):
    mixed_df = queries.mix_sources(spark, sample_dir)
    totals = (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.02) for row in totals)


@pytest.mark.parametrize(("budget", "long_copies"), [(300, 0), (100_800, 1)])
def test_skips_oversized_document_and_fills_budget_with_later_ones(
    spark, budget, long_copies
):
    docs_df = spark.range(101).selectExpr("id AS doc_id", "'web' AS source")
    size = when(col("doc_id") == 0, 100_000).otherwise(5)
    for seed in range(3):
        plan_df = plan_mix(
            docs_df,
            create_schedules_df(spark, web=[1.0]),
            size,
            budget / 100_500,
            seed=seed,
        )
        rows = plan_df.orderBy("doc_id").collect()
        assert rows[0].copies == long_copies
        placements = sorted(
            (position * budget, row.size) for row in rows for position in row.positions
        )
        midpoints, sizes = np.array(placements).T
        assert sizes.sum() == budget and midpoints == pytest.approx(
            sizes.cumsum() - sizes / 2
        )


def test_cumulative_source_counts_follow_schedules(spark):
    weights = {"s0": [4.0, 0.0], "s1": [0.0, 0.0, 6.0, 3.0], "s2": [1.0]}
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('s', id % 4) AS source"
    )
    rows = mix_documents(
        docs_df, create_schedules_df(spark, **weights), size=lit(10), position="at"
    ).collect()
    assert [row.at for row in rows] == sorted(row.at for row in rows)
    assert (
        0 < rows[0].at and rows[-1].at < 1 and len(rows) == pytest.approx(4000, abs=2)
    )
    times = (np.arange(60_000) + 0.5) / 60_000
    for cutoff in (0.2, 0.5, 0.8, 1.0):
        source_counts = Counter(row.source for row in rows if row.at < cutoff)
        for source, knots in weights.items():
            area = np.interp(
                times[times < cutoff], np.linspace(0, 1, len(knots)), knots
            ).sum()
            assert source_counts[source] == pytest.approx(
                4000 * area / 60_000 / 5.5, abs=1
            )
        assert source_counts["s3"] == 0


def test_texts_are_shuffled_once_before_sort(odd_docs, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    mixed_df = mix_documents(odd_docs, queries.build_annealing_schedules(odd_docs))
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("FileScan")].count("Exchange hashpartitioning") == 1


def test_rejects_multiple_schedules_per_source(spark, odd_docs):
    schedules_df = create_schedules_df(spark, web=[1.0]).union(
        create_schedules_df(spark, web=[2.0])
    )
    with pytest.raises(ValueError, match="more than one schedule"):
        plan_mix(odd_docs, schedules_df)


def test_edge_case_rows_are_planned_and_replicated_unchanged(odd_docs):
    schedules_df = queries.build_annealing_schedules(odd_docs)
    plan_rows = plan_mix(odd_docs, schedules_df).collect()
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == sizes
    assert_meets_targets(plan_rows)
    mixed_df = mix_documents(odd_docs, schedules_df)
    assert mixed_df.columns == odd_docs.columns
    copies = Counter(
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == copies
    )


def test_empty_input_or_null_text_selects_no_documents(odd_docs, no_docs):
    assert plan_mix(no_docs, queries.build_annealing_schedules(no_docs)).collect() == []
    null_text_df = odd_docs.filter("text IS NULL")
    plan_rows = plan_mix(
        null_text_df, queries.build_annealing_schedules(null_text_df)
    ).collect()
    assert [(row.target, row.copies) for row in plan_rows] == [(0.0, 0)] * 2
