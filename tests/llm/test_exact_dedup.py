import hashlib
import random
from collections import Counter, defaultdict

import pytest

from stockflow.llm import exact_dedup, queries, specs
from stockflow.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.comparing import assert_rows_equal, query
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def reference_exact_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), hashlib.sha256(
                text
            ).digest()


def test_sample_matches_sql_spec(spark, sample_dir):
    expected = query(sample_dir, specs.EXACT_DUPLICATES_SQL)
    actual = queries.find_exact_duplicates(spark, sample_dir)
    assert actual.columns == list(expected[0])
    assert_rows_equal(actual, [row.values() for row in expected])


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 5)]
)
def test_multi_level_merge_finds_all_duplicates(
    spark, setting, limit_task_rows, keep, choose, fan_in
):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 1500)]
    texts = [
        "hot",
        "Hot",
        *(rng.choice(["HOT", f"t{n % 200}", f"u{n}"]) for n in range(1500)),
    ]
    docs = documents(spark, rows := list(zip(ids, texts, strict=True)))
    limit_task_rows(50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    assert_rows_equal(
        find_duplicate_groups(docs, keep, fan_in), reference_exact_dedup(rows, choose)
    )


def test_case_folding_is_ascii_only(spark):
    rows = [(1, "É a"), (2, "é a"), (3, "É A"), (4, "É  a")]
    deduped = drop_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 2, 4]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_identity = exact_dedup.text_identity
    monkeypatch.setattr(
        exact_dedup,
        "text_identity",
        lambda text: bytes(32) + original_identity(text)[32:],
    )
    actual = find_duplicate_groups(
        documents(spark, [(1, "ab"), (2, "cd"), (3, "AB"), (4, "")])
    )
    assert_rows_equal(
        actual.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1), (4, 4)]
    )


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd_docs):
    expected = list(reference_exact_dedup(EDGE_CASE_ROWS, min))
    assert_rows_equal(find_duplicate_groups(odd_docs), expected)
    deduped = drop_exact_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    expected_ids = Counter(doc_id for doc_id, _, _, is_kept, _ in expected if is_kept)
    assert Counter(row.doc_id for row in deduped.collect()) == expected_ids


def test_empty_input_returns_no_groups(no_docs):
    assert find_duplicate_groups(no_docs).collect() == []
