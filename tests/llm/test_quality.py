import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import avg, col

from stockflow.llm import queries, specs
from stockflow.llm.quality import (
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    measure_quality,
)
from stockflow.operators.frames import create_local_df
from tests.comparing import assert_rows_equal, query
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_worker, split_words

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(rows):
    for doc_id, text, *_ in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        n_repeat_words = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        yield doc_id, *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def calibrate_test_cutoffs(spark, rows, risk=0.05, error=0.05):
    """Return the cutoff for each stratum, calibrated on (stratum, severity, quality) rows."""
    rows_with_ids = [(doc_id, False, *row) for doc_id, row in enumerate(rows)]
    schema = (
        "doc_id long, base_failed boolean, stratum string, severity double, quality int"
    )
    df = create_local_df(spark, rows_with_ids, schema)
    return dict(
        calibrate_cutoffs(df, df, risk, error).select("stratum", "cutoff").collect()
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.apply_quality_rules(spark, sample_dir)
    expected = query(sample_dir, specs.BASE_QUALITY_RULES_SQL)
    assert_rows_equal(
        result_df.select(*expected[0]), [row.values() for row in expected]
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_overlapping_repeat_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\r\n",
        "é#\t",
        "\n",
        "\N{GRINNING FACE}\xa0 ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 7], k=n % 90))) for n in range(400)
    ]
    metrics_df = measure_quality(documents(spark, rows))
    assert_rows_equal(metrics_df.select(BASE_COLUMNS), reference_counts(rows))
    assert not uses_python_worker(metrics_df)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (40, 1000), (7, 7), (25_000, 500_000)]
    cdf_col = binomial_cdf(col("k"), col("n"), 0.05)
    cdf_df = create_local_df(spark, cases, "k long, n long").select(cdf_col)
    *actual, large_n_cdf = [probability for (probability,) in cdf_df.collect()]
    exact_ratios = [
        (sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases[:-1]
    ]
    assert actual == pytest.approx(
        [float(Fraction(*ratio)) for ratio in exact_ratios], rel=1e-9
    )
    assert large_n_cdf == pytest.approx(0.5017, abs=2e-4)


def test_more_strata_require_more_labels(spark):
    # 0.95 ** 59 is just under 0.05, and 0.95 ** 72 just under half of that.
    assert (
        calibrate_test_cutoffs(spark, [("a", 0.1, 1)] * 58 + [("a", 0.1, None)]) == {}
    )
    assert calibrate_test_cutoffs(spark, [("a", 0.1, 1)] * 59) == {"a": 1.0}
    assert calibrate_test_cutoffs(
        spark, [("a", 0.1, 1)] * 71 + [(None, 0.1, 1)] * 72
    ) == {None: 1.0}


def test_cutoffs_bound_false_rejection_rate_when_classes_overlap(spark):
    rng = random.Random(0)
    scales = {f"s{n}": 1 + n / 4 for n in range(20)}
    rows = [
        (stratum, scale * rng.uniform(0.5 * (1 - label), 2 - label), label)
        for stratum, scale in scales.items()
        for label in [1] * 500 + [0] * 1000
    ]
    cutoffs = calibrate_test_cutoffs(spark, rows, risk=0.2)
    false_rejection_rates = [
        1 - cutoffs[stratum] / scale for stratum, scale in scales.items()
    ]
    assert 0.05 < max(false_rejection_rates) <= 0.2


def test_quality_filter_agrees_with_held_out_labels(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    docs_df = (
        queries.read_table(spark, large_dir)
        .join(labels_df, "doc_id", "left_semi")
        .repartition(8)
    )
    result_df = evaluate_quality(docs_df, labels_df.filter(~queries.held_out())).filter(
        "NOT base_failed"
    )
    held_out_df = result_df.join(labels_df.filter(queries.held_out()), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark, odd_docs):
    labels_df = create_local_df(
        spark, [(1, 1), (1, 0), (None, 1), (3, None), (99, 0), (2, 1)], LABELS_SCHEMA
    )
    result_df = evaluate_quality(odd_docs, labels_df)
    assert_rows_equal(result_df.select(BASE_COLUMNS), reference_counts(EDGE_CASE_ROWS))
    assert all(row.kept is (not row.base_failed) for row in result_df.collect())


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        evaluate_quality(no_docs, create_local_df(spark, [], LABELS_SCHEMA)).collect()
        == []
    )
