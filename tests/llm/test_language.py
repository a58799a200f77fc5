import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from stockflow.llm import ppm, queries
from stockflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

TRAINING_TEXTS = [generate_text(seed, 40, "de").encode() for seed in range(3)]


def tree_of(texts, order):
    ngrams = np.concatenate(
        [window for window, _ in ppm.iter_ngram_windows(texts, order)]
    )
    return ppm.build_context_tree(*np.unique(ngrams, return_counts=True), order)


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits byte by byte, using PPM-C with exclusion."""

    def iter_contexts(data):
        padded = b"\xff" * order + data
        for i, byte in enumerate(data):
            yield byte, [padded[i + offset : i + order] for offset in range(order + 1)]

    symbol_counts = defaultdict(Counter)
    for byte, contexts in (
        step for data in training_texts for step in iter_contexts(data)
    ):
        for context in contexts:
            symbol_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: n
                for symbol, n in symbol_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits -= math.log2(candidates.get(byte, len(candidates)) / total)
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_across_windows(monkeypatch, order):
    monkeypatch.setattr(ppm, "WORKING_BYTES", 37)
    texts = [
        b"",
        generate_text(9, 50, "de").encode(),
        b"",
        generate_text(9, 30).encode(),
        "\x00日".encode(),
        b"",
    ]
    actual = LanguageModel(order, {"de": tree_of(TRAINING_TEXTS, order)}).code_lengths(
        texts
    )[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(TRAINING_TEXTS, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"sch", b"xch", b"xyz", b"\xff\xff\xff"])
def test_conditional_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(
        -ppm.code_lengths(tree_of(TRAINING_TEXTS, 3), ngrams)
    ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir)}
    rows = queries.predict_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    labels = {
        n: "leaked" if crc32(str(n).encode()) % 4 == 2 else "en" for n in range(20)
    }
    docs_df = documents(
        spark, [(n, generate_text(n, 30), label, "web") for n, label in labels.items()]
    )
    assert "leaked" in labels.values() and list(
        queries.train_language_model(docs_df).trees
    ) == ["en"]


def test_model_size_respects_max_grams(odd_docs):
    model = fit_language_model(odd_docs, max_grams=300)
    assert sum(len(tree[-1].grams) for tree in model.trees.values()) == 300


def test_learns_all_ngrams_of_high_cardinality_sample(spark):
    # Synthetic random letters produce over half a million distinct n-grams.
    letters = np.random.default_rng(0).integers(97, 123, (2, 300_000), np.uint8)
    texts = {"aa": letters[0].tobytes(), "bb": letters[1].tobytes()}
    model = fit_language_model(
        documents(spark, [(1, texts[lang].decode(), lang, "web") for lang in texts])
    )
    full_model = LanguageModel(
        4, {lang: tree_of([text], 4) for lang, text in texts.items()}
    )
    sizes = [
        sum(len(tree[-1].grams) for tree in lm.trees.values())
        for lm in (model, full_model)
    ]
    assert sizes[0] == sizes[1] > 500_000
    encoded_texts = list(texts.values())
    assert model.code_lengths(encoded_texts) == pytest.approx(
        full_model.code_lengths(encoded_texts)
    )


@pytest.mark.parametrize("max_grams", [0, 50])
def test_pruning_preserves_lower_orders_and_retained_code_lengths(spark, max_grams):
    docs_df = documents(
        spark, [(1, text.decode(), "de", "web") for text in TRAINING_TEXTS]
    )
    tree = fit_language_model(docs_df, max_grams=max_grams).trees["de"]
    full_tree = tree_of(TRAINING_TEXTS, 4)
    assert [list(level.counts) for level in tree[:-1]] == [
        list(level.counts) for level in full_tree[:-1]
    ]
    retained_ngrams = tree[-1].grams
    assert ppm.code_lengths(tree, retained_ngrams) == pytest.approx(
        ppm.code_lengths(full_tree, retained_ngrams)
    )
    for context in full_tree[-1].contexts:
        bits = ppm.code_lengths(tree, (context << 8) + np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_tie_predicts_first_language_and_fails_score_filter(spark):
    model = LanguageModel(
        2, dict.fromkeys(["aa", "bb", "cc"], tree_of(TRAINING_TEXTS, 2))
    )
    docs_df = documents(spark, [(1, "sch")])
    assert_rows_equal(
        identify_language(docs_df, model).select("lang_pred", "score"), [("aa", 1 / 3)]
    )
    assert filter_by_language_score(docs_df, model).isEmpty()


def test_filter_drops_unknown_scripts_and_gibberish_but_keeps_uppercase_and_quotes(
    spark,
):
    training_rows = [
        (n, generate_text(n, 300, lang), lang, "web")
        for n in range(8)
        for lang in ("en", "de")
    ]
    model = fit_language_model(documents(spark, training_rows))
    known_texts = [
        generate_text(20, 50),
        generate_text(21, 50, "de").upper(),
        generate_text(22, 50) + " 日本語",
    ]
    # Both texts are synthetic test data.
    unknown_texts = ["съешь ещё этих мягких булок " * 5, "Xq9+Jy7/Qx0=Zj4;Yq2_Kx8" * 5]
    docs_df = documents(spark, list(enumerate(known_texts + unknown_texts)))
    rows = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:3]] == ["en", "de", "en"]
    encoded_texts = [row.text.encode().lower() for row in rows]
    bits_per_byte = model.code_lengths(encoded_texts).min(axis=1) / list(
        map(len, encoded_texts)
    )
    assert [row.bits_per_byte for row in rows] == pytest.approx(bits_per_byte)
    assert sorted(
        row.text for row in filter_by_language_score(docs_df, model).collect()
    ) == sorted(known_texts)


def test_only_edge_case_rows_without_letters_are_undetermined(odd_docs):
    model = fit_language_model(odd_docs)
    rows = identify_language(odd_docs, model).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row.text or ""))]
    assert all(row.lang_pred == row.lang for row in rows_with_letters if row.lang)
    assert {
        (row.lang_pred, row.score) for row in rows if row not in rows_with_letters
    } == {("und", 0.0)}
    filtered_rows = filter_by_language_score(odd_docs, model).collect()
    assert Counter(row[:4] for row in filtered_rows) == Counter(
        row[:4] for row in rows_with_letters
    )
    assert {row.score for row in filtered_rows} == {"extra"}


def test_empty_model_predicts_undetermined_and_keeps_all_prose(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert identify_language(no_docs, model).collect() == []
    assert_rows_equal(
        identify_language(odd_docs, model).select("lang_pred").distinct(), [("und",)]
    )
    assert filter_by_language_score(odd_docs, model).count() == 9
