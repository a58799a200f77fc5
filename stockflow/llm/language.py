"""Language identification: predict the language whose PPM model encodes a text in the fewest bits.

Texts are ASCII-lowercased for both training and scoring, so that all-caps text is still recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stockflow.llm import ppm
from stockflow.llm.batches import batch_by_size, iter_utf8_texts
from stockflow.llm.columns import sanitize_utf8, text_or_empty
from stockflow.operators.frames import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# A text that no model can compress below its raw size is treated as an unknown language.
MAX_BITS_PER_BYTE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, sorted by language name."""

    order: int
    trees: dict[str, list[ppm.TreeLevel]]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each full text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in ppm.iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(unique_ngrams)
            ngram_bits = np.empty(len(unique_ngrams))
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for lang_index, tree in enumerate(self.trees.values()):
                ngram_bits[sort_order] = ppm.code_lengths(
                    tree, unique_ngrams[sort_order]
                )
                bits[nonempty_rows, lang_index] += np.add.reduceat(
                    ngram_bits[indices], offsets[nonempty_rows]
                )
        return bits


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_documents: int = 4000,
    max_grams: int | None = None,
) -> LanguageModel:
    """Train PPM models with contexts of up to ``order`` bytes from ``text`` and ``lang``.

    Each language is trained on a deduplicated hash sample of about ``sample_documents`` full texts.
    Rows with a null label or no letters are ignored.

    By default the model keeps every n-gram in the sample. To shrink the model sent to executors,
    ``max_grams`` caps the number of highest-order n-grams, keeping those with the highest relative
    frequency in their language. Lower-order counts and context weights are computed before pruning.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for texts in _iter_lowercase_batches(lang_texts):
                    for window, _ in ppm.iter_ngram_windows(texts, order):
                        ngrams, counts = np.unique(window, return_counts=True)
                        langs = pa.repeat(lang, len(ngrams))
                        yield pa.record_batch(
                            {"lang": langs, "gram": ngrams, "n": counts}
                        )

    sample_df = _sample_per_language(labelled_df, sample_documents)
    partial_counts = sample_df.mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts_table = counts.toArrow()

    def build_tree(lang: str) -> list[ppm.TreeLevel]:
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], lang))
        return ppm.build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )

    languages = sorted(counts_table["lang"].unique().to_pylist())
    trees = {lang: build_tree(lang) for lang in languages}
    if max_grams is not None and len(counts_table) > max_grams:
        trees = _prune_trees(trees, max_grams)
    return LanguageModel(order, trees)


def _prune_trees(
    trees: dict[str, list[ppm.TreeLevel]], max_grams: int
) -> dict[str, list[ppm.TreeLevel]]:
    frequencies = [tree[-1].counts / tree[-1].counts.sum() for tree in trees.values()]
    end_offsets = np.cumsum([len(lang_frequencies) for lang_frequencies in frequencies])
    keep_mask = np.zeros(end_offsets[-1], bool)
    keep_mask[np.argsort(-np.concatenate(frequencies), kind="stable")[:max_grams]] = (
        True
    )
    masks_by_language = zip(trees, np.split(keep_mask, end_offsets[:-1]), strict=True)
    return {lang: ppm.prune(trees[lang], mask) for lang, mask in masks_by_language}


def _iter_lowercase_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    return batch_by_size(map(bytes.lower, iter_utf8_texts(texts)))


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    rows = labelled_df.select(col("lang").cast("string").alias("lang"), "text").dropna(
        subset="lang"
    )
    lang_counts = rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_counts_df = create_local_df(
        rows.sparkSession, lang_counts, "lang string, n long"
    )
    joined_df = rows.join(broadcast(lang_counts_df), "lang")
    is_sampled = pmod(xxhash64("text"), "n") < sample_size
    return (
        joined_df.filter(is_sampled & has_letter())
        .select("lang", sanitize_utf8())
        .distinct()
    )


def has_letter() -> Column:
    """Return whether the ``text`` column contains a Unicode letter."""
    return text_or_empty().rlike(r"\p{L}")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and the text's ``bits_per_byte``.

    The score is the posterior probability under a uniform prior over the known languages. It can be
    high even for text in an unknown language; use ``bits_per_byte`` to detect that case.

    Predictions use the full ``text`` and no other column. Null text, text with no letters, and any
    text under an empty model get ``und``, score 0 and null ``bits_per_byte``. Ties are broken by
    language name. Every row is scored independently, including duplicates. Other columns pass
    through, and existing columns with these three names are overwritten.
    """
    languages = list(model.trees)
    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "bits_per_byte": lit(None).cast("double"),
    }
    if not languages:
        return docs.withColumns(defaults)
    output_cols = list(defaults)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        bits = np.concatenate(
            [model.code_lengths(batch) for batch in _iter_lowercase_batches(texts)]
        )
        pa.default_memory_pool().release_unused()
        scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        best_langs = pa.array(languages).take(bits.argmin(axis=1))
        bits_per_byte = bits.min(axis=1) / np.maximum(
            pc.binary_length(texts).fill_null(0).to_numpy(), 1
        )
        return pa.StructArray.from_arrays(
            [best_langs, pa.array(scores), pa.array(bits_per_byte)], output_cols
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    predicted_df = docs.withColumn(
        "lang_pred", predict.asNondeterministic()(sanitize_utf8())
    )
    prediction = when(has_letter(), col("lang_pred"))
    return predicted_df.withColumns(
        {name: coalesce(prediction[name], defaults[name]) for name in output_cols}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Return, unchanged, the rows whose prediction meets ``min_score`` and ``max_bits_per_byte``.

    An empty model cannot score texts, so it only drops those with no letters.
    """
    if not model.trees:
        return docs.filter(has_letter())
    scored_df = identify_language(
        docs.select(struct("*").alias("record"), "text"), model
    )
    meets_thresholds = (col("bits_per_byte") <= max_bits_per_byte) & (
        col("score") >= min_score
    )
    return scored_df.filter(meets_thresholds).select("record.*")
