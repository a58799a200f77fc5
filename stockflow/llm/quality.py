"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each rule is a ratio, such as symbols per word, with a nominal limit. A document's severity is its
largest ratio relative to the limit, and it is rejected if that exceeds its stratum's cutoff.
Cutoffs are chosen by hypothesis testing (Angelopoulos et al., "Learn then Test", 2021): a candidate
is certified if an exact binomial test on labelled good documents shows that its false rejection
rate is within tolerance. Each stratum uses fixed-sequence testing from the most lenient candidate,
and a Bonferroni correction across strata makes all guarantees hold simultaneously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stockflow.functions.values import bind_once
from stockflow.llm.columns import WORD_PATTERN, text_or_empty, words
from stockflow.operators.skew import join_null_safe
from stockflow.sources.scratch import materialize

# Fixed thresholds for the base rules; calibration never relaxes them.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Rule name -> (numerator column, denominator column, nominal limit of the ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "exclamations": ("n_exclamations", "n_words", 0.2),
    "stutter": ("n_stutters", "n_words", 0.15),
    "long_words": ("word_chars", "n_words", 10.0),
}
# Candidate cutoffs range from 0.5 to 32 times the nominal limits.
CANDIDATE_CUTOFFS = [2 ** (step / 4) for step in range(-4, 21)]

_TERMS_PER_BLOCK = 10_000


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return :func:`measure_quality` with each row's stratum ``cutoff`` and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for a random sample of the documents.
    If a stratum has too few labels to certify a cutoff, it is null and only the base rules apply.
    """
    metrics = materialize(measure_quality(docs, stratum))
    cutoffs = materialize(
        calibrate_cutoffs(metrics, labels, max_false_rejection, error_probability)
    )
    joined = join_null_safe(
        metrics, cutoffs.select("stratum", "cutoff"), ["stratum"], "left"
    )
    within_cutoff = isnull("cutoff") | (col("severity") <= col("cutoff"))
    return joined.withColumn("kept", ~col("base_failed") & within_cutoff)


def measure_quality(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, rule counts, ``base_failed``, ``severity`` and ``worst_rule``.

    Texts are never truncated. Null text is treated as empty and fails the base rules. Null strata
    form their own group. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input gives empty output. Ties for ``worst_rule`` go to the alphabetically last rule.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def word_counts(tokens: Column) -> Column:
        adjacent_repeats = F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        return struct(
            size(tokens).alias("n_words"),
            length(array_join(tokens, "")).alias("word_chars"),
            _count_repeated_words(tokens).alias("n_repeat_words"),
            size(adjacent_repeats).alias("n_stutters"),
        )

    def line_counts(lines: Column) -> Column:
        n_duplicates = size(lines) - size(array_distinct(lines))
        return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        bind_once(words(text), word_counts).alias("words"),
        bind_once(lines, line_counts).alias("lines"),
        count_matches("[#*$%&|<>]").alias("n_symbols"),
        count_matches(r"\p{Lu}").alias("n_capitals"),
        count_matches("!").alias("n_exclamations"),
    ).select("*", "words.*", "lines.*")
    count_cols = [name for name in counts.columns[2:] if name not in ("words", "lines")]
    counts = counts.select(
        "doc_id", "stratum", *(col(name).cast("long") for name in count_cols)
    )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    worst = greatest(*(_rule_severity(rule) for rule in RULES))
    return counts.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "severity": worst["severity"],
            "worst_rule": worst["rule"],
        }
    )


def _rule_severity(rule: str) -> Column:
    numerator, denominator, limit = RULES[rule]
    ratio = col(numerator) / greatest(denominator, lit(1))
    return struct((ratio / limit).alias("severity"), lit(rule).alias("rule"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    Most texts take the fast path, where all n-gram hashes are distinct. Otherwise the n-grams are
    sorted so that duplicates are adjacent, then compared as strings.
    """
    starts = sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    def to_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", ngram_at(start)).alias("text"), start.alias("start")
        )

    def find_duplicates(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(entries, i - 1)["text"], get(entries, i + 1)["text"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(tokens) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(transform(starts, to_entry)), find_duplicates),
                count_covered,
            )
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Select a ``cutoff`` for each ``stratum`` that has a certified one, with its test statistics.

    With probability at least 1 - ``error_probability``, no stratum's cutoff rejects more than
    ``max_false_rejection`` of the good documents that pass the base rules. The certified cutoff
    that misclassifies the fewest labelled documents is selected; ties prefer cutoffs at or above
    the nominal limits, then the closest to them. Null labels are ignored. Each id counts once, and
    is good only if all its labels are good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1), error_probability in (0, 0.5)"
        )
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    metrics_by_doc = metrics.filter("NOT base_failed").groupBy("doc_id", "stratum")
    holdout = metrics_by_doc.agg(F.max("severity").alias("severity")).join(
        labels_by_doc.agg((F.min("quality") > 0).alias("good")), "doc_id"
    )
    is_rejected = col("severity") > col("cutoff")
    is_good = col("good")
    candidates = materialize(
        holdout.withColumn("cutoff", explode(lit(CANDIDATE_CUTOFFS)))
        .groupBy("stratum", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    num_strata = max(1, candidates.count() // len(CANDIDATE_CUTOFFS))

    # Above the expected number of rejections the p-value exceeds 0.5, so the CDF can be skipped.
    above_expected = col("good_rejected") > col("n_good") * max_false_rejection
    tail_prob = binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection)
    by_cutoff_desc = Window.partitionBy("stratum").orderBy(desc("cutoff"))
    certified = (
        candidates.withColumn("p_value", when(above_expected, 1.0).otherwise(tail_prob))
        .withColumn("p_value", F.max("p_value").over(by_cutoff_desc))
        .filter(col("p_value") <= error_probability / num_strata)
    )
    errors = col("good_rejected") + col("bad_kept")
    sort_key = struct(errors, col("cutoff") < 1, F.abs(log("cutoff")))
    best = certified.groupBy("stratum").agg(
        min_by(struct("*"), sort_key).alias("trial")
    )
    return best.select("trial.*")


def binomial_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Return the exact binomial probability P(X <= ``successes``), summing terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k * prob / (1 - prob))
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    def add_block(acc: Column, start: Column) -> Column:
        k_values = sequence(start, least(start + _TERMS_PER_BLOCK - 1, successes))
        return aggregate(F.filter(k_values, lambda k: k > 0), acc, add_term)

    log_p0 = trials * log1p(lit(-prob))
    block_starts = sequence(lit(0), successes, lit(_TERMS_PER_BLOCK))
    log_sum = aggregate(
        block_starts, struct(log_p0.alias("term"), log_p0.alias("total")), add_block
    )
    return exp(log_sum["total"])
