"""Exact frequent-pair mining and set similarity joins that avoid enumerating all overlapping pairs."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockflow.functions.values import zero_if_null
from stockflow.operators.frames import union_all
from stockflow.operators.ordered import top_n_per_group
from stockflow.operators.skew import join_summary, tile_side_length, tiled_join
from stockflow.sources.scratch import materialize

# Sets of up to this many words are matched on multi-word signatures; see `_build_signatures`.
_MAX_SHORT_SET_SIZE = 16
_WORDS_PER_SIGNATURE = 3


def find_frequent_pairs(memberships: DataFrame, minimum: int) -> DataFrame:
    """Return item pairs ``a < b`` in at least ``minimum`` baskets, with the count as ``together``.

    ``memberships`` holds distinct rows of ``basket`` and ``item``. Infrequent items are dropped
    first. A qualifying pair must share a basket outside either item's ``minimum - 1`` largest ones.
    Any of those that are oversized are therefore skipped during candidate generation and only used
    to complete the counts of pairs found in other baskets.
    """
    frequent_items = memberships.groupBy("item").count().filter(col("count") >= minimum)
    filtered = materialize(
        join_summary(memberships, frequent_items, ["item"], "left_semi")
    )
    large_baskets = (
        filtered.groupBy("basket")
        .count()
        .filter(col("count") > tile_side_length(filtered))
    )
    if large_baskets.isEmpty():
        return _count_pairs(filtered).filter(col("together") >= minimum)

    largest_first = [desc("count"), "basket"]
    large_basket_items = join_summary(filtered, large_baskets, ["basket"])
    ranked = top_n_per_group(
        large_basket_items, ["item"], largest_first, minimum - 1, "rank"
    )
    deferred = materialize(ranked.select("basket", "item"))
    candidates = materialize(
        _count_pairs(filtered.join(deferred, ["basket", "item"], "left_anti"))
    )
    deferred_matches = union_all(
        candidates.join(deferred.withColumnRenamed("item", side), side).join(
            filtered.withColumnRenamed("item", other_side),
            ["basket", other_side],
            "left_semi",
        )
        for side, other_side in ("ab", "ba")
    )
    deferred_counts = deferred_matches.groupBy("a", "b").agg(
        count_distinct("basket").alias("extra")
    )
    support = col("together") + zero_if_null("extra")
    pair_counts = candidates.join(deferred_counts, ["a", "b"], "left").select(
        "a", "b", support.alias("together")
    )
    return pair_counts.filter(col("together") >= minimum)


def _count_pairs(memberships: DataFrame) -> DataFrame:
    left, right = (memberships.withColumnRenamed("item", side) for side in "ab")
    pairs = tiled_join(left, right, ["basket"]).filter(col("a") < col("b"))
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all id pairs ``a < b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` has a unique ``id`` and ``words``, an array of at least ``min_size`` distinct words.
    With words sorted by ascending frequency, the first words that two similar sets share must fall
    within a short prefix of both (prefix filtering; Xiao et al., "Efficient similarity joins for
    near duplicate detection", 2008). Only sets with overlapping prefixes are compared, so common
    words generate no candidates and there are no false negatives.
    """
    sorted_sets = materialize(_sort_words_by_frequency(sets))
    signature_width = min(_WORDS_PER_SIGNATURE, math.ceil(threshold * min_size))
    max_partner_size = math.floor(_MAX_SHORT_SET_SIZE / threshold)

    def explode_signatures(
        side: str, min_overlap: Fraction, max_short_size: int
    ) -> DataFrame:
        signature = explode(
            _build_signatures(min_overlap, signature_width, max_short_size)
        ).alias("signature")
        size = F.size("words").alias(f"{side}_size")
        return sorted_sets.select(col("id").alias(side), size, signature)

    # The smaller set of a pair must share a higher fraction of its words than the larger one.
    small_signatures = explode_signatures(
        "small", 2 * threshold / (1 + threshold), _MAX_SHORT_SET_SIZE
    )
    large_signatures = explode_signatures("large", threshold, max_partner_size)
    small_size = col("small_size")
    large_size = col("large_size")
    is_canonical_order = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    candidates = (
        tiled_join(large_signatures, small_signatures, ["signature"])
        .filter(
            is_canonical_order & _meets_threshold(small_size, large_size, threshold)
        )
        .select("small", "large")
        .distinct()
    )

    overlaps = (
        candidates.join(sorted_sets.toDF("small", "small_words"), "small")
        .join(sorted_sets.toDF("large", "large_words"), "large")
        .withColumn("shared", F.size(array_intersect("small_words", "large_words")))
        .withColumn(
            "either", F.size("small_words") + F.size("large_words") - col("shared")
        )
    )
    return overlaps.filter(
        _meets_threshold(col("shared"), col("either"), threshold)
    ).select(
        least("small", "large").alias("a"),
        greatest("small", "large").alias("b"),
        (col("shared") / col("either")).alias("similarity"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    words = sets.select("id", explode("words").alias("word"))
    with_frequency = join_summary(words, words.groupBy("word").count(), ["word"])
    sorted_words = sort_array(collect_list(struct("count", "word")))
    return with_frequency.groupBy("id").agg(sorted_words["word"].alias("words"))


def _build_signatures(
    min_overlap: Fraction, signature_width: int, max_short_size: int
) -> Column:
    """Return prefix hashes, at least one shared with any set having ``min_overlap`` of the words.

    A single word is not selective enough for a short set, so sets of up to ``max_short_size`` words
    get a signature for every combination of ``signature_width`` words that could be the first
    shared ones. Long sets would have too many combinations, so they get one signature for each word
    that could be the first shared one.
    """
    words = col("words")
    size = F.size("words")
    unshared_fraction = 1 - min_overlap
    max_unshared = floor(
        size * unshared_fraction.numerator / unshared_fraction.denominator
    ).cast("int")
    index_combos = itertools.combinations(
        range(math.floor(max_short_size * unshared_fraction) + signature_width),
        signature_width,
    )
    prefix_combos = F.filter(
        lit([list(combo) for combo in index_combos]),
        lambda combo: (size <= max_short_size)
        & (combo[signature_width - 1] < max_unshared + signature_width),
    )
    combo_hashes = transform(
        prefix_combos,
        lambda combo: xxhash64(transform(combo, lambda index: get(words, index))),
    )
    prefix = F.slice(
        words, 1, when(size > _MAX_SHORT_SET_SIZE, max_unshared + 1).otherwise(0)
    )
    return concat(combo_hashes, transform(prefix, lambda word: xxhash64(word)))
