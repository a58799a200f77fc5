"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, each sentence is normalized and mapped to the IDs of the known license
sentences it contains, and ordered rules are matched against the resulting sequence. Everything is a
row-level column expression, so the scan needs no shuffle or Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from stockflow.functions.values import bind_once
from stockflow.llm import license_catalog as catalog
from stockflow.llm.columns import text_or_empty

UNKNOWN = "unknown"

# Split on a period (except in the abbreviation "v.") or a line with no words. A single line break
# is not a sentence boundary, because license texts are hard-wrapped.
_SENTENCE_END_PATTERN = r"\.(?<!\bv\.)\s|\n[^\n\p{L}\p{N}]*+\n"
# A license tag occupies a whole line, with or without a trailing period.
_TAG_LINE_PATTERN = r"(?m)^[^\n\p{L}]*+((?:spdx-license-identifier|licen[cs]e):.*)$"
_SPDX_TAG = "spdx-license-identifier:"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``terms`` and ``sentences`` for each input row.

    ``sentences`` holds the IDs of the license sentences in the full text, in order. ``licenses``
    holds the sorted names of all matched licenses, and ``terms`` is their most restrictive
    category, even if an SPDX tag offers a choice. If no license matches, ``terms`` is ``unknown``
    when the text appears to name an unrecognized license, and ``none`` otherwise, including for
    null or empty text.

    Duplicate rows and null IDs are preserved, and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    classification = bind_once(
        extract_sentence_ids(text_or_empty()), _classify_licenses
    )
    return docs.select("doc_id", inline(array(classification)))


def extract_sentence_ids(text: Column) -> Column:
    """Return the IDs of the license sentences in ``text``, in order of appearance."""

    def extract_ids(lowered: Column) -> Column:
        sentences = split(
            regexp_replace(lowered, _TAG_LINE_PATTERN, "\n\n$1\n\n"),
            _SENTENCE_END_PATTERN,
        )
        candidates = flatten(
            transform(F.filter(sentences, _has_license_keyword), _expand_spdx_tag)
        )
        matches = transform(
            candidates,
            lambda x: bind_once(_normalize_sentence(x), _match_known_sentences),
        )
        return when(_has_license_keyword(lowered), flatten(matches)).otherwise(array())

    return bind_once(lower(text), extract_ids)


def _has_license_keyword(lowered: Column) -> Column:
    has_keyword = greatest(
        *(lowered.contains(keyword) for keyword in catalog.LICENSE_KEYWORDS)
    )
    return has_keyword | lowered.rlike(catalog.CC_MARK_PATTERN)


def _expand_spdx_tag(sentence: Column) -> Column:
    """Split an SPDX expression into one tag per license; wrap any other sentence in an array."""
    expanded = replace(sentence, lit("+"), lit("-or-later"))
    tags = split(regexp_replace(expanded, r"\s(?:or|and)\s", f"\n{_SPDX_TAG} "), "\n")
    return when(sentence.rlike(rf"^\s*+{_SPDX_TAG}"), tags).otherwise(array(sentence))


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(sentence, catalog.SEPARATOR_PATTERN, " "))
    return replace(cleaned, lit("licence"), lit("license"))


def _match_known_sentences(sentence: Column) -> Column:
    """Return the IDs of the known patterns in a sentence, ordered by match position.

    One sentence can contain several matches, because list items often lack periods.
    """
    sentence_ids = lit(list(catalog.SENTENCE_PATTERNS))
    starts = array(
        *(
            when(sentence.rlike(regex), regexp_instr(sentence, lit(regex)))
            for regex in (
                rf"\b(?:{pattern})\b" for pattern in catalog.SENTENCE_PATTERNS.values()
            )
        )
    )

    def order_matches(starts: Column) -> Column:
        sorted_starts = sort_array(array_distinct(array_compact(starts)))
        matched_ids = transform(
            sorted_starts, lambda start: sentence_ids[array_position(starts, start) - 1]
        )
        is_unknown = (size(sorted_starts) == 0) & sentence.rlike(
            catalog.UNKNOWN_LICENSE_PATTERN
        )
        return when(is_unknown, array(lit(UNKNOWN))).otherwise(matched_ids)

    return bind_once(starts, order_matches)


def _classify_licenses(sentences: Column) -> Column:
    sequence = concat(lit("<"), array_join(sentences, "><"), lit(">"))
    rules = [*catalog.RULES, catalog.FALLBACK_RULE]
    patterns = lit([_build_sequence_pattern(rule) for rule in rules])

    def apply_rule(state: Column, rule_index: Column) -> Column:
        is_applicable = (rule_index < len(catalog.RULES)) | (
            size(state["matched"]) == 0
        )
        next_state = struct(
            regexp_replace(state["rest"], patterns[rule_index], lit("<>")).alias(
                "rest"
            ),
            array_append(state["matched"], rule_index).alias("matched"),
        )
        return when(
            is_applicable & rlike(state["rest"], patterns[rule_index]), next_state
        ).otherwise(state)

    def build_result(matched: Column) -> Column:
        names = lit([rule.license for rule in rules])
        ranks = lit([catalog.LICENSE_CATEGORIES.index(rule.terms) for rule in rules])
        strictest_rank = array_max(transform(matched, lambda i: ranks[i]))
        licenses = sort_array(array_distinct(transform(matched, lambda i: names[i])))
        default_terms = when(array_contains(sentences, UNKNOWN), UNKNOWN).otherwise(
            "none"
        )
        terms = coalesce(
            get(lit(catalog.LICENSE_CATEGORIES), strictest_rank), default_terms
        ).alias("terms")
        return struct(licenses.alias("licenses"), terms, sentences.alias("sentences"))

    no_matches = array().cast("array<int>")
    initial_state = struct(sequence.alias("rest"), no_matches.alias("matched"))
    matched = aggregate(
        F.sequence(lit(0), lit(len(rules) - 1)), initial_state, apply_rule
    )["matched"]
    return bind_once(
        when(size(sentences) > 0, matched).otherwise(no_matches), build_result
    )


def _build_sequence_pattern(rule: catalog.LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )
