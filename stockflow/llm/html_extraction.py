"""Main-text extraction using a wrapper (page template) inferred per host from all of its pages.

Each task first pre-aggregates its pages by host and shape. A host's shapes are then split into
buckets and aligned sequentially within each, and the resulting wrappers are merged level by level.
No single task processes all of a large host, and the alignment order depends only on the shapes.

Wrapper size is unbounded. The only elements pruned are those whose name occurs on a single page
across the whole host, such as headings with a unique id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
)

from stockflow.llm import wrappers
from stockflow.llm.columns import sanitize_utf8
from stockflow.llm.html_pages import parse_page
from stockflow.llm.main_text import extract_article_text
from stockflow.llm.wrappers import Term
from stockflow.operators.skew import join_summary
from stockflow.sources.scratch import materialize

# Number of buckets per host at each merge level.
MERGE_BUCKET_COUNTS = (4096, 64, 1)

_PARTIAL_WRAPPER_SCHEMA = "host string, key long, wrapper string"
# A task flushes its buffered wrappers once their shapes exceed this many characters.
_MAX_BUFFERED_CHARS = 1 << 20
_MAX_BUFFERED_WRAPPERS = 64
_ROWS_PER_BATCH = 256


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or an empty string if the URL is null or has no host."""
    host = regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return lower(coalesce(host, lit("")))


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and each full page's article ``text``, one block per line.

    Wrappers are inferred from ``pages`` unless ``host_wrappers`` from an earlier crawl is given.
    A page with no wrapper, or the only page on its host, is extracted using its own markup alone.
    Null, empty or text-free HTML yields an empty string, and pages without a host share one
    wrapper. Duplicate rows and rows with null ids are preserved, other columns are ignored, and
    empty input produces empty output.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        cache: dict[str, Term] = {}
        texts = []
        for html, wrapper in zip(htmls, serialized_wrappers, strict=True):
            page = parse_page(html.as_py())
            terms = wrappers.wrapper_of(page)
            if wrapper_json := wrapper.as_py():
                if wrapper_json not in cache:
                    cache = cache if len(cache) < _MAX_BUFFERED_WRAPPERS else {}
                    cache[wrapper_json] = wrappers.from_json(wrapper_json)
                wrappers.annotate_from_wrapper(terms, cache[wrapper_json])
            texts.append(extract_article_text(page, terms))
        return pa.array(texts, pa.string())

    if host_wrappers is None:
        host_wrappers = materialize(infer_wrappers(pages))
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host(col("url")).alias("host")
    )
    joined_df = join_summary(
        pages_with_host, host_wrappers.select("host", "wrapper"), ["host"], "left"
    )
    return joined_df.select(
        "page_id", "url", extract(sanitize_utf8("html"), "wrapper").alias("text")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper`` as JSON (see :func:`wrappers.from_json`)."""
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), sanitize_utf8("html")
    )
    shapes = pages_with_host.mapInArrow(
        lambda batches: _to_record_batches(_merge_by_shape(batches)),
        _PARTIAL_WRAPPER_SCHEMA,
    )
    partial_wrappers = _drop_singleton_terms(materialize(shapes))
    for num_buckets in MERGE_BUCKET_COUNTS:
        bucketed_df = partial_wrappers.withColumn(
            "share", pmod("key", lit(num_buckets))
        )
        sorted_df = bucketed_df.repartition("host", "share").sortWithinPartitions(
            "host", "share", "key"
        )
        partial_wrappers = sorted_df.mapInArrow(
            lambda batches: _to_record_batches(_merge_by_bucket(batches)),
            _PARTIAL_WRAPPER_SCHEMA,
        )
    return partial_wrappers.select("host", "wrapper")


def _merge_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Term]]:
    buffer: dict[tuple[str, int], Term] = {}
    buffered_chars = 0
    for host, html in _iter_rows(batches, "host", "html"):
        sample = wrappers.wrapper_of(parse_page(html))
        shape = wrappers.shape(sample)
        existing = buffer.setdefault(
            (host, xxhash.xxh64_intdigest(shape.encode()) >> 1), sample
        )
        if existing is not sample:
            wrappers.generalise_wrapper(existing, sample)
            continue
        for term in sample.walk():
            term.blocks = []
        buffered_chars += len(shape)
        if buffered_chars > _MAX_BUFFERED_CHARS:
            yield from ((*key, wrapper) for key, wrapper in buffer.items())
            buffer, buffered_chars = {}, 0
    yield from ((*key, wrapper) for key, wrapper in buffer.items())


def _drop_singleton_terms(shapes: DataFrame) -> DataFrame:
    """Prune named elements that occur on only one page of their host."""

    @arrow_udf("pages long, labels array<string>")
    def extract_labels(serialized_wrappers: pa.Array) -> pa.Array:
        page_counts, labels = [], []
        for wrapper_json in serialized_wrappers:
            wrapper = wrappers.from_json(wrapper_json.as_py())
            page_counts.append(wrapper.pages)
            labels.append(
                sorted({term.label() for term in wrapper.walk() if term.name})
            )
        fields = [
            pa.array(page_counts, pa.int64()),
            pa.array(labels, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(fields, ["pages", "labels"])

    def prune_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, Term]]:
        for host, key, wrapper_json, labels in _iter_rows(
            batches, "host", "key", "wrapper", "lone"
        ):
            wrapper = wrappers.from_json(wrapper_json)
            if labels:
                wrappers.prune_unique_terms(wrapper, set(labels))
            yield host, key, wrapper

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    shapes_with_labels = shapes.withColumn(
        "named", extract_labels.asNondeterministic()("wrapper")
    )
    exploded_df = shapes_with_labels.select(
        "host", "key", "named.pages", explode("named.labels").alias("label")
    )
    label_counts = exploded_df.groupBy("host", "label").agg(
        F.sum("pages").alias("n"), F.min("key").alias("key")
    )
    singleton_labels = (
        label_counts.filter("n = 1")
        .groupBy("host", "key")
        .agg(collect_list("label").alias("lone"))
    )
    joined_df = shapes.join(singleton_labels, ["host", "key"], "left")
    return joined_df.mapInArrow(
        lambda batches: _to_record_batches(prune_wrappers(batches)),
        _PARTIAL_WRAPPER_SCHEMA,
    )


def _merge_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Term]]:
    rows = _iter_rows(batches, "host", "share", "key", "wrapper")
    for (host, bucket), bucket_rows in groupby(rows, itemgetter(0, 1)):
        merged_by_key = (
            _merge_wrappers((wrappers.from_json(row[3]) for row in key_rows))
            for _, key_rows in groupby(bucket_rows, itemgetter(2))
        )
        yield host, bucket, _merge_wrappers(merged_by_key)


def _merge_wrappers(samples: Iterator[Term]) -> Term:
    wrapper = next(samples)
    for sample in samples:
        wrappers.generalise_wrapper(wrapper, sample)
    return wrapper


def _iter_rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list]:
    for batch in batches:
        for row in zip(*(batch[column] for column in columns), strict=True):
            yield [value.as_py() for value in row]


def _to_record_batches(
    rows: Iterable[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    records = (
        {"host": host, "key": key, "wrapper": wrappers.to_json(term)}
        for host, key, term in rows
    )
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
