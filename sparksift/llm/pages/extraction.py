"""Infer per-host wrappers and use them to extract text, without collecting a host's pages in one place."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import record
from sparksift.llm.pages.content import extract_main_text
from sparksift.llm.pages.markup import tokenize
from sparksift.llm.pages.wrappers import (
    Pattern,
    align,
    assemble_wrapper,
    from_json,
    pattern_of,
    flatten_terms,
    size,
    to_json,
    build_wrapper,
)
from sparksift.llm.rows import (
    BoundedCache,
    each,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from sparksift.plans.joins import lookup_join
from sparksift.plans.scratch import materialize

_WRAPPERS_SCHEMA = "host string, pages long, wrapper string, is_full boolean"
_TERMS_SCHEMA = "path binary, term string"
# A task flushes its wrappers once it has buffered this many terms.
_TERMS_PER_TASK = 200_000
# Maximum number of tasks used to merge one host's partial wrappers.
_MERGE_TASKS = 32

_WrapperRow = tuple[str, int, Pattern, bool]


def extract_host(url: str) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def infer_wrappers(
    pages: DataFrame, max_terms: int = 2000, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer wrappers, returning rows of `host`, `wrapper` (as JSON) and the number of `pages` aligned into it.

    Each task aligns the pages in its partition. The partial wrappers are then merged in two stages, so no HTML is
    shuffled and large hosts stay distributed across tasks. A wrapper that would exceed `max_terms` is emitted and a
    new one is started, so a host may have several. Every page with a host contributes to exactly one wrapper, and
    the extracted text does not depend on how the pages were split among them.
    """

    def align_and_serialize(
        wrappers: Iterable[_WrapperRow],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (host, count, to_json(pattern), is_full)
            for host, count, pattern, is_full in _align_wrappers(wrappers, max_terms)
        )
        return _to_record_batches(rows, "host", "pages", "wrapper", "is_full")

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_cache = BoundedCache(pattern_of, _TERMS_PER_TASK)
        tokenized = ((host, tokenize(markup)) for host, markup in _rows(batches))
        return align_and_serialize(
            (host, 1, build_wrapper(page, pattern_cache[page.tokens]), False)
            for host, page in tokenized
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return align_and_serialize(
            (host, count, from_json(text), is_full)
            for host, count, text, is_full in _rows(batches)
        )

    def shuffle_and_merge(wrappers: DataFrame, num_buckets: int) -> DataFrame:
        # Full wrappers need no further merging, so salt them with the whole hash to avoid skew on large hosts.
        digest = F.xxhash64("wrapper")
        salt = F.when(F.col("is_full"), digest).otherwise(
            F.pmod(digest, F.lit(num_buckets))
        )
        return (
            wrappers.repartition("host", salt)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge_partition, _WRAPPERS_SCHEMA)
        )

    host_pages = pages.select(
        extract_host(url).alias("host"), sanitize_text(html).alias("html")
    ).filter("host IS NOT NULL")
    return shuffle_and_merge(
        shuffle_and_merge(
            host_pages.mapInArrow(infer_partition, _WRAPPERS_SCHEMA), _MERGE_TASKS
        ),
        1,
    ).drop("is_full")


def extract_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
    into: str = "text",
) -> DataFrame:
    """Add an article text column, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Text blocks are trimmed, have their whitespace collapsed, and are separated by a blank line. One line break
    becomes a space; two in a row end the block. Null HTML and pages without an article produce an empty string.
    If a page has no host, or its host is missing from `wrappers`, a wrapper is built from that page alone. If
    `wrappers` is omitted, it is inferred from `pages`. Multiple wrappers for one host produce the same text as
    they would if aligned into one.
    """
    wrappers = (
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    )
    wrappers = materialize(wrappers.select("host", "wrapper"))
    temp_names = "_host", "_wrapper", "_divided", "_digest", "_terms"
    host_col, wrapper_col, is_split_col, digest_col, terms_col = (
        unique_column_name(pages, name) for name in temp_names
    )
    is_split = F.count("*") > 1
    hosts = wrappers.groupBy("host").agg(
        F.when(~is_split, F.first("wrapper")).alias(wrapper_col),
        is_split.alias(is_split_col),
    )
    keyed = pages.withColumns(
        {host_col: extract_host(url), digest_col: F.xxhash64(url, html)}
    )
    joined = lookup_join(
        keyed,
        hosts.withColumnRenamed("host", host_col),
        [host_col],
        "left",
        spread_by=digest_col,
    )

    enriched = joined.withColumn(
        terms_col, F.lit(None).cast(f"array<struct<{_TERMS_SCHEMA}>>")
    )
    split_hosts = hosts.filter(F.col(is_split_col)).select("host")
    if not split_hosts.isEmpty():
        # The combined size of a host's wrappers is unbounded, so join each page only to the terms on its own paths.
        aggregated_terms = _aggregate_terms(
            lookup_join(wrappers, split_hosts, ["host"], "inner", spread_by="wrapper")
        )
        split_host_pages = joined.filter(F.col(is_split_col))
        page_terms = _terms_by_page(
            split_host_pages.select(digest_col, host_col, sanitize_text(html)).toDF(
                "digest", "host", "html"
            ),
            aggregated_terms,
        )
        pages_with_terms = split_host_pages.join(
            materialize(page_terms.toDF(digest_col, terms_col)).hint("merge"),
            digest_col,
            "left",
        )
        enriched = enriched.filter(~F.col(is_split_col).eqNullSafe(True)).unionByName(
            pages_with_terms
        )

    def make_text_extractor():
        pattern_cache = BoundedCache(pattern_of, _TERMS_PER_TASK)
        wrapper_cache = BoundedCache(from_json)

        def extract(row: dict) -> tuple[str]:
            page = tokenize(row["html"])
            pattern = pattern_cache[page.tokens]
            if not row["terms"]:
                return (
                    extract_main_text(
                        page, pattern, wrapper_cache[row["wrapper"] or "[]"]
                    ),
                )
            terms_by_path = {
                entry["path"]: wrapper_cache[entry["term"]] for entry in row["terms"]
            }
            return (
                extract_main_text(
                    page,
                    pattern,
                    assemble_wrapper(pattern, row["host"].encode(), terms_by_path),
                ),
            )

        return each(extract)

    # Build the struct as a separate column: building it inside the generator makes Spark prune the wrong columns.
    enriched = enriched.withColumn(
        terms_col,
        record(
            html=sanitize_text(html),
            host=host_col,
            wrapper=wrapper_col,
            terms=terms_col,
        ),
    )
    return with_computed_columns(
        enriched, F.col(terms_col), f"`{into}` string", make_text_extractor
    ).drop(host_col, wrapper_col, is_split_col, digest_col, terms_col)


def _aggregate_terms(wrappers: DataFrame) -> DataFrame:
    """Merge the statistics of a host's wrappers into one `term` per `path`, pre-aggregating within each partition."""

    def flatten_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = (
            pair
            for host, text in _rows(batches)
            for pair in flatten_terms(from_json(text), host.encode())
        )
        return _to_record_batches(
            ((path, to_json(term)) for path, term in terms), "path", "term"
        )

    def merge_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_path = groupby(_rows(batches), itemgetter(0))
        merged = (
            (path, to_json(reduce(align, (from_json(text) for _, text in group))))
            for path, group in by_path
        )
        return _to_record_batches(merged, "path", "term")

    def aggregate_partitions(terms: DataFrame) -> DataFrame:
        return terms.sortWithinPartitions("path").mapInArrow(
            merge_by_path, _TERMS_SCHEMA
        )

    return aggregate_partitions(
        aggregate_partitions(
            wrappers.select("host", "wrapper").mapInArrow(
                flatten_partition, _TERMS_SCHEMA
            )
        ).repartition("path")
    )


def _terms_by_page(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each page's `digest` with the list of `terms` that match its paths."""

    def make_path_extractor():
        pattern_cache = BoundedCache(pattern_of, _TERMS_PER_TASK)

        def extract_paths(row: dict) -> tuple[list[bytes]]:
            return (
                [
                    path
                    for path, _ in flatten_terms(
                        pattern_cache[tokenize(row["html"]).tokens],
                        row["host"].encode(),
                    )
                ],
            )

        return each(extract_paths)

    pages_with_paths = with_computed_columns(
        pages,
        record(host="host", html="html"),
        "paths array<binary>",
        make_path_extractor,
    )
    page_paths = pages_with_paths.select("digest", F.explode("paths").alias("path"))
    matched_terms = lookup_join(
        page_paths, terms, ["path"], "inner", spread_by="digest"
    ).distinct()
    return matched_terms.groupBy("digest").agg(F.collect_list(F.struct("path", "term")))


def _align_wrappers(
    wrappers: Iterable[_WrapperRow], max_terms: int
) -> Iterator[_WrapperRow]:
    """Align each host's wrappers incrementally, emitting one as full if the next would grow it past `max_terms`."""
    buffer: dict[str, tuple[int, int, Pattern]] = {}
    buffer_size = 0
    for host, count, wrapper, is_full in wrappers:
        if is_full:
            yield host, count, wrapper, True
            continue
        if host in buffer:
            prev_count, prev_size, prev_wrapper = buffer.pop(host)
            merged = align(prev_wrapper, wrapper)
            if (merged_size := size(merged)) <= max(max_terms, prev_size):
                buffer[host] = prev_count + count, merged_size, merged
                buffer_size += merged_size - prev_size
                continue
            yield host, prev_count, prev_wrapper, True
            buffer_size -= prev_size + 1
        if buffer_size >= _TERMS_PER_TASK:
            yield from (
                (hostname, page_count, pattern, False)
                for hostname, (page_count, _, pattern) in buffer.items()
            )
            buffer, buffer_size = {}, 0
        buffer[host] = count, size(wrapper), wrapper
        buffer_size += buffer[host][1] + 1
    yield from (
        (hostname, page_count, pattern, False)
        for hostname, (page_count, _, pattern) in buffer.items()
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _to_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 100)):
        yield pa.record_batch(list(map(list, zip(*chunk))), list(column_names))
