"""Tests for search index contents and shuffle size, using a synthetic product catalogue."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparksift.jobs.search.indexing import build_search_index
from sparksift.operators.search import batch
from sparksift.operators.search.index import SearchIndex
from sparksift.sources.store import Commit
from tests.support import assert_same_rows, measure_shuffle_bytes, table

pytestmark = pytest.mark.usefixtures("like_large_tables")

INDEX_SCHEMA = (
    "field string, term string, product_id long, tf int, positions array<int>, dl int,"
    " df long, ttf long, field_docs long"
)


def build_expected_index(products):
    """Yield the expected postings, treating each row as a separate document regardless of its ID."""
    for field in ("title", "description"):
        docs = [
            (product["product_id"], product[field].split())
            for product in products
            if product[field]
        ]
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        ttf = Counter(term for _, terms in docs for term in terms)
        for doc_id, terms in docs:
            for term in set(terms):
                positions = [pos for pos, token in enumerate(terms) if token == term]
                yield field, term, doc_id, len(positions), positions, len(
                    terms
                ), doc_freq[term], ttf[term], len(docs)


def test_indexes_common_and_rare_terms_with_missing_text_and_null_or_duplicate_ids(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(batch, "_COMMON_TERMS", 2)
    rows = [(1, "oak lamp oak", "a lamp"), (2, "oak desk", f"a {'long' * 30} oak")] * 2
    rows += [
        (2, "desk", None),
        (None, "oak shelf", "a shelf"),
        (3, None, ""),
        (4, "", "steel"),
    ]
    products = [dict(zip(("product_id", "title", "description"), row)) for row in rows]
    assert_same_rows(
        build_search_index(spark, shop.add("products", products)),
        table(INDEX_SCHEMA, build_expected_index(products)),
    )


def test_empty_catalogue_has_no_postings(spark, shop):
    assert build_search_index(spark, shop.add("products", [])).count() == 0


def test_common_term_postings_are_read_without_shuffle(spark, shop, monkeypatch):
    monkeypatch.setattr(batch, "_COMMON_TERMS", 2)
    products = [
        {"product_id": n, "title": "oak lamp" if n else "steel desk"}
        for n in range(2000)
    ]
    subset_shuffle_bytes = measure_shuffle_bytes(
        build_search_index(spark, shop.add("products", products[:5]))
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        build_search_index(spark, shop.add("products", products[5:]))
    )
    assert 0 < subset_shuffle_bytes == full_shuffle_bytes


def test_field_names_are_not_shuffled_with_postings(spark, destination, monkeypatch):
    shuffle_bytes = []
    original_replace = Commit.replace

    def measure_and_replace(commit, name, rows, *args):
        if name == "postings":
            shuffle_bytes.append(measure_shuffle_bytes(rows))
        return original_replace(commit, name, rows, *args)

    monkeypatch.setattr(Commit, "replace", measure_and_replace)
    for field in ("text", "text_with_a_much_longer_name"):
        SearchIndex(spark, destination).build(
            table(f"id long, {field} string", [(1, "oak lamp")]), "id", [field]
        )
    assert 0 < shuffle_bytes[0] == shuffle_bytes[1]


def test_postings_files_are_sorted_by_term_field_and_id(spark, destination):
    docs_df = table(
        "id long, title string, body string",
        [(-n, f"w{n} oak", f"oak w{n % 7}") for n in range(40)],
    )
    SearchIndex(spark, destination).build(docs_df, "id", ["title", "body"], shards=2)
    file_rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(destination, "postings").rglob("*.parquet")
    ]
    assert sum(map(len, file_rows)) == 160
    assert all(
        rows == sorted(rows, key=lambda row: (row["term"], row["field"], row["id"]))
        for rows in file_rows
    )
