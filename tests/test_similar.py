"""Tests for related-document search results and shuffle volume, using synthetic text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from sparksift.operators.search import batch
from sparksift.operators.text.texts import Texts
from tests.support import rows_of, table, collect_values

pytestmark = pytest.mark.usefixtures("like_large_tables")


def make_texts(rows) -> Texts:
    return Texts(table("id long, text string", rows), "id", "text")


def reference_related_pairs(rows, size, max_query_terms, max_doc_freq):
    """Yield the top related documents for each document using brute-force BM25.

    All non-empty texts count toward the corpus statistics. Scores for rows with the same ID are summed,
    and rows with a null ID are never paired.
    """
    docs = [(doc_id, text.split()) for doc_id, text in rows if text]
    doc_freq = Counter(term for _, terms in docs for term in set(terms))
    avgdl = sum(len(terms) for _, terms in docs) / len(docs)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
        if 2 <= n <= max_doc_freq
    }
    postings = [
        (doc_id, term, tf * idf[term], tf + 1.2 * (0.25 + 0.75 * len(terms) / avgdl))
        for doc_id, terms in docs
        for term, tf in Counter(terms).items()
        if term in idf and doc_id is not None
    ]
    for source_id in {doc_id for doc_id, *_ in postings}:
        ranked_terms = sorted(
            (-round(weight, 6), term)
            for doc_id, term, weight, _ in postings
            if doc_id == source_id
        )
        scores = defaultdict(list)
        for _, query_term in ranked_terms[:max_query_terms]:
            for doc_id, term, weight, norm in postings:
                if term == query_term and doc_id != source_id:
                    scores[doc_id].append(weight / norm)
        hits = sorted(
            (-round(sum(term_scores), 6), doc_id, len(term_scores), sum(term_scores))
            for doc_id, term_scores in scores.items()
        )
        yield from (
            (source_id, rank, *hit[1:]) for rank, hit in enumerate(hits[:size], 1)
        )


def test_most_frequent_terms_are_limited_by_count_and_length(monkeypatch):
    monkeypatch.setattr(batch, "_COMMON_TERMS", 2)
    statistics = table(
        "term string, df long", [("long" * 30, 9), ("a", 8), ("b", 1), ("c", 7)]
    )
    assert collect_values(batch.get_most_frequent_terms(statistics), "term") == [
        "a",
        "c",
    ]
