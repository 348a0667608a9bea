"""Tests for invariants shared by all corpus operators."""

import pytest
from pyspark.sql import functions as F

from sparksift.llm import jobs
from sparksift.llm.additive import AdditiveModel
from sparksift.llm.compression import apply_quality_rules
from sparksift.llm.credentials import scan_credentials
from sparksift.llm.pages.extraction import extract_text
from sparksift.llm.quality import score_quality
from sparksift.llm.segments import ExtremeValueDistribution
from sparksift.llm.simhash import with_fingerprint
from sparksift.llm.tokens.codec import encode
from sparksift.llm.tokens.counting import count_tokens
from sparksift.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan, rows_of, table

COLUMN_ADDING_OPERATORS = {
    "token_ids": lambda docs: encode(docs, jobs.load_corpus_vocabulary()),
    "n_tokens": lambda docs: count_tokens(docs, jobs.load_corpus_vocabulary()),
    "kept": apply_quality_rules,
    "score": lambda docs: score_quality(docs, AdditiveModel(0.0)),
    "passages": lambda docs: score_toxicity(
        docs, ToxicityModel({"one": 9.0}, -0.1, ExtremeValueDistribution(), 0.1)
    ),
    "fingerprint": with_fingerprint,
    "spans": scan_credentials,
    "article": lambda docs: extract_text(docs, url="text", html="text", into="article"),
}
INTERNAL_COLUMN_NAMES = [
    "id",
    "_computed",
    "_once",
    "_DOCUMENT",
    "_found",
    "_host",
    "_wrapper",
    "host",
    "start",
    "a.b",
]
JOBS = [
    jobs.bpe_round_trip,
    jobs.quality_rules,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.simhash_groups,
    jobs.nearest_embeddings,
    jobs.secret_spans,
    jobs.token_counts,
    jobs.page_texts,
    jobs.source_mix,
]


@pytest.mark.parametrize("added", COLUMN_ADDING_OPERATORS)
def test_overwrites_output_column_and_preserves_rows_and_other_columns(spark, added):
    # The last row's text is deliberately invalid UTF-8.
    docs = table(
        "doc_id long, text string",
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)],
    ).union(spark.sql("SELECT 99L, string(X'61ff62')"))
    result = COLUMN_ADDING_OPERATORS[added](
        docs.withColumns(
            {name: F.lit("mine") for name in [added, *INTERNAL_COLUMN_NAMES]}
        )
    )
    assert result.columns.count(added) == 1
    expected = [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES))
        for row in rows_of(COLUMN_ADDING_OPERATORS[added](docs), "doc_id", added)
    ]
    assert (
        rows_of(
            result, "doc_id", added, *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
        )
        == expected
    )
    assert len(expected) == len(EDGE_CASE_TEXTS) + 3


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_filter_on_output_column_evaluates_udf_once():
    assert (
        get_executed_plan(
            apply_quality_rules(documents(EDGE_CASE_TEXTS)).filter("kept")
        ).count("ArrowEvalPython")
        == 1
    )
