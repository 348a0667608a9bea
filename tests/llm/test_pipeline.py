import hashlib
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparksift.llm import jobs
from sparksift.plans.scratch import materialize
from tests.llm.conftest import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, tokenizer_path
from tests.support import table

# Fake credential for testing.
SECRET = "password=not-a-real-one"


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [generate_prose(seed) for seed in range(120)]
    low_quality_texts = [
        generate_prose(seed).upper().replace(" ", "### ") for seed in range(120, 160)
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        clean_texts[1].capitalize(),
        f"{generate_prose(200, 60)} {SECRET} {generate_prose(201, 60)}",
        None,
    ]
    sources = ["small" if doc_id % 20 == 2 else "large" for doc_id in range(len(texts))]
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    table(SCHEMAS["documents"], rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(SCHEMAS["labels"], [(n, int(n < 120), 0) for n in range(160)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = jobs.read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(SCHEMAS["documents"], []).dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} == {*range(120), 160, 161, 162}
    assert (
        {row.doc_id for row in deduplicated}
        == {row.doc_id for row in redacted}
        == {*range(120), 162}
    )
    assert all(
        row.text == texts[row.doc_id].replace(SECRET, "[REDACTED]") for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert {(row.source, sample_counts[row.doc_id]) for row in redacted} == {
        ("small", 3),
        ("large", 1),
        ("large", 0),
    }
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))
    expected = sorted(
        (row.doc_id, hf_tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    for row in encoded:
        assert (
            row.decoded_sha256
            == hashlib.sha256(
                hf_tokenizer.decode(row.token_ids, False).encode()
            ).hexdigest()
        )
    ordered_rows = corpus_pipeline.mix_sources(
        spark, table(SCHEMAS["documents"], redacted), str(tmp_path)
    ).collect()
    assert sorted((row.step, row.doc_id) for row in encoded) == list(
        enumerate((row.doc_id for row in ordered_rows), 1)
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        encoded
    )


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, data_dir):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000)])
    ]
    extra_columns = {
        name: F.lit("mine")
        for name in (
            "score",
            "_score",
            "id",
            "fingerprint",
            "spans",
            "size",
            "_step",
            "_row",
        )
    }
    docs = table(SCHEMAS["documents"], [*rows, rows[-1], (None,) * 5]).withColumns(
        extra_columns
    )
    for _, stage in corpus_pipeline.STAGES:
        assert set(stage(spark, docs, data_dir).select(*extra_columns).collect()) == {
            ("mine",) * len(extra_columns)
        }


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
