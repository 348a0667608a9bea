"""Predefined jobs for a corpus directory containing the `documents`, `labels`, `embeddings` and `pages` tables.

Jobs that can be expressed in plain SQL have an equivalent DuckDB query in `<job>.sql` next to this file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.llm import bit_slices, credentials, curriculum
from sparksift.llm.additive import AdditiveModel
from sparksift.llm.compression import apply_quality_rules
from sparksift.llm.examples import assign_fold
from sparksift.llm.pages.extraction import extract_text
from sparksift.llm.quality import fit_quality, score_quality
from sparksift.llm.rows import sanitize_text
from sparksift.llm.simhash import group_near_duplicates
from sparksift.llm.tokens.codec import round_trip
from sparksift.llm.tokens.counting import count_tokens
from sparksift.llm.tokens.vocabulary import Vocabulary, load_vocabulary
from sparksift.llm.toxicity import fit_toxicity, score_toxicity
from sparksift.plans.ranking import with_rank
from sparksift.plans.scratch import materialize
from sparksift.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
SHINGLE_WORDS, MAX_BITS = 3, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 4) == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality classifier, holding out the labels of one of four folds."""
    return fit_quality(docs, labels.filter(~_is_quality_holdout()))


def build_ramp_schedules(documents: DataFrame) -> DataFrame:
    """Build per-source schedules that start at weight 1, with mean weights cycling through 1, 2, 3 in source order."""
    sources = with_rank(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    mean_weight = (F.col("rank") - 1) % 3 + 1.0
    return sources.select(
        "source", F.array(F.lit(1.0), 2 * mean_weight - 1).alias("schedule")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    return round_trip(
        _texts(spark, data_dir), load_corpus_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    return count_tokens(
        _texts(spark, data_dir), load_corpus_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are too short, are repetitive, or have a compression ratio atypical of prose."""
    return apply_quality_rules(_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on three of four folds and score every document."""
    docs = _texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(*_prediction_columns(_is_quality_holdout(), MIN_QUALITY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on four of five folds and find the toxic passages in every document."""
    docs = _texts(spark, data_dir)
    is_holdout = assign_fold("doc_id", 5) == 0
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(is_holdout, MIN_TOXICITY),
        F.size("passages").alias("n_passages"),
        _format_spans(F.col("passages"), "start", "end").alias("passages"),
    )


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(_texts(spark, data_dir), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each embedding whose ID is a multiple of 50."""
    vectors = materialize(
        bit_slices.quantize_vectors(
            read_table(spark, data_dir, "embeddings"), scale=256
        )
    )
    hits = bit_slices.search_index(
        bit_slices.build_index(vectors), vectors.filter("id % 50 = 0"), k=5
    )
    return hits.withColumnRenamed("id", "vec_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document. The result contains their offsets, never their values."""
    strong_kinds = [rule.kind for rule in credentials.STRONG_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return credentials.scan_credentials(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(
            _format_spans(filter_spans(*strong_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    extracted = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized curriculum and report each document's sampled word count and first position and step."""
    documents = curriculum.measure_documents(read_table(spark, data_dir, "documents"))
    plan = curriculum.plan_curriculum(documents, build_ramp_schedules(documents))
    per_document = plan.groupBy(*documents.columns, "source_size", "target").agg(
        F.count("epoch").alias("epochs"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
    )
    return per_document.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * epochs AS taken",
        "first_position",
        "first_step",
    )
