"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the output of the previous stage and the corpus directory. All stages except the
last return the columns of the `documents` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.llm import curriculum, jobs
from sparksift.llm.credentials import redact_credentials
from sparksift.llm.quality import score_quality
from sparksift.llm.rows import unique_column_name
from sparksift.llm.simhash import drop_near_duplicates
from sparksift.llm.tokens.codec import round_trip
from sparksift.plans.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, into=score_col)
        .filter(F.col(score_col) >= jobs.MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, preserving the surrounding text, and recompute `n_chars`."""
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source weight, and sort in curriculum order."""
    doc_stats = curriculum.measure_documents(docs)
    return curriculum.sort_in_training_order(
        docs,
        curriculum.plan_curriculum(doc_stats, jobs.build_ramp_schedules(doc_stats)),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, and include each document's curriculum `step`.

    The IDs are also decoded and hashed into `decoded_sha256`, so a trainer can verify that its tokenizer matches.
    """
    encoded = round_trip(
        curriculum.with_stored_step(docs), jobs.load_corpus_vocabulary()
    )
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared checkpoint directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
