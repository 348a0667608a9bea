"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.llm.rows import sanitize_text

MAX_EXAMPLES = 50_000
_HASH_BUCKETS = 1 << 40


def assign_fold(id: str, num_folds: int) -> Column:
    """Assign a deterministic fold number based only on the id, for holding rows out of training."""
    return F.crc32(F.col(id).cast("string")) % num_folds


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int = MAX_EXAMPLES,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `text` and `label` of up to `max_examples` documents, sampled uniformly by a hash of their ids.

    Drops null ids and labels other than 0 and 1. Rows are deduplicated by id, keeping the maximum label and text.
    The size limit allows the sampled labels to be broadcast, which avoids shuffling the corpus.
    """
    labelled = labels.select(
        F.col(id).alias("id"), F.col(label).cast("int").alias("label")
    )
    labelled = (
        labelled.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(_HASH_BUCKETS))
    # Downsample first so each task does not send `max_examples` rows to the single task that applies the limit.
    downsampled = labelled.filter(
        hash_bucket
        < _HASH_BUCKETS * (2 * max_examples + 100) / max(labelled.count(), 1)
    )
    sampled = downsampled.orderBy(hash_bucket, "id").limit(max_examples)
    texts = docs.select(F.col(id).alias("id"), sanitize_text(text).alias("text"))
    return (
        texts.join(F.broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .drop("id")
    )
