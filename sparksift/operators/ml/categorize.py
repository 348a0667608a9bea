"""Categorize log messages by the template that remains after removing variable tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike
from sparksift.functions.patterns import find_all
from sparksift.operators.ml.anomaly_job import AnomalyJob, Detector, run_anomaly_job
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Store

# Date-related words, matched in full or as three-letter abbreviations.
_DATE_WORDS = (
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
    " January February March April May June July August September October November December"
    " GMT UTC"
).split()
_TOKEN = r"[\p{L}0-9](?:[\p{L}0-9_.-]*[\p{L}0-9])?"
_NUMBER_OR_ID = r"\A(?:[0-9]|[\p{XDigit}.-]+\z)"


def category(line: ColumnLike) -> Column:
    """Return a line's tokens joined by spaces, excluding numbers, hex IDs and date words."""
    date_words = sorted(
        {variant for word in _DATE_WORDS for variant in (word, word[:3])}
    )
    static_tokens = F.filter(
        find_all(line, _TOKEN),
        lambda token: ~(token.isin(date_words) | token.rlike(_NUMBER_OR_ID)),
    )
    return F.array_join(static_tokens, " ")


def categorize(
    df: DataFrame, id_column: str, message_column: str, time_column: str
) -> DataFrame:
    """Return one row per `category` of the messages' first lines. Its `example` is the line with the lowest ID."""
    return _summarize_categories(
        _assign_categories(df, id_column, message_column, time_column),
        id_column,
        time_column,
    )


def detect_category_anomalies(
    df: DataFrame,
    id_column: str,
    message_column: str,
    time_column: str,
    bucket_span: str,
    destination: str,
    settling_buckets: int = 168,
) -> Store:
    """Score the message count per category and bucket. A category first seen after `settling_buckets` scores high.

    Writes the `categories` table (see `categorize`) and all `run_anomaly_job` outputs to the store.
    """
    categorized_df = materialize(
        _assign_categories(df, id_column, message_column, time_column)
    )
    job = AnomalyJob(
        time_column,
        bucket_span,
        [Detector("count")],
        ["category"],
        settling_buckets=settling_buckets,
    )
    store = run_anomaly_job(
        categorized_df.select(time_column, "category"), job, destination
    )
    store.save(
        "categories", _summarize_categories(categorized_df, id_column, time_column)
    )
    return store


def _assign_categories(
    df: DataFrame, id_column: str, message_column: str, time_column: str
) -> DataFrame:
    lines_df = df.filter(F.isnotnull(message_column)).withColumn(
        "_line", F.substring_index(message_column, "\n", 1)
    )
    return lines_df.select(
        id_column, time_column, "_line", category("_line").alias("category")
    )


def _summarize_categories(
    categorized_df: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    return categorized_df.groupBy("category").agg(
        F.count("*").alias("doc_count"),
        F.min(time_column).alias("first_seen"),
        F.max(time_column).alias("last_seen"),
        F.min(id_column).alias("example_id"),
        F.min_by("_line", id_column).alias("example"),
        F.max(F.length("_line")).alias("max_length"),
    )
