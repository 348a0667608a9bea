"""Evaluate search results against relevance judgments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.plans.ranking import top_rows

METRICS = ("precision_at_k", "reciprocal_rank", "dcg", "ndcg", "err")


def rank_eval(
    queries: DataFrame,
    hits: DataFrame,
    ratings: DataFrame,
    query_id: str,
    document_id: str,
    k: int = 10,
    max_grade: int = 3,
    relevant_grade: int = 1,
) -> DataFrame:
    """Compute `METRICS` over each query's top `k` hits by `rank`. Undefined metrics are 0.

    `ratings` assigns a `grade` to query-document pairs. The highest grade per pair is used, and unrated hits get 0.
    DCG follows Järvelin and Kekäläinen 2002; expected reciprocal rank (ERR) follows Chapelle et al. 2009.
    """
    grade = F.least(F.greatest(F.max("grade"), F.lit(0)), F.lit(max_grade))
    grades = ratings.groupBy(query_id, document_id).agg(grade.alias("grade"))
    gain = F.pow(2, F.zeroifnull("grade")) - 1
    rank = F.col("rank")
    is_relevant = F.col("grade") >= relevant_grade
    dcg: Column = F.sum(gain / F.log2(rank + 1))

    stop_probability = gain / 2**max_grade
    preceding_hits = (
        Window.partitionBy(query_id)
        .orderBy(rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hit_metrics = (
        hits.filter(rank <= k)
        .select(query_id, document_id, rank)
        .join(grades, [query_id, document_id], "left")
        .withColumn(
            "_reached",
            F.coalesce(
                F.product(1 - stop_probability).over(preceding_hits), F.lit(1.0)
            ),
        )
        .groupBy(query_id)
        .agg(
            F.count("*").cast("int").alias("hits"),
            F.count_if(F.isnull("grade")).cast("int").alias("unrated"),
            (F.count_if(is_relevant) / F.count("*")).alias("precision_at_k"),
            (1 / F.min(F.when(is_relevant, rank))).alias("reciprocal_rank"),
            dcg.alias("dcg"),
            F.sum(F.col("_reached") * stop_probability / rank).alias("err"),
        )
    )
    ideal_dcg = (
        top_rows(grades, [F.desc("grade"), document_id], k, [query_id])
        .groupBy(query_id)
        .agg(dcg.alias("_ideal"))
    )
    query_metrics = (
        queries.select(query_id)
        .join(hit_metrics, query_id, "left")
        .join(ideal_dcg, query_id, "left")
    )
    columns = ["hits", "unrated", *METRICS]
    return (
        query_metrics.withColumn("ndcg", F.try_divide("dcg", "_ideal"))
        .select(query_id, *columns)
        .fillna(0, columns)
    )


def mean_metrics(query_metrics: DataFrame) -> DataFrame:
    """Return a single row with the mean of each metric across all queries."""
    return query_metrics.agg(
        F.count("*").alias("queries"), *(F.avg(name).alias(name) for name in METRICS)
    )


def find_unrated_hits(
    hits: DataFrame, ratings: DataFrame, query_id: str, document_id: str
) -> DataFrame:
    """Return the hits that have no relevance judgment."""
    return hits.join(
        ratings.select(query_id, document_id).distinct(),
        [query_id, document_id],
        "left_anti",
    )
