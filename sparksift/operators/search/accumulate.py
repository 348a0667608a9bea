"""Single-pass score aggregation and top-k selection for query-document pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksift.operators.search.paging import score_sort_order
from sparksift.plans.ranking import top_rows

CHUNK_ROWS = 100_000


def top_k_by_score_sum(
    matches: DataFrame, query_id: str, document_id: str, cluster_key: str, size: int
) -> DataFrame:
    """Return each query's top `size` documents by summed `score`, with `rank`, `shared_terms` and `total_hits`.

    `cluster_key` is one of the two id columns. Rows with the same key must be contiguous within one partition.
    This lets a task aggregate pairs chunk by chunk and retain only the top rows, whereas a groupBy and a window
    would hash and sort every pair. Each task emits up to `size` rows per query on each flush, and these are
    already final if the input is clustered by query.
    """
    rows = matches.select(query_id, document_id, "score")
    chunk_rows = CHUNK_ROWS

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k_buffer: list[pa.Table] = []
        for chunk in _rebatch_by_key(batches, cluster_key, chunk_rows):
            pairs = chunk.group_by(
                [query_id, document_id], use_threads=False
            ).aggregate([("score", "sum"), ([], "count_all")])
            pairs = pairs.rename_columns(
                {"score_sum": "score", "count_all": "shared_terms"}
            )
            pairs = pairs.append_column(
                "_hits", pa.array(np.ones(len(pairs), np.int64))
            )
            previous_top_k = [table.drop_columns("rank") for table in top_k_buffer]
            top_k_buffer = [
                _top_k_per_query(
                    pa.concat_tables([*previous_top_k, pairs]),
                    query_id,
                    document_id,
                    size,
                )
            ]
            if cluster_key == query_id or len(top_k_buffer[0]) > chunk_rows:
                yield from top_k_buffer.pop().to_batches()
        for table in top_k_buffer:
            yield from table.to_batches()

    candidates = rows.mapInArrow(
        aggregate_partition,
        f"{rows.schema.toDDL()}, shared_terms long, _hits long, rank int",
    )
    ranked = candidates.withColumn(
        "total_hits", F.sum("_hits").over(Window.partitionBy(query_id))
    )
    if cluster_key != query_id:
        ranked = top_rows(
            ranked.drop("rank"), score_sort_order(document_id), size, [query_id]
        )
    return ranked.select(
        query_id,
        "rank",
        document_id,
        F.col("shared_terms").cast("int"),
        "score",
        "total_hits",
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    """Yield tables of about `size` rows without splitting a run of equal keys."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= size:
            table = pa.Table.from_batches(pending)
            last_run_start = pc.index(table[key], table[key][-1]).as_py()
            pending = table[last_run_start:].to_batches()
            if last_run_start:
                yield table[:last_run_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _top_k_per_query(
    pairs: pa.Table, query_id: str, document_id: str, size: int
) -> pa.Table:
    """Return each query's top `size` rows with their `rank`.

    The top-ranked row holds the sum of `_hits` over all of the query's input rows; the other rows get 0.
    """
    query_codes = (
        pairs[query_id].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    hit_counts = np.bincount(query_codes, pairs["_hits"].to_numpy()).astype(np.int64)
    neg_scores = -np.floor(pairs["score"].to_numpy() * 1e6 + 0.5)

    # Sorting a single numeric key is cheap, so use it to prune rows that cannot be in the top k.
    sort_key = query_codes * (np.ptp(neg_scores) + 1) + (neg_scores - neg_scores.min())
    row_counts = np.bincount(query_codes)
    candidates = np.flatnonzero(
        sort_key
        <= np.sort(sort_key)[
            np.cumsum(row_counts) - np.maximum(row_counts - size, 0) - 1
        ][query_codes]
    )

    keys = pa.table(
        {
            "query": query_codes[candidates],
            "lowness": neg_scores[candidates],
            "document": pairs[document_id].take(candidates),
        }
    )
    order = candidates[
        pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
    ]
    ranks = np.arange(len(order)) - np.searchsorted(
        query_codes[order], query_codes[order]
    )
    top_k = pairs.drop_columns("_hits").take(order[ranks < size])
    top_k = top_k.append_column(
        "_hits", pa.array((hit_counts[query_codes[order]] * (ranks == 0))[ranks < size])
    )
    return top_k.append_column("rank", pa.array(ranks[ranks < size] + 1, pa.int32()))
