"""Exact nearest documents for a table of query vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksift.functions import vectors
from sparksift.functions.arrays import array_sum
from sparksift.operators.search.batch import join_terms
from sparksift.operators.search.paging import score_sort_order
from sparksift.plans.joins import broadcast_limit
from sparksift.plans.partitions import get_shuffle_partition_count
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import top_rows

_TILE_BYTES = 32 << 20
# So many scores are computed in one step.
_MAX_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Vectors:
    """The vector `field` of `rows` that have a unique `id`."""

    rows: DataFrame
    id: str
    field: str


def vector_search(
    documents: Vectors,
    queries: Vectors,
    dimensions: int,
    metrics: Sequence[str] = ("cosine",),
    size: int = 10,
) -> DataFrame:
    """The best documents per query and `metric`: cosine, dot, l1 or l2. Incomplete vectors are left out.

    Each task scores its documents by matrix products and passes on only its best, so the pairs never
    become rows. Queries are broadcast if they fit; otherwise both sides are cut into tiles of bounded size.
    """
    if unknown := set(metrics) - {"cosine", "dot", "l1", "l2"}:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    stored, asked = (
        with_once(
            side.rows, {"_vector": vectors.to_dense_vector(side.field, dimensions)}
        )
        .select(side.id, "_vector")
        .dropna()
        for side in (documents, queries)
    )
    schema = (
        StructType([asked.schema[0], stored.schema[0]])
        .add("metric", "string")
        .add("score", "double")
    )
    schema = schema.add("_order", "double")
    vector_bytes = 8 * (dimensions + 2)
    query_bytes = asked.count() * vector_bytes
    arrow_schema = to_arrow_schema(schema)

    def best_of(wanted: pa.Table, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        return pa.Table.from_batches(
            _top_k_across_batches(wanted, batches, metrics, size, arrow_schema),
            arrow_schema,
        )

    if query_bytes <= broadcast_limit(asked.sparkSession):
        shared = asked.sparkSession.sparkContext.broadcast(asked.toArrow())

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from best_of(shared.value, batches).to_batches()

        candidates = stored.mapInArrow(scan, schema)
    else:
        stripes = (
            math.ceil(side / _TILE_BYTES)
            for side in (query_bytes, stored.count() * vector_bytes)
        )
        shape = list(
            map(max, stripes, (1, get_shuffle_partition_count(asked.sparkSession)))
        )
        tiles = _group_by_tile(asked, shape, own_axis=0).cogroup(
            _group_by_tile(stored, shape, own_axis=1)
        )
        candidates = tiles.applyInArrow(
            lambda left, right: best_of(left, right.to_batches()), schema
        )
    best = top_rows(candidates, ["_order", documents.id], size, [queries.id, "metric"])
    return best.select(queries.id, "metric", "rank", documents.id, "score")


def _group_by_tile(side: DataFrame, shape: Sequence[int], own_axis: int):
    """Group the vectors by tile: one stripe along their own axis, and every stripe along the other."""
    axes = [
        (
            F.pmod(F.hash(side.columns[0]), stripes)
            if axis == own_axis
            else F.expr(f"explode(sequence(0, {stripes - 1}))")
        )
        for axis, stripes in enumerate(shape)
    ]
    return side.select("*", axes[0].alias("_row"), axes[1].alias("_column")).groupBy(
        "_row", "_column"
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["_vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _top_k_across_batches(
    asked: pa.Table,
    batches: Iterable[pa.RecordBatch],
    metrics: Sequence[str],
    size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """The best of all these documents for each query and metric. Only the leaders so far outlive a batch."""
    leaders: dict[str, pa.Table] = {}
    for batch in batches:
        if len(asked) and len(batch):
            stored = pa.table(batch).sort_by(batch.column_names[0])
            for metric in metrics:
                entrants = list(
                    _top_k_in_batch(_to_matrix(asked), stored, metric, size)
                )
                leaders[metric] = _keep_top_k(
                    pa.concat_tables([*entrants, leaders.get(metric, entrants[0][:0])]),
                    size,
                )
    for metric, best in leaders.items():
        named = (
            asked[0].take(best["query"]),
            best["id"],
            pa.repeat(metric, len(best)),
            best["score"],
            best["order"],
        )
        yield from pa.table(list(named), schema=schema).to_batches()


def _top_k_in_batch(
    queries: np.ndarray, stored: pa.Table, metric: str, size: int
) -> Iterator[pa.Table]:
    """For some queries at a time, their `size` best of the documents, which come in the order of their ids."""
    documents = _to_matrix(stored)
    step = max(1, _MAX_PAIRS_PER_BATCH // len(stored))
    last = min(size, len(stored)) - 1
    for first in range(0, len(queries), step):
        scores = _scores(metric, queries[first : first + step], documents)
        order = np.floor(scores * 1e6 + 0.5) * (1 if metric in ("l1", "l2") else -1)
        border = np.nan_to_num(np.partition(order, last)[:, [last]], nan=np.inf)
        tied = order == border
        query, row = np.nonzero((order < border) | tied & (tied.cumsum(axis=1) <= size))
        columns = (
            query + first,
            stored[0].take(row),
            scores[query, row],
            order[query, row],
        )
        yield pa.table(list(columns), ["query", "id", "score", "order"])


def _keep_top_k(entrants: pa.Table, size: int) -> pa.Table:
    ranked = entrants.take(
        pc.sort_indices(
            entrants, [(name, "ascending") for name in ("query", "order", "id")]
        )
    )
    queries = ranked["query"].to_numpy()
    return ranked.filter(
        np.arange(len(queries)) - np.searchsorted(queries, queries) < size
    )


def _scores(metric: str, queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A row per query and a column per document."""
    if metric in ("l1", "l2"):
        # Summed by dimension, since the shortcut through a product loses the distance of close vectors.
        sums = np.zeros((len(queries), len(documents)))
        fold = np.abs if metric == "l1" else np.square
        for asked, offered in zip(queries.T, np.ascontiguousarray(documents.T)):
            gaps = np.subtract.outer(asked, offered)
            sums += fold(gaps, out=gaps)
        return sums if metric == "l1" else np.sqrt(sums)
    dots = queries @ documents.T
    if metric == "dot":
        return dots
    with np.errstate(invalid="ignore"):
        return dots / np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(documents, axis=1)
        )


def sparse_vector_search(
    documents: Vectors, queries: Vectors, size: int = 10
) -> DataFrame:
    """The best documents per query by cosine, among those that share a dimension with it; also dot, l1, l2.

    Vectors are arrays of `dim` and `weight`. Dimensions are joined like the terms of a text search.
    """
    asked, stored = (
        with_once(side.rows, {name: vectors.sparse(side.field)}).select(side.id, name)
        for side, name in ((queries, "_query"), (documents, "_document"))
    )

    def unit_entries(side: DataFrame) -> DataFrame:
        key, vector = side.columns
        length = F.sqrt(
            array_sum(F.transform(F.map_values(vector), lambda weight: weight * weight))
        )
        entries = with_once(side, {"_length": length}).select(
            key, "_length", F.explode(vector).alias("term", "_weight")
        )
        return entries.selectExpr(key, "term", f"_weight / _length AS {vector}")

    shared = join_terms(unit_entries(stored), unit_entries(asked), documents.id)
    pairs = shared.groupBy(queries.id, documents.id).agg(
        F.expr("sum(_query * _document)").alias("cosine")
    )
    best = top_rows(pairs, score_sort_order(documents.id, "cosine"), size, [queries.id])
    others = (
        vectors.sparse_metric(m, "_query", "_document").alias(m.__name__)
        for m in (vectors.dot, vectors.l1, vectors.l2)
    )
    return (
        best.join(asked, queries.id)
        .join(stored, documents.id)
        .select(queries.id, "rank", documents.id, "cosine", *others)
    )
