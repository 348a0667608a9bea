"""Incrementally update stored tables from a feed: ingestion, upserts, entity aggregation and percolation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksift.functions.columns import NamedColumns, alias_columns, record
from sparksift.operators.aggregations.transform import entity_id
from sparksift.operators.documents.patches import VERSION
from sparksift.operators.ingest.steps import TARGET, register_output_views
from sparksift.operators.search.percolate import percolate
from sparksift.operators.text.texts import Texts
from sparksift.plans.projection import union_all
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import materialize
from sparksift.sources.shards import SHARD, Sharding, estimate_shard_count
from sparksift.sources.store import Commit, Store
from sparksift.streaming.feed import Feed, drop_copies


def stream_ingest(
    feed: Feed,
    stream: DataFrame,
    id_column: str,
    transform: Callable[[DataFrame], DataFrame],
    store: Store,
) -> StreamingQuery:
    """Deduplicate the stream by ID, with no time limit, and write the output partitioned by target.

    `transform` is a batch transformation that ends with `steps.route_rows`. The output tables match those of
    `steps.ingest`. Each micro-batch is partitioned by ID, and every read of it recomputes the deduplication, so a
    `transform` that reads it twice should persist it. The batch is unpersisted after the write.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        try:
            written = commit.append(
                "lines", transform(batch_df).hint("rebalance", TARGET), [TARGET]
            )
        finally:
            batch_df.unpersist()
        register_output_views(commit, written, batch_df.columns)

    return feed.run_into(store, drop_copies(stream, [id_column]), write_batch)


def stream_upsert(
    feed: Feed, changes: DataFrame, id_column: str, snapshot: DataFrame, store: Store
) -> StreamingQuery:
    """Upsert the highest `doc_version` per ID regardless of arrival order. Read the result with `read_live_documents`.

    `changes` has the columns of the initial `snapshot` plus `seq_no` and `deleted`. Version ties go to the snapshot
    row, then to the lowest `seq_no`. Deletes are kept as tombstones so that an older change cannot undo them. The
    table is sharded by ID, and each micro-batch reads only the versions in the affected shards.
    """
    if "versions" not in store:
        initial_df = snapshot.withColumns(
            {"seq_no": F.lit(None).cast("long"), "deleted": F.lit(False)}
        )
        with store.commit(shards=estimate_shard_count(snapshot)) as commit:
            commit.replace(
                "versions",
                Sharding(id_column, commit.notes["shards"]).laid_out(initial_df),
                [SHARD],
            )
    sharding = Sharding(id_column, store.notes["shards"])
    sort_key = record(age=-F.col(VERSION), seq_no="seq_no")

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        latest = materialize(
            top_rows(batch_df, [F.desc(VERSION), "seq_no"], 1, [id_column])
        )
        existing = sharding.rows_for(
            store.read("versions"), latest, spread_by=id_column
        )
        joined = latest.join(
            existing.select(id_column, sort_key.alias("_stored")), id_column, "left"
        )
        newer = joined.filter(F.isnull("_stored") | (sort_key < F.col("_stored")))
        commit.merge(
            "versions",
            sharding.laid_out(newer.select(*existing.columns)),
            [id_column],
            partition_by=[SHARD],
        )

    return feed.run_into(store, changes, write_batch)


def read_live_documents(store: Store) -> DataFrame:
    return store.read("versions").filter("NOT deleted").drop("deleted", SHARD)


def continuous_transform(
    feed: Feed,
    stream: DataFrame,
    id_column: str,
    keys: Sequence[str],
    aggregations: NamedColumns,
    store: Store,
    distinct_counts: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Maintain the `entities` table as a running aggregation by `keys`. Each micro-batch upserts changed entities.

    `distinct_counts` maps output names to fields that need an exact distinct count. The first occurrence of each
    value enters the aggregation as an otherwise null marker row, so count rows by the ID column rather than `*`.
    """
    valid_df = stream.dropna(subset=list(keys))
    marker_dfs = [
        drop_copies(valid_df.select(*keys, field).dropna(), [*keys, field]).select(
            *keys, F.lit(1).alias(f"_new_{name}")
        )
        for name, field in (distinct_counts or {}).items()
    ]
    measures = {
        **aggregations,
        **{name: F.count(f"_new_{name}") for name in distinct_counts or {}},
    }
    entities = (
        union_all([drop_copies(valid_df, [id_column]), *marker_dfs])
        .groupBy(*keys)
        .agg(*alias_columns(measures))
    )
    output_df = entities.withColumn("doc_id", entity_id(keys))
    return feed.run_into(
        store,
        output_df,
        lambda batch_df, commit: commit.merge("entities", batch_df, keys),
        "update",
    )


def stream_percolate(
    feed: Feed,
    documents: Texts,
    queries: Texts,
    minimum_should_match: Column,
    store: Store,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append a `notifications` row per incoming document and matching stored query, ignoring queries with no terms."""

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_docs = Texts(batch_df, documents.id, documents.field, documents.analyzer)
        commit.append(
            "notifications",
            percolate(
                batch_docs,
                queries,
                minimum_should_match,
                wordless_match_all=False,
                keep=keep,
            ),
        )

    return feed.run_into(store, documents.rows, write_batch)
