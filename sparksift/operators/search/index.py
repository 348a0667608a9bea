"""A persistent search index: Parquet tables of postings, documents, and term and field statistics.

Postings and term statistics are sharded by term, so a search reads only the partitions for its terms. Analyzed
documents are sharded by id, so an update can find the terms to remove without reading any postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.analysis import Analyzer, analyzer_name, standard
from sparksift.functions.arrays import scatter_to_array
from sparksift.functions.columns import any_of, as_column, record
from sparksift.operators.search.batch import (
    NO_FILTER,
    PairFilter,
    Postings,
    rank_postings,
)
from sparksift.operators.search.phrases import phrase_search
from sparksift.operators.text.texts import Texts, build_positional_postings
from sparksift.plans.joins import join_on
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import materialize
from sparksift.sources.shards import SHARD, Sharding, estimate_shard_count
from sparksift.sources.store import Store

VERSION = "version"

# Used to fingerprint analyzers: two with the same name are distinguished if they produce different terms for this text.
_SAMPLE_TEXT = (
    "The Oak-Lamp's 2nd café: WiFi_x, U.S.A. and 東京 <b>a@b.example/c</b> running"
)


class SearchIndex:
    """A search index stored at `path`. Builds and updates are atomic, so readers never see partial writes.

    Updates and searches must use the analyzer that the index was built with.
    """

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer = standard):
        self._store = Store(spark, path)
        self._analyzer = analyzer

    def build(
        self,
        documents: DataFrame,
        id_column: str,
        fields: Sequence[str],
        attributes: Sequence[str] = (),
        shards: int | None = None,
    ) -> None:
        """Index the text `fields` from scratch, storing `attributes` for filtering and `version` if present."""
        settings = {
            "id": id_column,
            "fields": list(fields),
            "attributes": list(attributes),
        }
        settings |= {
            "shards": shards or estimate_shard_count(documents),
            "analyzer": self._analyzer_identity(),
        }
        versioned = (
            documents
            if VERSION in documents.columns
            else documents.withColumn(VERSION, F.lit(None))
        )
        analyzed = self._analyzed(versioned, settings)
        with self._store.commit(**settings) as commit:
            id_sharding = Sharding(id_column, settings["shards"])
            term_sharding = Sharding("term", settings["shards"])
            stored_docs = commit.replace(
                "documents", id_sharding.laid_out(analyzed), [SHARD]
            )
            postings = _prepare_postings_for_write(stored_docs, settings, term_sharding)
            added_postings = commit.replace("postings", postings, [SHARD]).withColumn(
                "_sign", F.lit(1)
            )
            commit.replace(
                "terms",
                term_sharding.laid_out(_aggregate_term_deltas(added_postings)),
                [SHARD],
            )
            commit.replace(
                "fields",
                _aggregate_field_deltas(
                    _lengths(stored_docs, settings).withColumn("_sign", F.lit(1))
                ),
            )

    @property
    def is_built(self) -> bool:
        return "postings" in self._store

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the changes whose `version` is newer than the last version applied to that document."""
        id_column = self._store.notes["id"]
        stored_docs = self._store.read("documents").filter(
            self._sharding(id_column).shards_of(changes)
        )
        applied_versions = stored_docs.filter(F.isnotnull(VERSION)).select(
            id_column, F.col(VERSION).alias("_applied")
        )
        return join_on(
            changes,
            applied_versions,
            [id_column],
            "left_anti",
            where=F.col(VERSION) <= F.col("_applied"),
        )

    def deletions(self, documents: DataFrame) -> DataFrame:
        """Return the changes that would delete every indexed document missing from `documents`."""
        id_column = self._store.notes["id"]
        has_terms = any_of(
            F.col("dl")[name] > 0 for name in self._store.notes["fields"]
        )
        live_docs = self._store.read("documents").filter(has_terms)
        missing_docs = live_docs.join(
            documents.select(id_column), id_column, "left_anti"
        )
        return missing_docs.select(
            id_column, (F.zeroifnull(VERSION) + 1).alias(VERSION)
        )

    def update(self, changes: DataFrame) -> None:
        """Upsert documents, given one row per id. A row whose fields are all null deletes the document.

        Each row needs a `version`. Only `pending` changes are applied, so batches can be replayed or reordered.
        """
        self._store.require_settings(analyzer=self._analyzer_identity())
        settings = self._store.notes
        id_column = self._store.notes["id"]
        id_sharding = self._sharding(id_column)
        term_sharding = self._sharding("term")
        new_docs = materialize(self._analyzed(self.pending(changes), settings))
        old_docs = materialize(
            id_sharding.rows_for(self._store.read("documents"), new_docs, id_column)
        )
        with self._store.commit() as commit:
            commit.merge(
                "documents",
                id_sharding.laid_out(new_docs),
                [id_column],
                partition_by=[SHARD],
            )
            postings = _prepare_postings_for_write(new_docs, settings, term_sharding)
            added_postings = commit.merge(
                "postings", postings, [id_column], new_docs, [SHARD]
            ).drop(SHARD)
            term_deltas = _aggregate_term_deltas(
                _union_with_sign(added_postings, _build_postings(old_docs, settings))
            )
            commit.append(
                "terms", term_sharding.laid_out(term_deltas), [SHARD], ["term"]
            )
            commit.append(
                "fields",
                _aggregate_field_deltas(
                    _union_with_sign(
                        _lengths(new_docs, settings), _lengths(old_docs, settings)
                    )
                ),
            )

    def postings(self, terms: DataFrame | None = None) -> DataFrame:
        """Return postings (`field`, `term`, id, `tf`, `positions`, field length `dl`), optionally only for `terms`."""
        postings = self._of_terms("postings", terms)
        return postings.select(
            "field", "term", self._store.notes["id"], "tf", "positions", "dl"
        )

    def lengths(self) -> DataFrame:
        return _lengths(self._store.read("documents"), self._store.notes)

    def term_statistics(self, terms: DataFrame | None = None) -> DataFrame:
        """Return the document frequency (`df`) and total term frequency (`ttf`) per field and term."""
        grouped = self._of_terms("terms", terms).groupBy("field", "term")
        return grouped.agg(F.sum("df").alias("df"), F.sum("ttf").alias("ttf")).filter(
            "df > 0"
        )

    def field_statistics(self) -> DataFrame:
        """Return each field's count of documents with at least one term (`field_docs`) and its total `tokens`."""
        grouped = self._store.read("fields").groupBy("field")
        return grouped.agg(
            F.sum("field_docs").alias("field_docs"), F.sum("tokens").alias("tokens")
        )

    def search(
        self, field: str, queries: Texts, size: int = 10, only: PairFilter = NO_FILTER
    ) -> DataFrame:
        """Return the same results as `multi_search` without reanalyzing documents. Filters can use the attributes."""
        queries, terms = self._asked(queries)
        id_column = self._store.notes["id"]
        in_field = F.col("field") == field
        corpus_stats = record(
            docs="field_docs", avgdl=F.try_divide("tokens", "field_docs")
        )
        statistics = (
            self.term_statistics(terms)
            .filter(in_field)
            .withColumn(
                "_corpus",
                self.field_statistics().filter(in_field).select(corpus_stats).scalar(),
            )
            .select("term", "df", "_corpus.docs", "_corpus.avgdl")
        )
        postings = self.postings(terms).filter(in_field)
        if only.document_columns:
            postings = postings.join(
                self._store.read("documents").select(id_column, *only.document_columns),
                id_column,
            )
        return rank_postings(
            queries, Postings(postings, statistics, id_column), size, only
        )

    def phrase_search(self, field: str, queries: Texts, slop: int = 0) -> DataFrame:
        """Run `phrase_search` on sparse token arrays rebuilt from the positions of the query terms only."""
        queries, terms = self._asked(queries)
        id_column = self._store.notes["id"]
        tokens = F.collect_list(
            F.transform("positions", lambda pos: record(pos=pos, value="term"))
        )
        by_document = (
            self.postings(terms).filter(F.col("field") == field).groupBy(id_column)
        )
        texts = by_document.agg(
            scatter_to_array(F.sort_array(F.flatten(tokens))).alias("_sparse")
        )
        frequencies = (
            self.term_statistics(terms)
            .filter(F.col("field") == field)
            .selectExpr("term", "ttf AS frequency")
        )
        return phrase_search(
            Texts(texts, id_column, "_sparse", as_column), queries, slop, frequencies
        )

    def _asked(self, queries: Texts) -> tuple[Texts, DataFrame]:
        self._store.require_settings(analyzer=self._analyzer_identity())
        queries = replace(queries, analyzer=self._analyzer)
        return queries, queries.tokens().select("term")

    def _sharding(self, key: str) -> Sharding:
        return Sharding(key, self._store.notes["shards"])

    def _of_terms(self, table: str, terms: DataFrame | None) -> DataFrame:
        table_df = self._store.read(table)
        spread_by = self._store.notes["id"] if table == "postings" else "field"
        return (
            table_df
            if terms is None
            else self._sharding("term").rows_for(table_df, terms, spread_by)
        )

    def _analyzer_identity(self) -> list:
        terms = (
            self._store.spark.sql("VALUES (0)")
            .select(self._analyzer(F.lit(_SAMPLE_TEXT)))
            .first()[0]
        )
        return [analyzer_name(self._analyzer), terms]

    def _analyzed(self, documents: DataFrame, settings: dict) -> DataFrame:
        """Return one row per document with its id, version, attributes, and each field's `terms` and length `dl`."""
        terms = with_once(
            documents,
            {
                "terms": record(
                    **{name: self._analyzer(name) for name in settings["fields"]}
                )
            },
        )
        lengths = record(
            **{
                name: F.array_size(F.array_compact(F.col("terms")[name]))
                for name in settings["fields"]
            }
        )
        version = F.col(VERSION).cast("long")
        return terms.select(
            settings["id"],
            version,
            *settings["attributes"],
            "terms",
            lengths.alias("dl"),
        )


def _explode_fields(documents: DataFrame, settings: dict, column: str) -> DataFrame:
    field_structs = (
        record(field=F.lit(name), **{column: F.col(column)[name]})
        for name in settings["fields"]
    )
    return documents.select(settings["id"], F.inline(F.array(*field_structs)))


def _build_postings(documents: DataFrame, settings: dict) -> DataFrame:
    return build_positional_postings(
        _explode_fields(documents, settings, "terms"), settings["id"], "field"
    )


def _prepare_postings_for_write(
    documents: DataFrame, settings: dict, term_sharding: Sharding
) -> DataFrame:
    """Build and shard postings for writing. During the shuffle, `tf` is dropped and `field` is integer-encoded."""
    field_names = F.lit(sorted(settings["fields"]))
    field = F.col("field")
    encoded = (
        _build_postings(documents, settings)
        .drop("tf")
        .withColumn("field", F.array_position(field_names, field).cast("int"))
    )
    sharded = term_sharding.laid_out(encoded, "field", settings["id"])
    decoded = sharded.withColumns(
        {"field": F.element_at(field_names, field), "tf": F.array_size("positions")}
    )
    return decoded.select(
        settings["id"], "field", "dl", "term", "tf", "positions", SHARD
    )


def _lengths(documents: DataFrame, settings: dict) -> DataFrame:
    return (
        _explode_fields(documents, settings, "dl")
        .filter("dl > 0")
        .select("field", settings["id"], "dl")
    )


def _union_with_sign(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("_sign", F.lit(1)).unionByName(
        removed.withColumn("_sign", F.lit(-1))
    )


def _aggregate_term_deltas(postings: DataFrame) -> DataFrame:
    """Compute the net change in term statistics. `_sign` is 1 for added postings and -1 for removed ones."""
    return postings.groupBy("field", "term").agg(
        F.expr("sum(_sign) AS df"), F.expr("sum(_sign * tf) AS ttf")
    )


def _aggregate_field_deltas(lengths: DataFrame) -> DataFrame:
    return lengths.groupBy("field").agg(
        F.expr("sum(_sign) AS field_docs"), F.expr("sum(_sign * dl) AS tokens")
    )
