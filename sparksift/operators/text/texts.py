"""A DataFrame of texts, and the token tables derived from it without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import (
    Analyzer,
    has_position_gaps,
    tokens_with_widths,
    standard,
    term_counts,
    term_positions,
)
from sparksift.functions.arrays import cumulative_sums
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import materialize


@dataclass(frozen=True)
class Texts:
    """A DataFrame of documents or queries, with a unique `id` column and a text column `field`.

    Methods accept the names of additional columns to include in their output.
    """

    rows: DataFrame
    id: str
    field: str
    analyzer: Analyzer = standard

    @property
    def terms(self) -> Column:
        """The analyzed terms, without the position gaps left by removed tokens."""
        tokens = self.analyzer(self.field)
        return F.array_compact(tokens) if has_position_gaps(self.analyzer) else tokens

    def analyzed(self, *extra_columns: str, gaps: bool = False) -> DataFrame:
        """Return one row per text with its `terms` (empty for null text). Set `gaps` to preserve position gaps."""
        terms = self.analyzer(self.field) if gaps else self.terms
        return with_once(self.rows, {"terms": F.coalesce(terms, F.array())}).select(
            self.id, *extra_columns, "terms"
        )

    def tokens(self, *extra_columns: str) -> DataFrame:
        """Return one row per token, with its zero-based `pos` and its `term`."""
        tokens = self.rows.select(
            self.id,
            *extra_columns,
            F.posexplode(self.analyzer(self.field)).alias("pos", "term"),
        )
        return tokens.filter("term IS NOT NULL")

    def distinct_terms(self, *extra_columns: str) -> DataFrame:
        """Return one row per text and distinct `term`, with the text's number of distinct terms as `term_count`."""
        deduplicated = with_once(self.rows, {"terms": F.array_distinct(self.terms)})
        with_counts = deduplicated.select(
            self.id, *extra_columns, "terms", F.array_size("terms").alias("term_count")
        )
        return with_counts.select(
            self.id, *extra_columns, "term_count", F.explode("terms").alias("term")
        )

    def postings(self, *extra_columns: str, positions: bool = False) -> DataFrame:
        """Return one row per text and distinct `term`, with term frequency `tf` and document length `dl`."""
        if positions:
            return build_positional_postings(
                self.analyzed(*extra_columns, gaps=True), self.id, *extra_columns
            )
        with_length = self.analyzed(*extra_columns).withColumn(
            "dl", F.array_size("terms")
        )
        return with_length.select(
            self.id, *extra_columns, "dl", F.inline(term_counts("terms"))
        )


def build_positional_postings(analyzed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `terms`, which may contain gaps, into one row per distinct `term` with `dl`, `tf` and `positions`."""
    with_length = analyzed.withColumn("dl", F.array_size(F.array_compact("terms")))
    return with_length.select(
        *extra_columns, "dl", F.inline(term_positions("terms"))
    ).filter("term IS NOT NULL")


def term_vectors(df: DataFrame, id_column: str, field: str) -> DataFrame:
    """Return `tf`, positions, code point offsets and corpus-wide `df` and `ttf` per text and standard-analyzer term."""
    tokenized = with_once(df, {"_pieces": tokens_with_widths(field)})
    with_offsets = with_once(
        tokenized,
        {"_tokens": F.col("_pieces.token"), "_ends": cumulative_sums("_pieces.width")},
    )

    def add_offsets(entry: Column) -> Column:
        starts = F.transform(
            entry["positions"],
            lambda pos: F.get("_ends", pos) - F.length(F.get("_tokens", pos)),
        )
        ends = F.transform(entry["positions"], lambda pos: F.get("_ends", pos))
        return entry.withField("start_offsets", starts).withField("end_offsets", ends)

    entries = F.transform(term_positions(F.transform("_tokens", F.lower)), add_offsets)
    vectors = materialize(with_offsets.select(id_column, F.inline(entries)))
    term_stats = vectors.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("ttf")
    )
    return lookup_join(vectors, term_stats, ["term"], spread_by=id_column)
