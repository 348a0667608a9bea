"""Corpus vocabularies and term statistics. Term counts are aggregated map-side, before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions import analysis, metrics
from sparksift.functions.columns import (
    ColumnLike,
    NamedColumns,
    alias_columns,
    as_column,
    record,
)
from sparksift.functions.normalizers import Normalizer, normalize
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import union_with_labels, with_once
from sparksift.plans.scratch import materialize

Gram = Callable[[Column], Column]


def document_frequencies(
    df: DataFrame, terms: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return each `term` in an array column with its document frequency `df`, the number of rows containing it."""
    exploded = df.select(*by, F.explode(F.array_distinct(terms)).alias("term"))
    return exploded.groupBy(*by, "term").agg(F.count("*").alias("df"))


def term_statistics(
    df: DataFrame, terms: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Like `document_frequencies`, but also return the total term frequency `ttf`."""
    term_counts = df.select(*by, F.inline(analysis.term_counts(terms)))
    return term_counts.groupBy(*by, "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("ttf")
    )


def _explode_variants(
    df: DataFrame, variants: Mapping[object, Column], label_col: str, *keep_cols: str
) -> DataFrame:
    structs = (
        record(**{label_col: F.lit(name)}, _terms=terms)
        for name, terms in variants.items()
    )
    return df.select(*keep_cols, F.inline(F.array(*structs)))


def compare_vocabularies(
    df: DataFrame, variants: Mapping[object, Column], label_col: str
) -> DataFrame:
    """Compute `term_statistics` for several tokenization variants in one scan. `label_col` identifies the variant."""
    return term_statistics(
        _explode_variants(df, variants, label_col), "_terms", [label_col]
    )


def build_gram_table(
    df: DataFrame, terms: ColumnLike, gram_fns: Mapping[str, Gram]
) -> DataFrame:
    """Build the n-gram index for substring search, mapping each `kind` and `gram` to every `term` that yields it."""
    vocabulary = df.select(F.explode(terms).alias("term")).distinct()
    grams = _explode_variants(
        vocabulary,
        {kind: fn(F.col("term")) for kind, fn in gram_fns.items()},
        "kind",
        "term",
    )
    return grams.select(
        "kind", F.explode(F.array_distinct("_terms")).alias("gram"), "term"
    )


def gram_frequencies(
    df: DataFrame, terms: ColumnLike, gram_fns: Mapping[str, Gram]
) -> DataFrame:
    """Return the document frequency `df` for each `kind` and `gram`."""
    variants = {
        kind: F.flatten(F.transform("_words", fn)) for kind, fn in gram_fns.items()
    }
    grams = _explode_variants(
        with_once(df, {"_words": F.array_distinct(terms)}), variants, "kind"
    )
    return document_frequencies(grams, "_terms", ["kind"]).withColumnRenamed(
        "term", "gram"
    )


def split_compounds(df: DataFrame, field: str, dictionary: DataFrame) -> DataFrame:
    """Split each distinct `word` into subwords, one row per `piece` and `kind`, with the word's document frequency.

    Kind 'delimiter' splits on punctuation and case changes. Kind 'dictionary' matches substrings of the word
    against the `term` column of `dictionary`. Subwords equal to the whole word are excluded.
    """
    words = materialize(
        document_frequencies(df, analysis.whitespace(field)).withColumnRenamed(
            "term", "word"
        )
    )
    term_lengths = dictionary.agg(
        F.collect_set(F.nullifzero(F.length("term")))
    ).scalar()
    substrings = (
        words.withColumn("_lengths", term_lengths)
        .withColumn("_length", F.explode("_lengths"))
        .select(
            "word",
            F.explode(
                F.array_distinct(analysis.substrings(F.lower("word"), F.col("_length")))
            ).alias("piece"),
            "df",
        )
    )
    dictionary_terms = dictionary.select(F.col("term").alias("piece"))
    pieces_by_kind = {
        "delimiter": words.select(
            "word", F.explode(analysis.word_pieces("word")).alias("piece"), "df"
        ),
        "dictionary": lookup_join(
            substrings, dictionary_terms, ["piece"], "left_semi", spread_by="word"
        ),
    }
    return (
        union_with_labels("kind", pieces_by_kind)
        .filter("piece != lower(word)")
        .distinct()
    )


def normalized_keywords(
    df: DataFrame, field: str, normalizers: Sequence[Normalizer]
) -> DataFrame:
    """Return each distinct value of `field` with its `normalized` form and the row counts for both."""
    counts = (
        df.filter(F.isnotnull(field))
        .groupBy(field)
        .agg(F.count("*").alias("doc_count"))
    )
    keywords = materialize(
        counts.select(
            field, normalize(field, normalizers).alias("normalized"), "doc_count"
        )
    )
    normalized_counts = keywords.groupBy("normalized").agg(
        F.sum("doc_count").alias("normalized_count")
    )
    return lookup_join(keywords, normalized_counts, ["normalized"], spread_by=field)


def phonetic_groups(df: DataFrame, name_col: ColumnLike) -> DataFrame:
    """Group similar-sounding names by the Soundex `code` of their ASCII letters."""
    letters = F.upper(F.regexp_replace(name_col, "[^A-Za-z]+", ""))
    spelling_counts = (
        df.groupBy(letters.alias("spelling")).count().filter("spelling != ''")
    )
    return spelling_counts.groupBy(F.soundex("spelling").alias("code")).agg(
        F.sum("count").alias("doc_count"),
        F.count("*").alias("spellings"),
        metrics.most_frequent("spelling", "count").alias("top_spelling"),
    )


def path_hierarchy(
    df: DataFrame, path: ColumnLike, sums: NamedColumns, delimiter: str = "/"
) -> DataFrame:
    """Roll up row counts and `sums` to every ancestor of each path. `exact_count` excludes descendants."""
    leaves = df.groupBy(as_column(path).alias("_leaf")).agg(
        F.count("*").alias("_rows"),
        *alias_columns({name: F.sum(value) for name, value in sums.items()}),
    )
    ancestors = leaves.withColumn(
        "path", F.explode(analysis.path_ancestors("_leaf", delimiter))
    )
    return ancestors.groupBy("path").agg(
        F.sum("_rows").alias("doc_count"),
        F.expr("sum(if(path = _leaf, _rows, 0))").alias("exact_count"),
        *alias_columns({name: F.zeroifnull(F.sum(name)) for name in sums}),
    )
