"""Rule-based text analysis: word lists, stemming and synonyms. Rule tables can be of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import shingles
from sparksift.functions.columns import record
from sparksift.operators.text.texts import Texts
from sparksift.operators.text.vocabulary import (
    compare_vocabularies,
    document_frequencies,
)
from sparksift.plans.joins import lookup_join
from sparksift.plans.scratch import materialize

# Stemming rule kinds, in order of precedence.
STEMMING_KINDS = ("override", "protected", "suffix")


@dataclass(frozen=True)
class TextRules:
    """A rule table with `rule_id`, `kind`, `match_text` and `replacement`. Ties are broken by lowest `rule_id`."""

    table: DataFrame

    def of_kind(self, *kinds: str) -> DataFrame:
        return self.table.filter(F.col("kind").isin(*kinds))

    def words(self, kind: str) -> DataFrame:
        """Return the word list for `kind` as a DataFrame of distinct `term` values."""
        return self.of_kind(kind).select(F.col("match_text").alias("term")).distinct()


def with_stems(
    terms: DataFrame,
    rules: TextRules,
    kinds: Sequence[str] = STEMMING_KINDS,
    min_stem_length: int = 3,
) -> DataFrame:
    """Add `stem` and `reason` (the kind of rule applied) to distinct rows with a `term` column.

    Overrides replace the term, and protected terms are left unchanged. Otherwise, the longest matching suffix
    that leaves at least `min_stem_length` characters is replaced, in a single pass.
    """
    is_suffix = F.col("kind") == "suffix"
    rule = record(
        precedence=F.array_position(F.lit(list(STEMMING_KINDS)), F.col("kind")),
        shortening=-F.length("match_text"),
        rule_id="rule_id",
        kind="kind",
        ending=F.expr("if(kind = 'protected', match_text, coalesce(replacement, ''))"),
    )
    grouped_rules = rules.of_kind(*kinds).groupBy(
        is_suffix.alias("_is_suffix"), F.col("match_text").alias("_text")
    )
    suffix_lengths = (
        rules.of_kind("suffix").agg(F.collect_set(F.length("match_text"))).scalar()
    )
    suffixes = F.transform(
        F.filter(
            "_lengths", lambda length: length + min_stem_length <= F.length("term")
        ),
        lambda length: record(_is_suffix=F.lit(True), _text=F.right("term", length)),
    )
    join_keys = F.array_append(suffixes, record(_is_suffix=F.lit(False), _text="term"))
    keyed = terms.withColumn("_lengths", suffix_lengths).select(
        *terms.columns, F.inline(join_keys)
    )
    matched = lookup_join(
        keyed,
        grouped_rules.agg(F.min(rule).alias("_rule")),
        ["_is_suffix", "_text"],
        "left",
        spread_by="term",
    )
    return (
        matched.groupBy(*terms.columns)
        .agg(F.min("_rule").alias("_rule"))
        .selectExpr(
            *terms.columns,
            "coalesce(left(term, length(term) + _rule.shortening) || _rule.ending, term) AS stem",
            "coalesce(_rule.kind, 'none') AS reason",
        )
    )


def generate_inflections(stems: DataFrame, rules: TextRules) -> DataFrame:
    """Generate every `term` that the suffix rules reduce to one of the given `stem` values."""
    endings = stems.selectExpr(
        "stem",
        "explode(transform(sequence(0, length(stem)), n -> right(stem, n))) AS _ending",
    )
    suffixes = rules.of_kind("suffix").selectExpr(
        "coalesce(replacement, '') AS _ending", "match_text"
    )
    inflections = lookup_join(
        endings, suffixes, ["_ending"], spread_by="stem"
    ).selectExpr(
        "stem AS _wanted",
        "left(stem, length(stem) - length(_ending)) || match_text AS term",
    )
    candidates = inflections.union(stems.select("stem", "stem")).distinct()
    return (
        with_stems(candidates, rules, ["suffix"])
        .filter("stem = _wanted")
        .select("stem", "term")
    )


def stem_vocabulary(texts: Texts, rules: TextRules) -> DataFrame:
    """Return each term with its stem, `df` and `stem_df`, the number of texts containing any term with that stem."""
    stems = materialize(
        with_stems(document_frequencies(texts.rows, texts.terms), rules)
    )
    # Document frequency only needs recomputing for stems shared by multiple terms.
    shared_stems = stems.groupBy("stem").count().filter("count > 1")
    conflated_terms = stems.join(shared_stems, "stem", "left_semi").select(
        "term", "stem"
    )
    postings = lookup_join(
        texts.distinct_terms(), conflated_terms, ["term"], spread_by=texts.id
    )
    stem_counts = postings.groupBy("stem").agg(
        F.count_distinct(texts.id).alias("stem_df")
    )
    with_counts = lookup_join(stems, stem_counts, ["stem"], "left", spread_by="term")
    return with_counts.select(
        "term", "stem", "reason", "df", F.coalesce("stem_df", "df").alias("stem_df")
    )


def expand_synonyms(texts: Texts, rules: TextRules) -> DataFrame:
    """Return the `synonym` for each rule match, a span of `pos_length` tokens starting at `pos`.

    Rules match only the original tokens, so expansion is not recursive. All overlapping matches apply.
    """
    phrases = Texts(
        rules.of_kind("synonym").filter("replacement IS NOT NULL"),
        "rule_id",
        "match_text",
        texts.analyzer,
    )
    synonyms = (
        phrases.analyzed("replacement")
        .filter("array_size(terms) > 0")
        .selectExpr("terms[0] AS term", "terms AS _phrase", "replacement AS synonym")
        .distinct()
    )
    max_phrase_length = synonyms.agg(F.max(F.array_size("_phrase"))).scalar()
    tokens = (
        texts.analyzed()
        .select("*", F.posexplode("terms").alias("pos", "term"))
        .select(
            texts.id,
            "pos",
            "term",
            F.slice("terms", F.col("pos") + 1, max_phrase_length).alias("_ahead"),
        )
    )
    matches_phrase = F.expr("slice(_ahead, 1, array_size(_phrase)) = _phrase")
    return lookup_join(
        tokens, synonyms, ["term"], spread_by=texts.id, where=matches_phrase
    ).selectExpr(
        texts.id,
        "pos",
        "array_size(_phrase) AS pos_length",
        "synonym",
        "array_join(_phrase, ' ') AS original",
    )


def shingle_counts(
    texts: Texts, sizes: Sequence[int], common_words: DataFrame
) -> DataFrame:
    """Return word shingles with `df` and `ttf`. `is_common_gram` flags bigrams containing one of `common_words`."""
    counts = compare_vocabularies(
        texts.analyzed(), {size: shingles("terms", size) for size in sizes}, "words"
    )
    counts = counts.withColumnRenamed("term", "shingle")
    for flag, word_index in (("_first", 1), ("_last", -1)):
        keyed = counts.withColumn("term", F.substring_index("shingle", " ", word_index))
        counts = lookup_join(
            keyed,
            common_words.withColumn(flag, F.lit(True)),
            ["term"],
            "left",
            spread_by="shingle",
        )
    return counts.selectExpr(
        "shingle",
        "words",
        "ttf",
        "df",
        "words = 2 AND coalesce(_first, _last, false) AS is_common_gram",
    )
