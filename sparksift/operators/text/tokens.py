"""Token filters over a DataFrame of `pos` and `term`. They rewrite, drop and stack tokens, preserving positions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import holds
from sparksift.functions.normalizers import Normalizer, normalize
from sparksift.functions.patterns import fits
from sparksift.operators.text.rules import TextRules, expand_synonyms, with_stems
from sparksift.operators.text.texts import Texts
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import top_rows


@dataclass(frozen=True)
class Tokens:
    """The tokens of a corpus. `stacked` flags tokens that a filter added at another token's position."""

    rows: DataFrame
    id: str

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        return cls(texts.tokens().withColumn("stacked", F.lit(False)), texts.id)

    @classmethod
    def with_synonyms(
        cls, texts: Texts, rules: TextRules, keep_original: bool = True
    ) -> Tokens:
        """Start a filter chain with each synonym at the start of its match, optionally keeping the matched tokens."""
        synonyms = expand_synonyms(texts, rules)
        originals = cls.of(texts).rows
        if not keep_original:
            matched_positions = synonyms.selectExpr(
                texts.id, "explode(sequence(pos, pos + pos_length - 1)) AS pos"
            )
            originals = originals.join(
                matched_positions, [texts.id, "pos"], "left_anti"
            )
        return cls(
            originals.union(
                synonyms.select(texts.id, "pos", "synonym", F.lit(keep_original))
            ),
            texts.id,
        )

    def rewrite(self, *normalizers: Normalizer, when: Column | None = None) -> Tokens:
        """Apply normalizers to every term, or only to those that satisfy `when`."""
        normalized = normalize("term", normalizers)
        term = (
            normalized
            if when is None
            else F.when(when, normalized).otherwise(F.col("term"))
        )
        return replace(self, rows=with_once(self.rows, {"term": term}))

    def keep(self, condition: Column) -> Tokens:
        return replace(self, rows=self.rows.filter(condition))

    def keep_length(self, min_length: int = 1, max_length: int = 2**31 - 1) -> Tokens:
        return self.keep(F.length("term").between(min_length, max_length))

    def drop_pattern(self, pattern: str) -> Tokens:
        """Drop tokens whose entire term matches `pattern`, for example to remove numbers."""
        return self.keep(~holds(fits("term", pattern)))

    def keep_words(self, words: DataFrame) -> Tokens:
        return replace(
            self,
            rows=lookup_join(
                self.rows, words, ["term"], "left_semi", spread_by=self.id
            ),
        )

    def drop_words(self, words: DataFrame) -> Tokens:
        return replace(
            self,
            rows=lookup_join(
                self.rows, words, ["term"], "left_anti", spread_by=self.id
            ),
        )

    def limit(self, count: int) -> Tokens:
        """Keep the first `count` remaining tokens of each text."""
        return replace(
            self,
            rows=top_rows(self.rows, ["pos", "stacked", "term"], count, [self.id]).drop(
                "rank"
            ),
        )

    def unique(self, same_position: bool = False) -> Tokens:
        """Deduplicate terms per text, or per position with `same_position`, keeping the first occurrence."""
        keys = [self.id, "term", "pos"] if same_position else [self.id, "term"]
        deduplicated = self.rows.groupBy(*keys).agg(
            F.expr("min(2L * pos + int(stacked))").alias("_first")
        )
        columns = (
            self.id,
            "int(_first div 2) AS pos",
            "term",
            "_first % 2 = 1 AS stacked",
        )
        return replace(self, rows=deduplicated.selectExpr(*columns))

    def stack(self, *normalizers: Normalizer, when: Column | None = None) -> Tokens:
        """Add each normalizer's output as a token at the same position, if it differs from the original term."""
        condition = F.lit(True) if when is None else when
        variants = F.array(
            "term",
            *(
                F.when(condition, normalizer(F.col("term")))
                for normalizer in normalizers
            ),
        )
        distinct_variants = F.posexplode(
            F.array_distinct(F.array_compact(variants))
        ).alias("_variant", "_form")
        stacked = self.rows.select("*", distinct_variants)
        columns = self.id, "pos", "_form AS term", "stacked OR _variant > 0 AS stacked"
        return replace(self, rows=stacked.selectExpr(*columns))

    def stem(self, rules: TextRules, keep_original: bool = False) -> Tokens:
        """Replace terms with their stems, or keep both with `keep_original`. Each distinct term is stemmed once."""
        stems = with_stems(self.rows.select("term").distinct(), rules).drop("reason")
        joined = replace(
            self, rows=lookup_join(self.rows, stems, ["term"], spread_by=self.id)
        )
        stemmed = (joined.stack if keep_original else joined.rewrite)(
            lambda _: F.col("stem")
        )
        return replace(self, rows=stemmed.rows.drop("stem"))

    def with_payloads(self, delimiter: str = "|") -> DataFrame:
        """End a filter chain by splitting tokens such as 'lamp|2.5' into a term and a numeric `payload`."""
        payload = F.split_part("term", F.lit(delimiter), F.lit(2)).try_cast("double")
        return self.rows.withColumns(
            {"payload": payload, "term": F.substring_index("term", delimiter, 1)}
        )
