"""Toxic passage detection using maximal scoring segments of token log-odds.

Averaging over a long text dilutes a few toxic sentences, so each text is scored by its highest-scoring segments
instead, and by how unlikely those segments are to occur by chance in a clean text of the same length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import total
from sparksift.llm.additive import logistic
from sparksift.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from sparksift.llm.rows import BoundedCache, each, sanitize_text, with_computed_columns
from sparksift.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    fit_extreme_values,
    find_maximal_segments,
)
from sparksift.plans.scratch import materialize

# Kana and ideographs are written without spaces, so each is a token. Elsewhere a token is a run of word characters.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_STEM_CHARS = 5
_PASSAGES_SCHEMA = "array<struct<start:long,end:long,log_odds:double,expected:double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    # Dirichlet prior pseudo-count per term, split between the classes in proportion to their size.
    prior: float = 1.0
    # Minimum log-odds and G statistic for a toxic term. Uses p < 0.0001 because thousands of terms are tested.
    min_log_odds: float = 2.0
    min_significance: float = 15.1
    # Fraction of toxic tokens in a toxic passage. Determines the log-odds of non-toxic tokens.
    passage_density: float = 0.1
    # E-value threshold: a passage is significant if its expected count in a clean text of equal length is below this.
    max_expected: float = 0.1
    # Maximum vocabulary size. The most significant terms are kept.
    max_terms: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for toxic terms and all `other_tokens`, plus the calibration from segment scores to a probability."""

    log_odds: Mapping[str, float]
    other_tokens: float
    chance: ExtremeValueDistribution
    max_expected: float
    intercept: float = 0.0
    slope: float = 0.0

    def passages(self, weights: list[float]) -> list[Segment]:
        """Return the significant segments given per-token log-odds, where 0 marks a non-toxic token."""
        hits = list(compress(count(), weights))
        # Collapse the tokens between two hits into one negative score, so the scan alternates gaps and hits.
        score_pairs = (
            ((pos - prev - 1) * self.other_tokens, weights[pos])
            for prev, pos in zip([-1, *hits], hits)
        )
        min_surprise = -math.log(self.max_expected)
        return [
            Segment(
                hits[segment.start // 2], hits[segment.end // 2 - 1] + 1, segment.score
            )
            for segment in find_maximal_segments(
                score for pair in score_pairs for score in pair
            )
            if self.chance.surprise(segment.score, len(weights)) >= min_surprise
        ]

    def surprise(self, passages: list[Segment], num_tokens: int) -> float:
        return self.chance.joint_surprise(
            [passage.score for passage in passages], num_tokens
        )

    def probability(self, surprise: float) -> float:
        return float(logistic(self.intercept + self.slope * math.log1p(surprise)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add each text's significant toxic `passages`, their joint `surprise`, and its toxicity probability `score`.

    Each passage has a `start` and exclusive `end` in code points, its `log_odds`, and the number of such passages
    `expected` by chance. Texts with no passages, including null and empty texts, get the minimum score.
    """

    def make_scorer():
        get_weight = _token_weights(model.log_odds)

        def score_text(value: str) -> tuple:
            tokens = _TOKEN.findall(value)
            segments = model.passages(list(map(get_weight, tokens)))
            spans = (
                [token.span() for token in _TOKEN.finditer(value)] if segments else []
            )
            passages = [
                (
                    spans[start][0],
                    spans[end - 1][1],
                    score,
                    math.exp(-model.chance.surprise(score, len(tokens))),
                )
                for start, end, score in segments
            ]
            surprise = model.surprise(segments, len(tokens))
            return model.probability(surprise), surprise, passages

        return each(score_text)

    return with_computed_columns(
        docs,
        sanitize_text(text),
        f"score double, surprise double, passages {_PASSAGES_SCHEMA}",
        make_scorer,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
    max_examples: int = MAX_EXAMPLES,
    id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_examples` labelled documents, where label 1 means toxic.

    Terms are lowercased tokens and their stems, counted once per text. Null labels are ignored. If no term is
    significant (e.g. when a class has no examples), every text's score is the smoothed fraction of toxic examples.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, label, max_examples, id, text)
    )
    terms = with_computed_columns(
        examples, F.col("text"), "terms array<string>", lambda: each(_distinct_terms)
    )
    counts = materialize(
        terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    stats = _TermStats(
        *counts.agg(total("toxic") + 1, total("clean") + 1).first(), settings
    )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    lexicon = (
        _independent_counts(examples, counts, stats)
        .select(
            "term",
            stats.weight(toxic_count, clean_count).alias("weight"),
            stats.chance_in_clean(clean_count).alias("chance"),
            stats.weight(toxic_count, _decrement(clean_count)).alias("without_clean"),
            stats.weight(_decrement(toxic_count), clean_count).alias("without_toxic"),
        )
        .filter("without_clean > 0")
        .toArrow()
        .sort_by("term")
        .to_pydict()
    )

    def get_log_odds(column: str) -> dict[str, float]:
        return {
            term: weight
            for term, weight in zip(lexicon["term"], lexicon[column])
            if weight
        }

    background_weight, null_distribution = _fit_background(
        np.array(lexicon["weight"]), np.array(lexicon["chance"]), settings
    )
    model = ToxicityModel(
        get_log_odds("weight"),
        background_weight,
        null_distribution,
        settings.max_expected,
    )
    return _calibrate(
        model,
        examples,
        {0: get_log_odds("without_clean"), 1: get_log_odds("without_toxic")},
    )


def _token_terms(token: str) -> tuple[str, ...]:
    """Return the lowercased token and, if it is long enough, a prefix stem that matches its other inflections."""
    word = token.lower()
    return (word, f"{word[:_STEM_CHARS]}*") if len(word) >= _STEM_CHARS else (word,)


def _distinct_terms(text: str) -> tuple[list[str]]:
    return (
        list(
            {
                term
                for token in set(_TOKEN.findall(text))
                for term in _token_terms(token)
            }
        ),
    )


def _token_weights(log_odds: Mapping[str, float]) -> Callable[[str], float]:
    return BoundedCache(
        lambda token: max(log_odds.get(term, 0.0) for term in _token_terms(token))
    ).__getitem__


def _decrement(value: Column) -> Column:
    return F.greatest(value - 1, F.lit(0))


@dataclass(frozen=True)
class _TermStats:
    """Term statistics computed from a term's per-class counts and the class totals across all terms."""

    all_toxic: int
    all_clean: int
    settings: ToxicitySettings

    @property
    def toxic_share(self) -> float:
        return self.all_toxic / (self.all_toxic + self.all_clean)

    def chance_in_clean(self, clean_count: Column) -> Column:
        return (
            clean_count + self.settings.prior * (1 - self.toxic_share)
        ) / self.all_clean

    def significance(self, toxic_count: Column, clean_count: Column) -> Column:
        def g_component(observed: Column, proportion: float) -> Column:
            return F.when(
                observed > 0,
                observed * F.log(observed / (toxic_count + clean_count) / proportion),
            ).otherwise(0.0)

        return 2 * (
            g_component(toxic_count, self.toxic_share)
            + g_component(clean_count, 1 - self.toxic_share)
        )

    def weight(self, toxic_count: Column, clean_count: Column) -> Column:
        """Return the log-odds between the class posterior means, or 0 if the term misses a toxicity threshold."""
        toxic_prob = (
            toxic_count + self.settings.prior * self.toxic_share
        ) / self.all_toxic
        log_odds = F.log(toxic_prob / self.chance_in_clean(clean_count))
        is_significant = (
            self.significance(toxic_count, clean_count)
            >= self.settings.min_significance
        )
        return F.when(
            is_significant & (log_odds >= self.settings.min_log_odds), log_odds
        ).otherwise(0.0)


def _independent_counts(
    examples: DataFrame, counts: DataFrame, stats: _TermStats
) -> DataFrame:
    """Recount candidate toxic terms, discounting occurrences explained by other terms.

    Every rare word in a heavily duplicated toxic text appears toxic. To correct for this, each toxic text is
    attributed to its most significant term (its `cause`), which counts once per distinct pair of neighbouring tokens.
    Other terms count by their effective number of contexts per cause: the number of texts if all contexts differ,
    but about one for a cluster of duplicates.
    """
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    candidates = materialize(
        counts.filter(stats.weight(toxic_count, _decrement(clean_count)) > 0)
        .withColumn("significance", stats.significance(toxic_count, clean_count))
        .orderBy(F.desc("significance"), "term")
        .limit(stats.settings.max_terms)
    )
    significance = dict(candidates.select("term", "significance").collect())

    def rank_candidates(token: str) -> list[tuple[float, str]]:
        return sorted(
            (
                (significance[term], term)
                for term in _token_terms(token)
                if term in significance
            ),
            reverse=True,
        )

    def make_attributor():
        candidate_cache = BoundedCache(rank_candidates)

        def attribute_terms(value: str) -> tuple:
            tokens = _TOKEN.findall(value)
            token_candidates = list(map(candidate_cache.__getitem__, tokens))
            causes = [term for _, term in max(token_candidates, default=[])]
            positions = {
                term: pos
                for pos in compress(count(), token_candidates)
                for _, term in token_candidates[pos]
            }
            contexts = {
                term: " ".join(tokens[max(pos - 1, 0) : pos + 2])
                for term, pos in positions.items()
            }
            return (
                [
                    (term, None if term in causes else causes[0], context)
                    for term, context in contexts.items()
                ],
            )

        return each(attribute_terms)

    output_schema = "found array<struct<term:string,cause:string,context:string>>"
    effective_counts = (
        with_computed_columns(
            examples.filter("label = 1"), F.col("text"), output_schema, make_attributor
        )
        .select(F.inline("found"))
        .groupBy("term", "cause", "context")
        .count()
        .groupBy("term", "cause")
        .agg(
            F.expr(
                "if(cause IS NULL, count(*), sum(count) * sum(count) div sum(count * count)) AS effective"
            )
        )
        .groupBy("term")
        .agg(F.sum("effective").alias("toxic"))
    )
    return effective_counts.join(
        F.broadcast(candidates.select("term", "clean")), "term"
    )


def _fit_background(
    weights: np.ndarray, probs: np.ndarray, settings: ToxicitySettings
) -> tuple[float, ExtremeValueDistribution]:
    """Return the non-toxic token log-odds, low enough to give clean text negative drift, and the null distribution."""
    weights, probs = weights[weights > 0], probs[weights > 0]
    background_weight = math.log1p(-settings.passage_density)
    if not len(weights):
        return background_weight, ExtremeValueDistribution()
    probs = probs / max(1.0, 2 * probs.sum())
    background_prob = 1 - probs.sum()
    background_weight = min(
        background_weight, float(-2 * (probs @ weights) / background_prob)
    )
    return background_weight, fit_extreme_values(
        np.append(weights, background_weight), np.append(probs, background_prob)
    )


def _calibrate(
    model: ToxicityModel,
    examples: DataFrame,
    leave_one_out_log_odds: dict[int, dict[str, float]],
) -> ToxicityModel:
    """Fit the mapping from surprise to probability, scoring each example with leave-one-out log-odds."""

    def make_scorer():
        weight_fns = {
            label: _token_weights(log_odds)
            for label, log_odds in leave_one_out_log_odds.items()
        }

        def score_example(example: dict) -> tuple:
            tokens = _TOKEN.findall(example["text"])
            return (
                model.surprise(
                    model.passages(list(map(weight_fns[example["label"]], tokens))),
                    len(tokens),
                ),
            )

        return each(score_example)

    scored = with_computed_columns(
        examples, F.struct("text", "label"), "surprise double", make_scorer
    )
    binned_counts = scored.groupBy(F.round(F.log1p("surprise"), 2), "label").count()
    intercept, slope = _fit_logistic(sorted(binned_counts.collect()))
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic(counts: Iterable[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit intercept and slope to (value, label, count) rows. Weak priors keep both finite under perfect separation."""
    values, labels, weights = np.array([*counts, (0.0, 0, 1.0), (0.0, 1, 0.1)]).T
    design = np.column_stack([np.ones_like(values), values])
    ridge = np.diag([0.0, 0.1])
    coefs = np.zeros(2)
    for _ in range(200):
        probs = logistic(design @ coefs)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - ridge @ coefs
        )
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)
