"""Relevance scoring: similarity models over term statistics, and score functions over field values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    as_column,
    count_true,
    product_of,
    sum_of,
)


@dataclass(frozen=True)
class TermStats:
    """Term frequency `tf`, document length `dl`, document frequency `df`, corpus size `docs`, mean length `avgdl`."""

    tf: Column
    dl: Column
    df: Column
    docs: Column
    avgdl: Column

    @classmethod
    def from_columns(cls) -> TermStats:
        return cls(*map(F.col, ("tf", "dl", "df", "docs", "avgdl")))

    @property
    def idf(self) -> Column:
        return F.ln(1 + (self.docs - self.df + 0.5) / (self.df + 0.5))


Similarity = Callable[[TermStats], Column]


def bm25(k1: float = 1.2, b: float = 0.75) -> Similarity:
    """Okapi BM25 (Robertson and Zaragoza 2009): `k1` sets term frequency saturation and `b` length normalization."""
    return (
        lambda term: term.idf
        * term.tf
        / (term.tf + k1 * (1 - b + b * term.dl / term.avgdl))
    )


BM25 = bm25()


def tf_idf(term: TermStats) -> Column:
    return (
        F.sqrt(term.tf) * (1 + F.ln((term.docs + 1) / (term.df + 1))) / F.sqrt(term.dl)
    )


def boolean(term: TermStats) -> Column:
    return F.signum(term.tf)


def decay(
    distance: Column,
    scale: float,
    offset: float = 0,
    score_at_scale: float = 0.5,
    curve: str = "gauss",
) -> Column:
    """Score 1 within `offset` of the origin, decaying to `score_at_scale` at `offset` + `scale`. Nulls score 1.

    `distance` is a numeric difference, `days_between` for timestamps, or a geographic distance.
    """
    scaled_distance = F.greatest(F.abs(distance) - offset, F.lit(0.0)) / scale
    if curve == "linear":
        return F.greatest(1 - (1 - score_at_scale) * scaled_distance, F.lit(0.0))
    return F.pow(
        score_at_scale,
        {"gauss": scaled_distance * scaled_distance, "exp": scaled_distance}[curve],
    )


def days_between(first: ColumnLike, second: ColumnLike) -> Column:
    return F.abs(F.unix_micros(first) - F.unix_micros(second)) / 86_400e6


_MODIFIERS = {
    "none": lambda value: value,
    "log": F.log10,
    "log1p": lambda value: F.log10(1 + value),
    "log2p": lambda value: F.log10(2 + value),
    "ln": F.ln,
    "ln1p": F.log1p,
    "ln2p": lambda value: F.ln(2 + value),
    "square": lambda value: value * value,
    "sqrt": F.sqrt,
    "reciprocal": lambda value: F.try_divide(F.lit(1), value),
}


def field_value_factor(
    field: ColumnLike, modifier: str = "none", factor: float = 1, missing: float = 0
) -> Column:
    """Compute a score from a numeric field. Negative values are clamped to 0."""
    return _MODIFIERS[modifier](
        F.greatest(F.coalesce(field, F.lit(missing)) * factor, F.lit(0.0))
    )


def saturation(
    feature: ColumnLike, pivot: Column | float, exponent: float = 1
) -> Column:
    """Return a score that rises from 0 toward 1 and is 0.5 at `pivot`. An exponent above 1 gives a sigmoid."""
    value = F.pow(feature, exponent)
    return F.when(
        as_column(feature) > 0, value / (value + F.pow(pivot, exponent))
    ).otherwise(0.0)


def log_feature(feature: ColumnLike, scaling_factor: float) -> Column:
    return F.when(
        as_column(feature) > 0, F.ln(scaling_factor + as_column(feature))
    ).otherwise(0.0)


def proximity_score(distance: Column, pivot: float) -> Column:
    """Return a score of 1 at the origin, 0.5 at distance `pivot`, and 0 for nulls."""
    return F.zeroifnull(pivot / (pivot + distance))


def random_score(field: ColumnLike, seed: int | Column) -> Column:
    """Return a uniform score in [0, 1) that is deterministic for a given seed and field value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), field), 11) / float(1 << 53)


def combine(scores: Sequence[Column], mode: str) -> Column:
    """Combine the non-null scores using multiply, sum, avg, first, max or min; return null if all are null."""
    first_score = F.coalesce(*scores)
    combiners = {
        "first": lambda: first_score,
        "max": lambda: F.array_max(F.array(*scores)),
        "min": lambda: F.array_min(F.array(*scores)),
        "sum": lambda: F.when(
            F.isnotnull(first_score), sum_of(map(F.zeroifnull, scores))
        ),
        "avg": lambda: F.try_divide(
            sum_of(map(F.zeroifnull, scores)), count_true(map(F.isnotnull, scores))
        ),
        "multiply": lambda: F.when(
            F.isnotnull(first_score),
            product_of(F.coalesce(s, F.lit(1)) for s in scores),
        ),
    }
    return combiners[mode]()


def required_matches(spec: ColumnLike, num_optional: Column) -> Column:
    """Resolve a minimum-should-match spec to a clause count, clamped between 1 and `num_optional`.

    `spec` is a count such as '2' or a percentage such as '75%', rounded down. A negative value is how many may
    be missing. 'a<spec' requires all clauses when there are at most `a`. Any other value requires one match.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract(spec, r"(?s)\A(?:(\d+)<)?(?:(-?)(\d+)(%?)\z)?", group)

    spec_value = extract_group(3).try_cast("double")
    clause_count = F.when(
        extract_group(4) == "%", F.floor(num_optional * spec_value / 100)
    ).otherwise(spec_value)
    num_required = (
        F.when(num_optional <= extract_group(1).try_cast("double"), num_optional)
        .when(extract_group(2) == "-", num_optional - clause_count)
        .otherwise(clause_count)
    )
    return F.least(F.greatest(num_required, F.lit(1)), num_optional).cast("int")
