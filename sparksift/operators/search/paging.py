"""Sorting and pagination of search hits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, score_key
from sparksift.plans.joins import join_on
from sparksift.plans.ranking import top_rows, with_rank


@dataclass(frozen=True)
class SortKey:
    """A sort expression and its direction. Nulls sort last unless `nulls_first` is set."""

    value: ColumnLike
    descending: bool = False
    nulls_first: bool = False

    @property
    def order(self) -> Column:
        if self.descending:
            return (
                F.desc_nulls_first(self.value)
                if self.nulls_first
                else F.desc_nulls_last(self.value)
            )
        return (
            F.asc_nulls_first(self.value)
            if self.nulls_first
            else F.asc_nulls_last(self.value)
        )

    def is_beyond(self, cursor_value) -> Column:
        value = as_column(self.value)
        if cursor_value is None:
            return value.isNotNull() if self.nulls_first else F.lit(False)
        is_after = value < cursor_value if self.descending else value > cursor_value
        return is_after if self.nulls_first else is_after | value.isNull()


def to_sort_columns(sort_keys: Sequence[SortKey]) -> list[Column]:
    return [key.order for key in sort_keys]


def score_sort_order(
    tie_breaker: ColumnLike, score: ColumnLike = "score"
) -> list[ColumnLike]:
    """Return sort columns for descending score (compared at six decimal places), then ascending `tie_breaker`."""
    return [F.desc(score_key(score)), tie_breaker]


def with_collation(text: ColumnLike, locale: str, strength: str = "primary") -> Column:
    """Apply a locale's collation. Primary strength ignores case and accents, secondary only case, tertiary neither."""
    suffix = {"primary": "_CI_AI", "secondary": "_CI", "tertiary": ""}[strength]
    return F.collate(text, f"{locale}{suffix}")


def sorts_after(sort_keys: Sequence[SortKey], cursor: Sequence) -> Column:
    """Return a predicate for rows that sort after `cursor`, which holds one value per sort key."""
    is_after = F.lit(False)
    for key, value in reversed(list(zip(sort_keys, cursor, strict=True))):
        is_after = key.is_beyond(value) | (
            as_column(key.value).eqNullSafe(value) & is_after
        )
    return is_after


def page(
    hits: DataFrame,
    sort_keys: Sequence[SortKey],
    size: int = 10,
    offset: int = 0,
    after: Sequence | None = None,
) -> DataFrame:
    """Return one page of hits with a 1-based `place` column. The last sort key must be unique.

    Each task keeps `offset` + `size` rows, so prefer keyset pagination for deep pages: pass the sort values of the
    previous page's last row as `after`, which costs the same at any depth.
    """
    remaining = hits if after is None else hits.filter(sorts_after(sort_keys, after))
    ranked = top_rows(
        remaining, to_sort_columns(sort_keys), offset + size, rank="place"
    )
    return ranked.withColumn("place", F.col("place") - offset).filter("place > 0")


def collapse(
    hits: DataFrame, field: str, sort_keys: Sequence[SortKey], inner_hits: int = 1
) -> DataFrame:
    """Return the top `inner_hits` hits per value of `field`, with `inner_rank` and the group size `group_hits`.

    `group_rank` ranks all groups by their top hit. Null values form their own group.
    """
    top_hits = top_rows(
        hits, to_sort_columns(sort_keys), inner_hits, [field], "inner_rank"
    )
    top_sort_values = [
        F.max(F.when(F.col("inner_rank") == 1, as_column(key.value)))
        for key in sort_keys
    ]
    groups = top_hits.groupBy(field).agg(
        F.collect_list(F.struct(*top_hits.columns)).alias("_hits"),
        *(value.alias(f"_best{i}") for i, value in enumerate(top_sort_values)),
    )
    group_sizes = hits.groupBy(field).agg(F.count("*").alias("group_hits"))
    group_order = [
        SortKey(f"_best{i}", key.descending, key.nulls_first)
        for i, key in enumerate(sort_keys)
    ]
    ranked = with_rank(
        join_on(groups, group_sizes, [field], null_safe=True),
        to_sort_columns(group_order),
        "group_rank",
    )
    return ranked.select("group_rank", "group_hits", F.inline("_hits"))
