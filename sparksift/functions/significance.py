"""Significance heuristics that compare a term's frequency in a foreground set with its background superset."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, sum_of


class Frequencies:
    """A term's document frequencies: `count` of `size` in the foreground, `bg_count` of `bg_size` in the background."""

    def __init__(
        self,
        count: ColumnLike = "doc_count",
        size: ColumnLike = "size",
        bg_count: ColumnLike = "bg_count",
        bg_size: ColumnLike = "bg_size",
    ):
        decimals = [
            as_column(value).cast("decimal(18,0)")
            for value in (count, size, bg_count, bg_size)
        ]
        self.is_overrepresented: Column = (
            decimals[0] * decimals[3] > decimals[2] * decimals[1]
        )
        self.count, self.size, self.bg_count, self.bg_size = (
            value.cast("double") for value in decimals
        )


Heuristic = Callable[[Frequencies], Column]


def share_lift(term: Frequencies) -> Column:
    """Multiply the absolute increase in the term's share by its lift, balancing common and rare terms."""
    fg_share = term.count / term.size
    bg_share = term.bg_count / term.bg_size
    return (fg_share - bg_share) * fg_share / bg_share


def percentage(term: Frequencies) -> Column:
    return term.count / term.bg_count


def frequency(term: Frequencies) -> Column:
    return term.count


def chi_square(term: Frequencies) -> Column:
    """Pearson's chi-square for the 2x2 contingency table (Manning, Raghavan and Schütze 2008, section 13.5)."""
    determinant = term.count * term.bg_size - term.bg_count * term.size
    marginal_product = (
        term.bg_count
        * (term.bg_size - term.bg_count)
        * term.size
        * (term.bg_size - term.size)
    )
    return F.try_divide(term.bg_size * determinant * determinant, marginal_product)


def mutual_information(term: Frequencies) -> Column:
    """Compute the mutual information between term presence and foreground membership, in bits."""
    without_term = term.bg_size - term.bg_count
    outside_fg = term.bg_size - term.size
    cells = [
        (term.count, term.bg_count, term.size),
        (term.bg_count - term.count, term.bg_count, outside_fg),
        (term.size - term.count, without_term, term.size),
        (without_term - term.size + term.count, without_term, outside_fg),
    ]
    return sum_of(
        F.when(
            cell > 0,
            cell / term.bg_size * F.log2(cell * term.bg_size / (row_total * col_total)),
        ).otherwise(0.0)
        for cell, row_total, col_total in cells
    )


def normalized_distance(term: Frequencies) -> Column:
    """Score term-foreground similarity from 0 to 1 using normalized Google distance (Cilibrasi and Vitányi 2007)."""
    max_count = F.greatest(term.bg_count, term.size)
    min_count = F.least(term.bg_count, term.size)
    return F.exp(
        -F.zeroifnull(
            F.try_divide(F.ln(max_count / term.count), F.ln(term.bg_size / min_count))
        )
    )
