"""Row-wise vector similarity and distance metrics in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.arrays import array_sum
from sparksift.functions.columns import ColumnLike, as_column, let, record


def to_dense_vector(vector: ColumnLike, dimensions: int) -> Column:
    """Cast a vector to `array<double>`; return null if it has the wrong length or contains nulls."""
    is_valid = (F.array_size(vector) == dimensions) & F.forall(vector, F.isnotnull)
    return F.when(is_valid, as_column(vector).cast("array<double>"))


def dot(first: ColumnLike, second: ColumnLike) -> Column:
    return array_sum(F.zip_with(first, second, lambda x, y: x * y))


def cosine(first: ColumnLike, second: ColumnLike) -> Column:
    """Return the cosine similarity, or null if either input is a zero vector."""
    return F.try_divide(
        dot(first, second), F.sqrt(dot(first, first)) * F.sqrt(dot(second, second))
    )


def l1(first: ColumnLike, second: ColumnLike) -> Column:
    return array_sum(F.zip_with(first, second, lambda x, y: F.abs(x - y)))


def l2(first: ColumnLike, second: ColumnLike) -> Column:
    return F.sqrt(array_sum(F.zip_with(first, second, lambda x, y: F.pow(x - y, 2))))


def sparse(entries: ColumnLike) -> Column:
    """Convert (`dim`, `weight`) structs to a map of non-zero weights, summing duplicate dimensions."""

    def sum_by_dim(valid_entries: Column) -> Column:
        def build_entry(dim: Column) -> Column:
            return record(
                dim=dim,
                weight=array_sum(
                    F.filter(valid_entries, lambda x: x["dim"] == dim)["weight"]
                ),
            )

        summed_entries = F.transform(
            F.array_distinct(valid_entries["dim"]), build_entry
        )
        return F.map_from_entries(F.filter(summed_entries, lambda x: x["weight"] != 0))

    return let(
        F.filter(entries, lambda x: F.isnotnull(x["dim"]) & F.isnotnull(x["weight"])),
        sum_by_dim,
    )


def sparse_metric(metric, first: ColumnLike, second: ColumnLike) -> Column:
    """Apply a dense vector metric to two sparse vectors, treating missing dimensions as zero."""
    aligned = F.map_zip_with(
        first, second, lambda _, x, y: record(x=F.zeroifnull(x), y=F.zeroifnull(y))
    )
    return let(F.map_values(aligned), lambda pairs: metric(pairs["x"], pairs["y"]))
