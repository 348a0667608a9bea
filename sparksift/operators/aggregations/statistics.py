"""Metrics that need more than one aggregate expression."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksift.functions import metrics
from sparksift.functions.columns import ColumnLike, alias_columns, encode_composite_key
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.quantiles import exact_percentiles
from sparksift.plans.scratch import checkpointed

# A task flushes its partial aggregation states once it holds more than this many.
_MAX_OPEN_STATES = 10_000


def exact_distribution(
    df: DataFrame,
    field: str,
    by: Sequence[str],
    percents: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the exact `median`, percentiles and median absolute deviation (`mad`) for each bucket with values."""
    value_counts = checkpointed(df.groupBy(*by, field).count())
    all_percents = {"median": 50, **(percents or {})}
    percentiles = exact_percentiles(
        value_counts, field, all_percents, by, "count"
    ).drop("value_count")
    joined = lookup_join(value_counts, percentiles, by, spread_by=field, null_safe=True)
    return exact_percentiles(
        joined,
        F.abs(F.col(field) - F.col("median")),
        {"mad": 50},
        [*by, *all_percents],
        "count",
    )


def approx_distribution(
    df: DataFrame,
    id_column: str,
    field: str,
    by: Sequence[str],
    percents: Mapping[str, float],
    ranks: Mapping[str, float],
) -> DataFrame:
    """Estimate percentiles and `mad` from fixed-size sketches for each bucket with values. `ranks` are exact."""
    non_null_df = df.where(F.isnotnull(field))
    rank_exprs = {
        name: metrics.percentile_rank(field, value) for name, value in ranks.items()
    }
    aggregated = non_null_df.groupBy(*by).agg(
        F.count("*").alias("value_count"),
        metrics.approx_percentiles(field, [50, *percents.values()]).alias("_found"),
        *alias_columns(rank_exprs),
    )
    percentile_exprs = {
        name: F.get("_found", index)
        for index, name in enumerate(["_median", *percents])
    }
    summary = checkpointed(
        aggregated.select(
            *by, "value_count", *alias_columns(percentile_exprs), *rank_exprs
        )
    )
    joined = lookup_join(
        non_null_df,
        summary.select(*by, "_median"),
        by,
        spread_by=id_column,
        null_safe=True,
    )
    mad = metrics.approx_percentiles(F.abs(F.col(field) - F.col("_median")), [50])[0]
    return join_on(
        summary.drop("_median"),
        joined.groupBy(*by).agg(mad.alias("mad")),
        by,
        null_safe=True,
    )


def histogram_percentiles(
    df: DataFrame,
    values: str,
    counts: str,
    by: Sequence[str],
    percents: Mapping[str, float],
    ranks: Mapping[str, float],
) -> DataFrame:
    """Compute exact percentiles and ranks from per-row histograms stored as parallel value and count arrays."""
    zipped = F.arrays_zip(F.col(values).alias("_value"), F.col(counts).alias("_count"))
    pairs = df.select(*by, F.inline(zipped)).where("_value IS NOT NULL AND _count > 0")
    percentiles = exact_percentiles(
        pairs, "_value", percents, by, "_count", interpolate=False
    )
    if not ranks:
        return percentiles
    rank_exprs = {
        name: metrics.percentile_rank("_value", value, "_count")
        for name, value in ranks.items()
    }
    return join_on(
        percentiles,
        pairs.groupBy(*by).agg(*alias_columns(rank_exprs)),
        by,
        null_safe=True,
    )


def character_stats(df: DataFrame, text: ColumnLike, by: Sequence[str]) -> DataFrame:
    """Compute the character count (`chars`), `distinct_chars` and `entropy` in bits for each bucket with any text."""
    characters = df.select(*by, F.explode(F.split(text, "")).alias("_character")).where(
        "_character != ''"
    )
    return (
        characters.groupBy(*by, "_character")
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("chars"),
            F.count("*").cast("int").alias("distinct_chars"),
            metrics.entropy("count").alias("entropy"),
        )
    )


def string_stats(df: DataFrame, field: str, by: Sequence[str]) -> DataFrame:
    """Compute a string field's value count, length statistics, distinct character count and entropy per bucket."""
    agg_funcs = {
        "value_count": F.count,
        "min_length": F.min,
        "max_length": F.max,
        "avg_length": F.avg,
    }
    lengths = df.groupBy(*by).agg(
        *alias_columns(
            {name: func(F.length(field)) for name, func in agg_funcs.items()}
        )
    )
    char_stats = character_stats(df, field, by).drop("chars")
    return join_on(lengths, char_stats, by, "left", null_safe=True).fillna(
        0, ["distinct_chars", "entropy"]
    )


def matrix_stats(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ordered field pair with the first field's moments and the pair's covariance and correlation.

    Rows missing any field are dropped. Variance and covariance divide by n - 1.
    Kurtosis is about 3, not 0, for normal data.
    """
    non_null_df = df.dropna(subset=list(fields))
    numeric_df = non_null_df.select(
        *by,
        *(F.col(field).cast("double").alias(f"x{n}") for n, field in enumerate(fields)),
    )
    indices = range(len(fields))
    moments = [
        f"{func}(x{n}) AS {func}{n}"
        for n in indices
        for func in ("avg", "skewness", "kurtosis")
    ]
    moments += [
        f"covar_samp(x{a}, x{b}) AS c{a}_{b}"
        for a, b in combinations_with_replacement(indices, 2)
    ]
    cells = ", ".join(
        f"struct(_names[{a}] AS field_a, _names[{b}] AS field_b, doc_count, avg{a} AS mean, c{a}_{a} AS variance,"
        f" skewness{a} AS skewness, kurtosis{a} + 3 AS kurtosis, c{min(a, b)}_{max(a, b)} AS covariance,"
        f" try_divide(c{min(a, b)}_{max(a, b)}, sqrt(c{a}_{a}) * sqrt(c{b}_{b})) AS correlation)"
        for a, b in product(indices, indices)
    )
    summary = numeric_df.groupBy(*by).agg(
        F.count("*").alias("doc_count"), *map(F.expr, moments)
    )
    return summary.withColumn("_names", F.lit(list(fields))).selectExpr(
        *by, f"inline(array({cells}))"
    )


@dataclass(frozen=True)
class ScriptedMetric:
    """A user-defined aggregation written in Python.

    In each task, `init()` creates a bucket's state, `map(state, rows)` updates it with a pandas batch of the
    bucket's rows, and `combine(state)` converts it to a small partial result. `reduce(partials)` merges the
    partial results of all tasks into a dict keyed by the columns of `schema`.
    """

    init: Callable[[], object]
    map: Callable[[object, pd.DataFrame], None]
    combine: Callable[[object], object]
    reduce: Callable[[list], dict]
    schema: str


def scripted_metric(
    df: DataFrame, fields: Sequence[str], by: Sequence[str], script: ScriptedMetric
) -> DataFrame:
    """Run a `ScriptedMetric` over `fields` per bucket. Only partial results are shuffled."""
    key_fields = [df.schema[name] for name in by]
    output_schema = StructType.fromDDL(script.schema)
    by, arrow_schema = list(by), to_arrow_schema(output_schema)

    def flush_states(states: dict) -> Iterator[pa.RecordBatch]:
        while states:
            _, (key, state) = states.popitem()
            yield key.append_column(
                "_partial", pa.array([pickle.dumps(script.combine(state))])
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            pdf = batch.select(["_bucket", *fields]).to_pandas(
                types_mapper=pd.ArrowDtype
            )
            for bucket, group in pdf.groupby("_bucket"):
                if bucket not in states:
                    states[bucket] = (
                        batch.select(["_bucket", *by]).take([group.index[0]]),
                        script.init(),
                    )
                script.map(states[bucket][1], group.drop(columns="_bucket"))
            if len(states) > _MAX_OPEN_STATES:
                yield from flush_states(states)
        yield from flush_states(states)

    def merge_partials(table: pa.Table) -> pa.Table:
        values = script.reduce(
            [pickle.loads(partial) for partial in table["_partial"].to_pylist()]
        )
        result = pa.Table.from_pylist([values], arrow_schema)
        return pa.table(
            [*table.select(by).slice(0, 1).columns, *result.columns],
            [*by, *result.column_names],
        )

    bucket = encode_composite_key(by).alias("_bucket")
    partial_schema = f"_bucket string, {StructType(list(key_fields)).add('_partial', 'binary').toDDL()}"
    partials_df = df.select(bucket, *dict.fromkeys([*by, *fields])).mapInArrow(
        aggregate_partition, partial_schema
    )
    return partials_df.groupBy("_bucket").applyInArrow(
        merge_partials, StructType([*key_fields, *output_schema])
    )
