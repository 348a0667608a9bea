"""Source mixing with weights that change over the course of training, using only DataFrame functions.

Training time runs from 0 to 1. A source's schedule lists its weight at evenly spaced knots, with linear
interpolation in between. The integral of the weight is the source's cumulative demand for words. Each document is
positioned at the time when that demand reaches the word count preceding it, so sorting by position yields a stream
that follows all schedules at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import inclusive_range, record, total
from sparksift.llm.rows import WORD, sanitize_text, unique_column_name
from sparksift.plans.joins import lookup_join
from sparksift.plans.ranking import with_preceding_aggregates, with_rank
from sparksift.plans.scratch import materialize


def measure_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Build the narrow table used for planning: `id`, `source`, a `digest` of the text and its `size` in words.

    A null text has size 0, and a null source is treated as a regular source. Rows with the same id, source and text
    are collapsed into one document with a `copies` count and are sampled together.
    """
    word_count = F.regexp_count(sanitize_text(text), F.lit(WORD)).cast("long")
    sizes = docs.select(
        _document_key(id, text, source).alias("key"), word_count.alias("size")
    ).select("key.*", "size")
    return materialize(
        sizes.groupBy("id", "source", "digest", "size").agg(
            F.count("*").alias("copies")
        )
    )


def compute_source_targets(
    documents: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each `source` with its `source_size`, `schedule`, cumulative `demand` per knot and `target` word count.

    A total of `budget` times the corpus size is allocated in proportion to the integrals of the schedules. Each
    target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight.

    `schedules` has the columns `source` and `schedule`. A single knot is a constant weight. Null, negative and
    non-finite weights are treated as 0, as is a missing schedule. If a source has several schedules, the
    lexicographically largest is used.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    cleaned = F.transform(
        "schedule",
        lambda w: F.when((w > 0) & (w < float("inf")), w.cast("double")).otherwise(0.0),
    )
    deduped_schedules = schedules.groupBy("source").agg(
        F.max(cleaned).alias("schedule")
    )
    constant_schedule = F.array_repeat(F.coalesce(F.get("schedule", 0), F.lit(0.0)), 2)
    sources = materialize(
        lookup_join(
            sizes,
            deduped_schedules,
            ["source"],
            "left",
            spread_by="source",
            null_safe=True,
        )
        .withColumn(
            "schedule",
            F.when(F.size("schedule") > 1, F.col("schedule")).otherwise(
                constant_schedule
            ),
        )
        .withColumn("demand", _integrate_schedule(F.col("schedule")))
        .withColumns(
            {
                "weight": F.element_at("demand", -1),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )

    # Water-filling: sources reach their caps in order of cap / weight. Treating any prefix of that order as capped
    # never overestimates the words per unit weight left for the rest, so the maximum over prefixes is the true level.
    word_budget, total_weight = sources.agg(
        total("source_size") * budget, total("weight")
    ).first()
    fill_order = [F.try_divide("cap", "weight"), "source"]
    prefix_sums = {"capped_words": F.col("cap"), "capped_weight": F.col("weight")}
    levels = with_preceding_aggregates(
        sources.filter("weight > 0"), [], fill_order, prefix_sums
    )
    uncapped_weight = F.greatest(total_weight - F.col("capped_weight"), F.col("weight"))
    level = (
        levels.agg(
            F.max((word_budget - F.col("capped_words")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.select(
        "source", "source_size", "schedule", "demand", target.alias("target")
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time a document is sampled, with its `epoch`, `position` and `step`.

    `documents` is the output of `measure_documents`. Each source is read in an order determined by `seed`, repeating
    until its target is reached. A document is sampled if its midpoint falls before the target, so a source misses
    its target by at most half a document. `step` ranks rows by position, breaking ties by id. Unsampled documents,
    including all with no words, get one row with nulls in these three columns. See `compute_source_targets` for
    the other arguments.
    """
    random_order = [F.xxhash64("id", "digest", F.lit(seed)), "id", "digest"]
    words = F.col("size") * F.col("copies")
    with_offsets = with_preceding_aggregates(
        documents, ["source"], random_order, {"before": words}
    )
    targets = compute_source_targets(documents, schedules, budget, max_epochs)
    joined = lookup_join(
        with_offsets, targets, ["source"], spread_by="digest", null_safe=True
    )

    midpoint = F.col("before") + words / 2
    num_epochs = (
        F.when(words > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size")))
        .otherwise(0)
        .cast("int")
    )
    target_fraction = (midpoint + F.col("epoch") * F.col("source_size")) / F.nullifzero(
        "target"
    )
    plan = (
        joined.withColumn("epoch", F.explode_outer(inclusive_range(0, num_epochs - 1)))
        .withColumn("wanted", target_fraction * F.element_at("demand", -1))
        .withColumn(
            "position",
            _time_at_demand(F.col("wanted"), F.col("schedule"), F.col("demand")),
        )
        .select(*documents.columns, "source_size", "target", "epoch", "position")
    )
    ranked = with_rank(
        materialize(plan),
        [F.asc_nulls_last("position"), "id", "source", "digest", "epoch"],
        "step",
    )
    return ranked.withColumn("step", F.when(F.isnotnull("epoch"), F.col("step")))


def sort_in_training_order(
    docs: DataFrame,
    plan: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Emit each row of `docs` as often as `plan` samples it, globally sorted by step so output files are in order."""
    key = unique_column_name(docs, "_key")
    step = unique_column_name(docs, "_step")
    steps = (
        plan.filter("step IS NOT NULL")
        .select(F.struct("id", "source", "digest"), "step")
        .toDF(key, step)
    )
    return (
        docs.withColumn(key, _document_key(id, text, source))
        .join(steps, key)
        .orderBy(step)
        .drop(key, step)
    )


def with_stored_step(df: DataFrame, output_col: str = "step") -> DataFrame:
    """Add a 1-based row number to `sort_in_training_order` output saved as Parquet. Other input is materialized first.

    Spark does not guarantee file read order, so the order must be stored in a column to survive later stages. A
    row's number is its index in its file plus the row counts of the preceding files. This avoids shuffling the rows
    and is independent of file splits, which vary with the number of executors.
    """
    try:
        df.select(df.metadataColumn("_metadata").row_index)
    except AnalysisException:
        df = materialize(df)
    file, row, offset = (
        unique_column_name(df, name) for name in ("_file", "_row", "_before")
    )
    metadata = df.metadataColumn("_metadata")
    counts = df.groupBy(metadata.file_path.alias("path")).agg(
        (F.max(metadata.row_index) + 1).alias("rows")
    )
    offsets = with_preceding_aggregates(
        materialize(counts), [], [F.length("path"), "path"], {offset: F.col("rows")}
    )
    indexed = df.withColumns(
        {file: F.xxhash64(metadata.file_path), row: metadata.row_index}
    )
    joined = lookup_join(
        indexed,
        offsets.select(F.xxhash64("path").alias(file), offset),
        [file],
        spread_by=row,
    )
    return joined.withColumn(output_col, F.col(offset) + F.col(row) + 1).drop(
        file, row, offset
    )


def _document_key(id: str, text: str, source: str) -> Column:
    return record(id=id, source=source, digest=F.xxhash64(id, text))


def _integrate_schedule(schedule: Column) -> Column:
    """Integrate the weight from time 0 to each knot using the trapezoidal rule."""
    segments = F.size(schedule) - 1
    areas = F.zip_with(
        F.slice(schedule, 1, segments),
        F.slice(schedule, 2, segments),
        lambda a, b: (a + b) / 2 / segments,
    )
    return F.aggregate(
        areas,
        F.array(F.lit(0.0)),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def _time_at_demand(target: Column, schedule: Column, demand: Column) -> Column:
    """Return the earliest time at which the integral of the weight reaches `target`, which must be positive or null."""
    segments = F.size(schedule) - 1
    knot = F.least(F.size(F.filter(demand, lambda x: x < target)), segments) - 1
    w0 = F.get(schedule, knot)
    w1 = F.get(schedule, knot + 1)
    area = (target - F.get(demand, knot)) * segments
    # Solve w0 * x + (w1 - w0) * x^2 / 2 = area, using a form that also holds for a constant weight.
    sqrt_discriminant = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * area, F.lit(0.0)))
    return (knot + F.try_divide(2 * area, w0 + sqrt_discriminant)) / segments
