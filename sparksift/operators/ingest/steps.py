"""Run ingest steps on a batch or streaming DataFrame. Failed rows are flagged and skipped by later steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import NamedColumns, holds
from sparksift.functions.normalizers import Normalizer, normalize
from sparksift.plans.joins import join_on
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Commit, Store

ERROR = "error"
FAILED_STEP = "failed_step"
TARGET = "target"
FAILED_TARGET = "failed"
VALUE = "_value"


@dataclass(frozen=True, eq=False)
class Step:
    """An ingest pipeline step. See `processors` for the built-in steps.

    `value` is computed once per row, and the other Columns can refer to it as `VALUE`. Rows matching `fails`
    get `reason` as their error. The remaining rows get the `sets` columns, or are filtered out if `drops` is set.
    """

    tag: str
    sets: NamedColumns = field(default_factory=dict)
    value: Column | None = None
    fails: Column | None = None
    reason: str | None = None
    drops: bool = False
    removes: Sequence[str] = ()
    condition: Column | None = None
    handlers: Sequence[Step] | None = None

    def only_if(self, condition: Column) -> Step:
        """Restrict the step to rows matching `condition`. Column removal always applies to all rows."""
        return replace(
            self,
            condition=(
                condition if self.condition is None else condition & self.condition
            ),
        )

    def on_failure(self, *handlers: Step) -> Step:
        """Run `handlers` on failed rows, which then continue through the pipeline."""
        return replace(self, handlers=handlers)

    def ignoring_failure(self) -> Step:
        return self.on_failure()

    def failing_as(self, reason: str) -> Step:
        return replace(self, reason=reason)


def run_steps(rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, setting `error` and `failed_step` on rows that fail."""
    null_string = F.lit(None).cast("string")
    rows = rows.withColumns({ERROR: null_string, FAILED_STEP: null_string})
    for step in steps:
        rows = _run(rows, step, 0)
    return rows


def _run(rows: DataFrame, step: Step, depth: int) -> DataFrame:
    should_run = (
        F.isnull(ERROR)
        if step.condition is None
        else F.isnull(ERROR) & holds(step.condition)
    )
    if step.drops:
        return rows.filter(~should_run)
    existing_columns = set(rows.columns)
    failed_column = f"_failed{depth}"
    if step.value is not None:
        rows = with_once(rows, {VALUE: F.when(should_run, step.value)})
    updates = {}
    if step.fails is not None:
        rows = rows.withColumn(failed_column, should_run & holds(step.fails))
        should_run = should_run & ~F.col(failed_column)
        if step.handlers is None:
            error_values = {ERROR: step.reason or step.tag, FAILED_STEP: step.tag}
            updates = {
                name: F.coalesce(name, F.when(F.col(failed_column), text))
                for name, text in error_values.items()
            }
    for name, value in step.sets.items():
        updates[name] = (
            F.when(should_run, value).otherwise(F.col(name))
            if name in existing_columns
            else F.when(should_run, value)
        )
    rows = rows.withColumns(updates).drop(VALUE, *step.removes)
    for handler in step.handlers or ():
        rows = _run(rows, handler.only_if(F.col(failed_column)), depth + 1)
    return rows.drop(failed_column)


def route_rows(
    raw: DataFrame, steps: Sequence[Step], target: Column | None = None
) -> DataFrame:
    """Run the steps and assign each row a `target`. Failed rows go to 'failed' with their parsed columns nulled."""
    rows = run_steps(raw, steps)
    is_valid = F.isnull(ERROR)
    parsed_columns = [
        name for name in rows.columns if name not in (*raw.columns, ERROR, FAILED_STEP)
    ]
    destination = F.when(
        is_valid, F.lit("documents") if target is None else target
    ).otherwise(FAILED_TARGET)
    return rows.withColumns(
        {
            TARGET: destination,
            **{name: F.when(is_valid, F.col(name)) for name in parsed_columns},
        }
    )


def register_output_views(
    commit: Commit,
    rows: DataFrame,
    raw_columns: Sequence[str],
    raw_text_column: str | None = None,
) -> None:
    """Register `documents` (successful rows) and `quarantine` (failed rows) as views of the routed `lines` table."""
    document_columns = [
        name
        for name in rows.columns
        if name not in (ERROR, FAILED_STEP, raw_text_column)
    ]
    quarantine_columns = [
        name for name in rows.columns if name in (*raw_columns, ERROR, FAILED_STEP)
    ]
    commit.name_part(
        "documents", "lines", f"{TARGET} != '{FAILED_TARGET}'", document_columns
    )
    commit.name_part(
        "quarantine", "lines", f"{TARGET} = '{FAILED_TARGET}'", quarantine_columns
    )


def ingest(
    raw: DataFrame,
    steps: Sequence[Step],
    destination: str,
    target: Column | None = None,
    sort_by: Sequence[str] = (),
    raw_text_column: str = "message",
    redactions: Sequence[Normalizer] = (),
    id_column: str | None = None,
) -> Store:
    """Process raw lines and write them partitioned by target and sorted by `sort_by`.

    With an `id_column`, which must be unique and non-null, lines are appended, skipping ids that already exist
    in their target. Overlapping or redelivered batches are therefore safe. Without one, all stored lines are
    overwritten.

    The store exposes `documents`, `quarantine` and their union, `lines`. Only quarantined lines retain
    `raw_text_column`, after any `redactions`, so data that the steps mask or remove need not be persisted.
    """
    rows = route_rows(raw, steps, target).withColumn(
        raw_text_column,
        F.when(F.isnotnull(ERROR), normalize(raw_text_column, redactions)),
    )
    store = Store(raw.sparkSession, destination)
    if id_column and "lines" in store:
        rows = _drop_existing_ids(materialize(rows), store.read("lines"), id_column)
    if target is not None:
        # Rebalance to avoid small files while still splitting large targets across tasks.
        rows = rows.hint("rebalance", TARGET)
    rows = rows.sortWithinPartitions(TARGET, *sort_by)
    with store.commit() as commit:
        if id_column:
            commit.append("lines", rows, [TARGET], sort_by)
        else:
            commit.replace("lines", rows, [TARGET])
        register_output_views(commit, rows, raw.columns, raw_text_column)
    return store


def _drop_existing_ids(rows: DataFrame, stored: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id is already stored. Routing is deterministic, so only this batch's partitions are read."""
    batch_targets = [row[0] for row in rows.select(TARGET).distinct().collect()]
    return join_on(
        rows,
        stored.filter(F.col(TARGET).isin(batch_targets)).select(id_column),
        [id_column],
        "left_anti",
    )
