"""Apply a write feed to a table of documents that have an id and a `doc_version`.

A feed has `seq_no` (the ordering key), the id, `op`, a JSON `payload` and, where needed, `if_version` and
`ext_version`. Each job writes a full snapshot to its destination without modifying its inputs, so rerunning
an interrupted job is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions import json_values as js
from sparksift.functions.columns import (
    alias_columns,
    any_of,
    first_matching_label,
    holds,
    record,
)
from sparksift.operators.documents.patches import (
    VERSION,
    Leaf,
    content_fields,
    get_leaf_fields,
    rebuild_columns,
)
from sparksift.operators.documents.replay import OPERATIONS, replay_actions
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import with_preceding_aggregates
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Store

# Sentinel sequence number that sorts a stored document first in its id's history.
_STORED_SEQ_NO = -(2**63)
# Acceptance condition for each version type, given the highest preceding version.
_VERSION_TYPES = {
    "external": "ext_version > _highest",
    "external_gte": "ext_version >= _highest",
}


def bulk_apply(
    documents: DataFrame, actions: DataFrame, id_column: str, destination: str
) -> Store:
    """Apply index, create, update and delete actions. Missing document ids are generated above the maximum id.

    Writes the live `documents`, each action's `result` in `results`, and the `failed` actions to the store.
    """
    op, doc_id = F.col("op"), F.col(id_column)
    is_valid = (
        op.isin(*OPERATIONS)
        & ((op == "delete") | js.parse_object("payload").isNotNull())
        & (doc_id.isNotNull() | op.isin("index", "create"))
    )
    deduplicated = actions.select(
        "seq_no", "op", id_column, "if_version", "payload"
    ).distinct()
    feed = materialize(deduplicated.withColumn("_valid", holds(is_valid)))

    replayed = replay_actions(
        documents, feed.filter(F.col("_valid") & doc_id.isNotNull()), id_column
    )
    fallback_result = first_matching_label(
        {"invalid": ~F.col("_valid"), "conflict": F.isnotnull("if_version")}, "created"
    )
    results = (
        feed.join(replayed, "seq_no", "left")
        .withColumn("result", F.coalesce("result", fallback_result))
        .withColumn(
            VERSION, F.coalesce(VERSION, F.when(F.col("result") == "created", 1))
        )
        .withColumn("outcome", F.when(F.isnull(VERSION), "failed").otherwise("applied"))
    )
    max_id = (
        documents.select(id_column)
        .union(feed.select(id_column))
        .agg(F.max(doc_id))
        .scalar()
    )
    generated_id = (
        F.zeroifnull(max_id)
        + 1
        + (F.col("seq_no") - feed.agg(F.min("seq_no")).scalar())
    )

    store = Store(documents.sparkSession, destination)
    with store.commit() as commit:
        written = commit.replace("results", results.drop("_valid"), ["outcome"])
        commit.name_part(
            "failed", "results", "outcome = 'failed'", [*deduplicated.columns, "result"]
        )
        applied = written.filter("outcome = 'applied'").withColumn(
            id_column, F.coalesce(doc_id, generated_id)
        )
        commit.replace("documents", _merged(documents, applied, id_column))
    return store


def _merged(documents: DataFrame, applied: DataFrame, id_column: str) -> DataFrame:
    """Merge successful actions using last-write-wins per field, and return the live documents."""
    leaves = get_leaf_fields(
        documents.schema, content_fields(documents.schema, id_column)
    )
    payload = F.col("_payload")
    reset_value = F.when(F.col("op") != "update", F.parse_json(F.lit("null")))
    updates = with_once(applied, {"_payload": js.parse_object("payload")}).withColumns(
        {leaf.helper: F.coalesce(leaf.setting(payload), reset_value) for leaf in leaves}
    )
    latest_updates = updates.groupBy(id_column).agg(
        F.max_by("op", "seq_no").alias("_op"),
        F.max_by(VERSION, "seq_no").alias("_version"),
        *(
            F.expr(f"max_by({leaf.helper}, nvl2({leaf.helper}, seq_no, NULL))").alias(
                leaf.helper
            )
            for leaf in leaves
        ),
    )
    leaf_values = {
        leaf: F.when(F.isnull(leaf.helper), leaf.stored).otherwise(
            js.typed_value(F.col(leaf.helper), leaf.kind, True)
        )
        for leaf in leaves
    }
    return (
        documents.join(latest_updates, id_column, "full")
        .filter("_op IS DISTINCT FROM 'delete'")
        .withColumns(
            {
                VERSION: F.coalesce("_version", VERSION),
                **rebuild_columns(leaf_values, F.isnotnull("_op")),
            }
        )
        .select(*documents.columns)
    )


def partial_update(
    documents: DataFrame,
    patches: DataFrame,
    id_column: str,
    fields: Sequence[str],
    destination: str,
) -> Store:
    """Merge patches into `fields` in order, upserting unknown ids. No-op patches do not increment the version.

    Writes the `documents` with their `changes` and `noops` counts to the store. Patches that are not JSON
    objects or contain a value of the wrong type are skipped and written to `quarantine`.
    """
    leaves = get_leaf_fields(documents.schema, fields)
    validated = materialize(
        _validate_patches(
            patches.select("seq_no", id_column, "payload").distinct(), leaves
        )
    )
    updates = _aggregate_patches(
        documents,
        validated.filter("reason IS NULL").drop("payload", "reason"),
        id_column,
        leaves,
    )
    leaf_values = {
        leaf: F.when(F.isnull(leaf.helper), leaf.stored).otherwise(
            F.col(f"{leaf.helper}.value")
        )
        for leaf in leaves
    }
    patched = (
        documents.join(updates, id_column, "full")
        .fillna(0, ["changes", "noops"])
        .withColumns(
            {
                VERSION: F.zeroifnull(VERSION) + F.col("changes"),
                **rebuild_columns(leaf_values, F.col("changes") > 0),
            }
        )
    )
    store = Store(documents.sparkSession, destination)
    with store.commit() as commit:
        commit.replace(
            "documents", patched.select(*documents.columns, "changes", "noops")
        )
        commit.replace(
            "quarantine",
            validated.select("seq_no", id_column, "payload", "reason").dropna(
                subset="reason"
            ),
        )
    return store


def _validate_patches(patches: DataFrame, leaves: Sequence[Leaf]) -> DataFrame:
    """Add a (`seq_no`, `value`) struct for each leaf a patch sets, and a rejection `reason` for invalid patches."""
    payload = F.col("_payload")
    updates = {}
    type_mismatches = []
    for leaf in leaves:
        json_value = leaf.setting(payload)
        updates[leaf.helper] = F.when(
            json_value.isNotNull(),
            record(seq_no="seq_no", value=js.typed_value(json_value, leaf.kind)),
        )
        type_mismatches.append(
            leaf.is_misplaced(payload)
            | (js.has_value(json_value) & F.isnull(f"{leaf.helper}.value"))
        )
    reason = first_matching_label(
        {"malformed": payload.isNull(), "bad_value": any_of(type_mismatches)}
    )
    parsed = with_once(patches, {"_payload": js.parse_object("payload")})
    return with_once(parsed, updates).withColumn("reason", reason).drop("_payload")


def _aggregate_patches(
    documents: DataFrame, patches: DataFrame, id_column: str, leaves: Sequence[Leaf]
) -> DataFrame:
    """Return the latest update to each leaf and the counts of changes and no-ops for each patched id."""
    leaf_columns = [leaf.helper for leaf in leaves]
    stored_values = {
        leaf.helper: record(seq_no=F.lit(_STORED_SEQ_NO), value=leaf.stored)
        for leaf in leaves
    }
    history = with_preceding_aggregates(
        patches.unionByName(
            _to_initial_actions(documents, patches, id_column, stored_values)
        ),
        [id_column],
        ["seq_no"],
        sums={"_before": F.lit(1)},
        maxima={f"_old{name}": F.col(name) for name in leaf_columns},
    )
    has_changes = " OR ".join(
        f"{name} IS NOT NULL AND {name}.value IS DISTINCT FROM _old{name}.value"
        for name in leaf_columns
    )
    flagged = history.filter(F.col("seq_no") > _STORED_SEQ_NO).withColumn(
        "_changes", F.expr(f"_before = 0 OR {has_changes}")
    )
    return flagged.groupBy(id_column).agg(
        F.count_if("_changes").alias("changes"),
        F.count_if(~F.col("_changes")).alias("noops"),
        *(F.max(name).alias(name) for name in leaf_columns),
    )


def _to_initial_actions(
    documents: DataFrame, feed: DataFrame, id_column: str, columns: Mapping
) -> DataFrame:
    affected_documents = documents.join(
        feed.select(id_column).distinct(), id_column, "left_semi"
    )
    return affected_documents.select(
        id_column, F.lit(_STORED_SEQ_NO).alias("seq_no"), *alias_columns(columns)
    )


class VersionedFeed:
    """Externally versioned (`ext_version`) index and delete actions, checked against stored documents."""

    def __init__(self, documents: DataFrame, actions: DataFrame, id_column: str):
        self._documents, self._id = documents, id_column
        feed = actions.select(
            id_column, "seq_no", "op", "ext_version", "payload"
        ).distinct()
        initial_actions = _to_initial_actions(
            documents, actions, id_column, {"ext_version": VERSION}
        )
        # Rejected actions never raise the running maximum version, so they need not be filtered out first.
        history = with_preceding_aggregates(
            feed.unionByName(initial_actions, allowMissingColumns=True),
            [id_column],
            ["seq_no"],
            maxima={"_highest": F.col("ext_version")},
        )
        self._history = materialize(history.filter(F.col("seq_no") > _STORED_SEQ_NO))

    def decisions(self, version_type: str) -> DataFrame:
        """Return each action with the `stored_version` it was compared against and an `accepted` flag."""
        accepted = F.expr(f"_highest IS NULL OR {_VERSION_TYPES[version_type]}")
        return self._history.withColumn("accepted", accepted).withColumnRenamed(
            "_highest", "stored_version"
        )

    def upsert(self, version_type: str, destination: str) -> Store:
        """Apply accepted actions and write the live `documents`. Write rejected actions to `conflicts`."""
        decisions = self.decisions(version_type)
        applied = decisions.filter("accepted").withColumnRenamed("ext_version", VERSION)
        store = Store(decisions.sparkSession, destination)
        with store.commit(version_type=version_type) as commit:
            commit.replace("documents", _merged(self._documents, applied, self._id))
            commit.replace(
                "conflicts", decisions.filter("NOT accepted").drop("accepted")
            )
        return store
