"""Replay an ordered write feed to determine the result of each action, handling skewed ids.

Whether an action succeeds depends on all earlier actions for its id. Ids with few actions are collected into
one row each and folded with SQL expressions. Actions for hot ids are sorted and split into blocks.

When an id continues into the next block, each block computes, in parallel, its end state for every possible
start state. Chaining these summaries gives each block its actual start state, and all blocks are then replayed
in parallel. Only ids, operations and versions are processed; payloads are excluded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import record
from sparksift.operators.documents.patches import VERSION
from sparksift.plans.joins import lookup_join
from sparksift.plans.ranking import with_rank
from sparksift.plans.scratch import materialize

OPERATIONS = ("index", "create", "update", "delete")
BLOCK_SIZE = 4096
_MAX_FOLD_ACTIONS = 512
_MIN_LONG = -(2**63)
_NO_VERSION_GUARD = -(2**63)
# Sentinel start version that never matches a version guard, even after increments.
_UNMATCHED_VERSION = -(2**62)


def _step(op: str, guard: int, increment: int, live, version):
    """Apply one action to a scalar state or arrays of states. Return the success flag and the new state."""
    absent = live ^ True
    allowed = live if op in ("update", "delete") else absent | (op == "index")
    succeeds = (
        allowed if guard == _NO_VERSION_GUARD else allowed & live & (version == guard)
    )
    return (
        succeeds,
        (live ^ succeeds if op == "delete" else live | succeeds),
        version + increment * succeeds,
    )


def _result(op: str, guard: int, was_live: bool, succeeds: bool) -> str:
    if not succeeds:
        return (
            "conflict" if op == "create" or guard != _NO_VERSION_GUARD else "not_found"
        )
    if op == "delete":
        return "deleted"
    return "updated" if was_live else "created"


def _actions(block: pd.DataFrame) -> list[tuple[str, int, int]]:
    return list(
        zip(block["op"].tolist(), block["guard"].tolist(), block["bump"].tolist())
    )


def _summarize_block(block: pd.DataFrame, min_version: int) -> pd.DataFrame:
    """Compute the end state of one id's actions in a block for each start state that affects the outcome.

    Start versions that match no guard are equivalent, so one absent and one live sentinel state represent them.
    Replaying these two finds the versions a guard would accept; all start states are then replayed in one
    vectorized pass.
    """
    actions = _actions(block.sort_values("seq_no"))
    start_states = dict.fromkeys(
        [(False, _UNMATCHED_VERSION), (True, _UNMATCHED_VERSION)]
    )
    for start_live in (False, True):
        live, version = start_live, _UNMATCHED_VERSION
        for op, guard, increment in actions:
            required_start_version = guard - (version - _UNMATCHED_VERSION)
            if (
                live
                and guard != _NO_VERSION_GUARD
                and required_start_version >= min_version
            ):
                start_states[start_live, required_start_version] = None
            _, live, version = _step(op, guard, increment, live, version)
    start_live, start_version = map(np.array, zip(*start_states))
    live, version = start_live, start_version
    for action in actions:
        _, live, version = _step(*action, live, version)
    summary = {
        "began_live": [start_live],
        "began_at": [start_version],
        "ends_live": [live],
        "gain": [version - start_version],
    }
    return block[["id", "block"]].head(1).assign(**summary)


def _propagate_block_states(
    summaries: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield the start state of the block after each summary. Summaries must be sorted by id and block."""
    current_id, live, version = None, False, 0
    for batch in summaries:
        start_states = []
        for row in batch.itertuples():
            if row.id != current_id:
                current_id, live, version = row.id, False, 0
            matching_indices = np.flatnonzero(
                (row.began_live == live) & (row.began_at == version)
            )
            state_index = matching_indices[0] if len(matching_indices) else int(live)
            live = bool(row.ends_live[state_index])
            version = version + int(row.gain[state_index])
            start_states.append((row.block + 1, live, version))
        yield pd.DataFrame(start_states, columns=["block", "live", "version"])


def _replay_block(block: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    live, version = (
        (bool(start["live"][0]), int(start["version"][0])) if len(start) else (False, 0)
    )
    current_id = block["id"].iloc[0]
    results = []
    versions = []
    for doc_id, (op, guard, increment) in zip(block["id"].tolist(), _actions(block)):
        if doc_id != current_id:
            current_id, live, version = doc_id, False, 0
        succeeds, next_live, version = _step(op, guard, increment, live, version)
        results.append(_result(op, guard, live, succeeds))
        versions.append(version if succeeds else None)
        live = next_live
    return pd.DataFrame(
        {
            "seq_no": block["seq_no"].to_numpy(),
            "result": results,
            VERSION: pd.array(versions, "Int64"),
        }
    )


def replay_actions(
    documents: DataFrame,
    actions: DataFrame,
    id_column: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `seq_no`, `result` and the new version for valid actions with an id, `op` and `if_version`."""
    feed = actions.select(
        F.col(id_column).alias("id"),
        "seq_no",
        "op",
        F.coalesce("if_version", F.lit(_NO_VERSION_GUARD)).alias("guard"),
        F.lit(1).cast("long").alias("bump"),
    )
    # Model each stored document as an initial action that raises the version from 0 to its stored version.
    initial_actions = documents.join(
        actions.select(id_column).distinct(), id_column, "left_semi"
    ).select(
        id_column, F.lit(_MIN_LONG), F.lit("index"), F.lit(_NO_VERSION_GUARD), VERSION
    )
    history = materialize(feed.union(initial_actions))
    hot_ids = materialize(
        history.groupBy("id")
        .count()
        .where(F.col("count") > min(block_size, _MAX_FOLD_ACTIONS))
    )

    def join_hot_ids(how: str) -> DataFrame:
        return lookup_join(
            history,
            hot_ids.select("id"),
            ["id"],
            how,
            spread_by="seq_no",
            counts=hot_ids,
        )

    if hot_ids.isEmpty():
        replayed = _replay_with_fold(history)
    else:
        replayed = _replay_with_fold(join_hot_ids("left_anti")).unionByName(
            _replay_in_blocks(join_hot_ids("left_semi"), block_size)
        )
    return replayed.where(F.col("seq_no") > _MIN_LONG)


def _replay_with_fold(history: DataFrame) -> DataFrame:
    """Replay each id's actions with a SQL fold equivalent to `_step` and `_result`."""
    outcomes_schema = f"array<struct<seq_no:long,result:string,{VERSION}:long>>"
    initial_state = record(
        live=F.lit(False),
        version=F.lit(0).cast("long"),
        outcomes=F.array().cast(outcomes_schema),
    )

    def apply_action(state: Column, action: Column) -> Column:
        live = state["live"]
        op = action["op"]
        unguarded = action["guard"] == _NO_VERSION_GUARD
        allowed = F.when(op.isin("update", "delete"), live).otherwise(
            ~live | (op == "index")
        )
        succeeds = allowed & (unguarded | live & (state["version"] == action["guard"]))
        success_result = (
            F.when(op == "delete", "deleted").when(live, "updated").otherwise("created")
        )
        failure_result = F.when((op == "create") | ~unguarded, "conflict").otherwise(
            "not_found"
        )
        version = F.when(succeeds, state["version"] + action["bump"])
        result = F.when(succeeds, success_result).otherwise(failure_result)
        outcome = record(seq_no=action["seq_no"], result=result, **{VERSION: version})
        return record(
            live=F.when(succeeds, op != "delete").otherwise(live),
            version=F.coalesce(version, state["version"]),
            outcomes=F.concat(state["outcomes"], F.array(outcome)),
        )

    sorted_actions = F.sort_array(
        F.collect_list(F.struct("seq_no", "op", "guard", "bump"))
    ).alias("_actions")
    return (
        history.groupBy("id")
        .agg(sorted_actions)
        .select(
            F.inline(F.aggregate("_actions", initial_state, apply_action)["outcomes"])
        )
    )


def _replay_in_blocks(feed: DataFrame, block_size: int) -> DataFrame:
    ranked = with_rank(feed, ["id", "seq_no"], "place")
    blocks = ranked.withColumn("block", F.expr(f"place div {block_size}"))

    min_version = ranked.agg(F.least(F.min("bump"), F.lit(0))).first()[0]
    boundary_keys = blocks.where(F.col("place") % block_size == 0).selectExpr(
        "id", "block - 1 AS block"
    )
    summary_schema = (
        f"id {feed.schema['id'].dataType.simpleString()}, block long,"
        " began_live array<boolean>, began_at array<long>, ends_live array<boolean>, gain array<long>"
    )
    start_states = (
        blocks.join(boundary_keys, ["id", "block"], "left_semi")
        .groupBy("block")
        .applyInPandas(
            lambda block: _summarize_block(block, min_version), summary_schema
        )
        .repartition("id")
        .sortWithinPartitions("id", "block")
        .mapInPandas(_propagate_block_states, "block long, live boolean, version long")
    )
    cogrouped = blocks.groupBy("block").cogroup(start_states.groupBy("block"))
    return cogrouped.applyInPandas(
        _replay_block, f"seq_no long, result string, {VERSION} long"
    )
