import math
import re

import pytest

from sparksift.llm import jobs
from sparksift.llm.curriculum import (
    sort_in_training_order,
    measure_documents,
    plan_curriculum,
    compute_source_targets,
    with_stored_step,
)
from sparksift.plans.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import read_rows, rows_of, settings, table

DOCS = "doc_id long, source string, text string"
SCHEDULES = "source string, schedule array<double>"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_source_mix_meets_capped_targets(spark, data_dir, shop, like_large_tables):
    sources = (
        ["hot"] * 300 + ["Z"] * 2 + ["é"] * 25 + ["～"] * 60 + ["😀"] * 3 + [None] * 12
    )
    rows = [
        {"source": source, "text": generate_prose(seed, 5 + seed % 40)}
        for seed, source in enumerate(sources)
    ]
    rows += [{"source": "hot", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "wordless"}
    ]
    synthetic_dir = shop.add(
        "documents", [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    )
    for input_dir in (synthetic_dir, data_dir):
        mix_by_doc_id = {
            row.doc_id: row for row in jobs.source_mix(spark, input_dir).collect()
        }
        by_source = {}
        for row in read_rows(input_dir, "documents"):
            assert mix_by_doc_id[row["doc_id"]].size == len(
                re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
            )
            by_source.setdefault(row["source"], []).append(mix_by_doc_id[row["doc_id"]])
        sizes = {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
        for source, target in reference_targets(sizes).items():
            source_rows = by_source[source]
            assert all(
                row.source_size == sizes[source] and row.target == pytest.approx(target)
                for row in source_rows
            )
            assert all(
                row.taken in (0, row.size, 2 * row.size, 3 * row.size)
                for row in source_rows
            )
            assert (
                abs(sum(row.taken for row in source_rows) - target)
                <= max(row.size for row in source_rows) / 2
            )


def test_training_order_follows_schedules_regardless_of_partitioning():
    docs = table(
        DOCS,
        [(doc_id, ["early", "late"][doc_id % 2], "two words") for doc_id in range(800)],
    )
    schedules = table(SCHEDULES, [("early", [2.0, 0.0]), ("late", [0.0, 1.0, 2.0])])
    results = [
        sort_in_training_order(
            df, plan_curriculum(measure_documents(df), schedules)
        ).collect()
        for df in (docs, docs.repartition(5))
    ]
    late_counts = [
        sum(row.source == "late" for row in results[0][start : start + 200])
        for start in range(0, 800, 200)
    ]
    assert late_counts == [25, 75, 125, 175]
    assert results[0] == results[1]


def test_stored_steps_are_stable_when_file_splits_change(spark):
    """Spark sizes file splits by the cores currently available, so losing an executor changes the splits."""
    ordered_df = spark.range(1, 5001, numPartitions=12).selectExpr(
        "id", "'mine' AS _metadata", "'mine' AS rows"
    )
    numbered_dfs = [
        with_stored_step(df) for df in (materialize(ordered_df), ordered_df)
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        for df in numbered_dfs:
            assert rows_of(df) == [
                (step, "mine", "mine", step) for step in range(1, 5001)
            ]


def test_source_is_not_sampled_while_weight_is_zero():
    docs = table(DOCS, [(doc_id, "a", "word") for doc_id in range(100)])
    plan = plan_curriculum(
        measure_documents(docs),
        table(SCHEDULES, [("a", [1.0, 0.0, 0.0, 1.0])]),
        budget=2,
    ).collect()
    assert sorted(row.step for row in plan) == list(range(1, 201))
    assert all(
        0 < row.position < 1 / 3 if row.epoch == 0 else 2 / 3 < row.position < 1
        for row in plan
    )


def test_source_targets_handle_invalid_and_missing_schedules():
    docs = table(
        DOCS, [(doc_id, source, "w " * 10) for doc_id, source in enumerate("abcde")]
    )
    schedules = table(
        SCHEDULES,
        [
            ("a", [1.0]),
            ("b", [None, 2.0]),
            ("c", [-1.0, math.nan]),
            ("d", None),
            ("z", [9.0]),
        ],
    )
    targets = rows_of(
        compute_source_targets(measure_documents(docs), schedules), "source", "target"
    )
    assert targets == [("a", 25), ("b", 25), ("c", 0), ("d", 0), ("e", 0)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions():
    rows = [
        (None, None, "other"),
        (None, None, "text"),
        *[(1, None, "twice")] * 2,
        (2, None, "w " * 200_000),
    ]
    docs = table(DOCS, rows).selectExpr("*", "1 AS step", "2 AS _step", "3 AS size")
    plan = plan_curriculum(measure_documents(docs), table(SCHEDULES, [(None, [1.0])]))
    assert rows_of(sort_in_training_order(docs, plan)) == rows_of(docs)
