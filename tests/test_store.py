"""Tests for atomic Store commits, including appends, merges and compaction."""

import random
import re
from functools import partial

import pytest

from sparksift.sources import store as stores
from sparksift.sources.store import Store
from sparksift.sources.tables import resolve_names
from tests.support import rows_of, table, collect_values


def test_interrupted_commit_leaves_store_unchanged(spark, destination):
    Store(spark, destination).save("numbers", table("n int", [1]), run=1)
    with pytest.raises(KeyboardInterrupt), Store(spark, destination).commit(
        run=2
    ) as commit:
        commit.replace("numbers", table("n int", [2]))
        commit.replace("others", table("n int", [3]))
        raise KeyboardInterrupt
    store = Store(spark, destination)
    assert (
        collect_values(store.read("numbers"), "n"),
        store.notes,
        "others" in store,
    ) == ([1], {"run": 1}, False)
    store.save("numbers", table("n int", [4]))
    assert collect_values(Store(spark, destination).read("numbers"), "n") == [4]


def test_partitioned_appends_preserve_schema_and_allow_empty_input(spark, destination):
    store = Store(spark, destination)
    for rows in ([], [("007", 1)], [], [("007", 2), (None, 3)]):
        with store.commit() as commit:
            commit.append("lines", table("code string, n int", rows), ["code"])
        assert store.read("lines").columns == ["code", "n"]
    assert rows_of(store.read("lines")) == [(None, 3), ("007", 1), ("007", 2)]


def count_write_folders(df) -> int:
    return len({re.search("_write=[^/]+", file)[0] for file in df.inputFiles()})


@pytest.mark.parametrize("small_bytes, most_folders", [(1 << 30, 3), (1, 7)])
def test_only_small_appends_are_compacted(
    spark, destination, monkeypatch, small_bytes, most_folders
):
    monkeypatch.setattr(stores, "_MAX_SMALL_APPENDS", 3)
    monkeypatch.setattr(stores, "_SMALL_APPEND_BYTES", small_bytes)
    expected, folder_counts = [], []
    for n in range(7):
        rows = [(n, None), (n, "007")]
        with Store(spark, destination).commit() as commit:
            assert (
                rows_of(
                    commit.append(
                        "lines", table("n int, code string", rows), ["code"], ["n"]
                    )
                )
                == rows
            )
        expected += rows
        folder_counts.append(
            count_write_folders(Store(spark, destination).read("lines"))
        )
    assert (rows_of(Store(spark, destination).read("lines")), max(folder_counts)) == (
        expected,
        most_folders,
    )


def test_append_compaction_recovers_from_interrupt_without_restoring_replaced_rows(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(stores, "_MAX_SMALL_APPENDS", 2)
    store = Store(spark, destination)
    make_pairs = partial(table, "key int, value string")
    for key in (1, 2):
        with store.commit() as commit:
            commit.append("pairs", make_pairs([(key, "old")]))
    with store.commit() as commit:
        commit.merge("pairs", make_pairs([(1, "new")]), ["key"])
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.append("pairs", make_pairs([(3, "stopped")]))
        raise KeyboardInterrupt
    with store.commit() as commit:
        commit.append("pairs", make_pairs([(3, "new")]))
    assert rows_of(Store(spark, destination).read("pairs")) == [
        (1, "new"),
        (2, "old"),
        (3, "new"),
    ]


def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(stores, "_MAX_MERGES", 2)
    store = Store(spark, destination)
    expected = {}
    rng = random.Random(2)
    for step in range(7):
        keys = rng.sample([None, *range(8)], 4 if step else 8)
        upserts = [(key, step) for key in keys[1:]]
        with store.commit() as commit:
            commit.merge(
                "pairs",
                table("key int, value int", upserts),
                ["key"],
                table("key int", keys),
            )
        expected.pop(keys[0], None)
        expected.update(upserts)
        assert sorted(rows_of(store.read("pairs")), key=str) == sorted(
            expected.items(), key=str
        )


def test_store_rejects_unrelated_table_and_mismatched_settings(
    spark, tmp_path, destination
):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="another table"):
        Store(spark, tmp_path / "plain").save("numbers", spark.range(1))
    Store(spark, destination).save("numbers", spark.range(1), fields=("a",))
    Store(spark, destination).require_settings(fields=("a",))
    with pytest.raises(ValueError, match="was made with"):
        Store(spark, destination).require_settings(fields=["b"])


def test_name_patterns_apply_left_to_right():
    names = ["web_new", "web_old", "log_old"]
    assert resolve_names(names, ["web_*", "-*_old"]) == ["web_new"]
    assert resolve_names(names, ["web_*", "-*_old", "log_*"]) == ["log_old", "web_new"]
