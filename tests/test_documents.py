"""Tests for loading and updating documents. All payloads, including malformed ones, are synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparksift.jobs.documents.copies import load_dynamic_mapping
from sparksift.operators.documents import by_query, fields, mapping, writes
from sparksift.operators.documents.export import SlicedExport
from sparksift.operators.documents.mapping import Field, FieldMapping
from sparksift.operators.documents.replay import OPERATIONS, replay_actions
from sparksift.operators.search.term_level import term
from sparksift.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    rows_of,
    table,
    collect_values,
)

FEED_SCHEMA = (
    "seq_no long, op string, id long, payload string, if_version long, ext_version long"
)


@pytest.fixture(scope="module")
def stored():
    rows = [
        (1, 3, "lamp", {"w": 1, "h": 2}, ["a"]),
        (2, 1, "desk", {"w": 5, "h": 6}, None),
        (3, 1, None, None, None),
    ]
    return table(
        "id long, doc_version long, title string, dims struct<w:int,h:int>, tags array<string>",
        rows,
    )


@pytest.mark.parametrize("block_size", [1, 7, 64, 4096])
def test_block_replay_matches_sequential_replay(like_large_tables, block_size):
    rng = random.Random(block_size)
    states = {1: (True, 3), 2: (True, -40), 3: (True, 1)}
    actions = []
    expected = []
    stored_df = table(
        "id long, doc_version long",
        [(doc_id, version) for doc_id, (_, version) in states.items()],
    )
    for seq_no in range(-5, 500):
        doc_id, op = rng.choice([1, 1, 1, 1, 2, 7, 7, rng.randrange(40)]), rng.choice(
            OPERATIONS
        )
        exists, version = states.get(doc_id, (False, 0))
        if_version = rng.choice(
            [None, None, version, version, version + 1, version - 1]
        )
        actions.append((seq_no, op, doc_id, None, if_version))
        if (op == "create" and exists) or (
            if_version is not None and not (exists and if_version == version)
        ):
            expected.append((seq_no, "conflict", None))
        elif op in ("update", "delete") and not exists:
            expected.append((seq_no, "not_found", None))
        else:
            expected.append(
                (
                    seq_no,
                    "deleted" if op == "delete" else "updated" if exists else "created",
                    version + 1,
                )
            )
            states[doc_id] = op != "delete", version + 1
    assert (
        rows_of(
            replay_actions(stored_df, table(FEED_SCHEMA, actions), "id", block_size)
        )
        == expected
    )


def test_bulk_apply_replaces_merges_and_is_idempotent(stored, destination):
    actions = [
        (1, "update", 1, '{"dims":{"w":9},"title":null}'),
        (1, "update", 1, '{"dims":{"w":9},"title":null}'),
        (2, "index", 2, '{"tags":["new"]}'),
        (3, "update", 2, '{"dims":{"h":"7"}}'),
        (4, "delete", 3, None),
        (5, "create", None, '{"title":"one"}'),
        (6, "index", None, '{"title":"two"}'),
        (7, "index", None, "{}", 1),
        (8, "update", 3, "{}"),
        (9, "index", 8, "[1]"),
        (10, "delete", None, None),
    ]
    for _ in range(2):
        store = writes.bulk_apply(
            stored, table(FEED_SCHEMA, actions), "id", destination
        )
        first, second, *inserted = rows_of(store.read("documents"))
        assert (first, second) == (
            (1, 4, None, (9, 2), ["a"]),
            (2, 3, None, (None, 7), ["new"]),
        )
        assert [row[1:3] for row in inserted] == [
            (1, "one"),
            (1, "two"),
        ] and 8 < inserted[0][0] < inserted[1][0]
        assert rows_of(store.read("failed"), "seq_no", "result") == [
            (7, "conflict"),
            (8, "not_found"),
            (9, "invalid"),
            (10, "invalid"),
        ]


def test_partial_update_counts_noops_separately(stored, destination):
    payloads = [
        (1, '{"dims":{"w":1}}'),
        (1, '{"dims":{"w":3}}'),
        (1, '{"dims":7}'),
        (1, '{"title":"x","dims":{"h":1.0}}'),
        (2, '{"dims":null}'),
        (2, "{"),
        (9, "{}"),
        (9, "{}"),
    ]
    patches_df = table(
        FEED_SCHEMA, [(n, "update", *payload) for n, payload in enumerate(payloads)]
    )
    store = writes.partial_update(
        stored, patches_df, "id", ["title", "dims"], destination
    )
    assert rows_of(store.read("documents")) == [
        (1, 4, "lamp", (3, 2), ["a"], 1, 1),
        (2, 2, "desk", None, None, 1, 0),
        (3, 1, None, None, None, 0, 0),
        (9, 1, None, None, None, 1, 1),
    ]
    assert rows_of(store.read("quarantine"), "seq_no", "reason") == [
        (2, "bad_value"),
        (3, "bad_value"),
        (5, "malformed"),
    ]


@pytest.mark.parametrize(
    "version_type, refused", [("external", [2, 3, 5]), ("external_gte", [3])]
)
def test_upsert_rejects_stale_external_versions(
    stored, destination, version_type, refused
):
    actions = [
        (n, "index", 9, json.dumps({"title": f"v{n}"}), None, version)
        for n, version in enumerate([0, 5, 5, 0, 6])
    ]
    feed = writes.VersionedFeed(
        stored, table(FEED_SCHEMA, [*actions, (5, "delete", 1, None, None, 3)]), "id"
    )
    store = feed.upsert(version_type, destination)
    assert collect_values(store.read("conflicts"), "seq_no") == refused
    documents = rows_of(store.read("documents"), "id", "doc_version", "title")
    assert documents[-1] == (9, 6, "v4") and (documents[0][0] == 1) == (5 in refused)


def test_by_query_operations_report_counts_and_are_idempotent(spark, stored, tmp_path):
    for _ in range(2):
        updated = by_query.update_by_query(
            stored,
            F.col("id") > 1,
            {"title": F.upper("title")},
            tmp_path / "up",
            F.isnull("title"),
        )
        assert updated.notes == {"updated": 1, "noops": 1}
        assert rows_of(updated.read("documents"), "id", "doc_version", "title") == [
            (1, 3, "lamp"),
            (2, 2, "DESK"),
            (3, 1, None),
        ]
    first_delete = by_query.delete_by_query(
        stored, term("tags", "a"), tmp_path / "purged"
    )
    second_delete = by_query.delete_by_query(
        first_delete.read("documents"), term("tags", "a"), tmp_path / "purged"
    )
    assert (first_delete.notes["deleted"], second_delete.notes["deleted"]) == (1, 0)

    source = str(tmp_path / "source")
    stored.write.parquet(source)
    assert by_query.reindex(
        spark, source, tmp_path / "copy", term("title", "desk")
    ).notes == {"read": 1, "created": 1}
    for overlapping_path in (source, f"{source}/", f"file:{source}/inner", tmp_path):
        with pytest.raises(ValueError, match="overlaps"):
            by_query.reindex(spark, source, overlapping_path)


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_corrupt_slice_can_be_reexported_in_place(stored, destination, file_format):
    export = SlicedExport(stored, "id", destination, 2)
    export.write(file_format)
    expected = export.read(file_format).toArrow()
    slice_dirs = export.folders(file_format)
    slice_id, slice_dir = slice_dirs.popitem()
    # Deliberately corrupt the slice with an extra part file.
    Path(slice_dir.removeprefix("file:"), "part-stray").write_text("id\n7\n")
    export.write(file_format, only_slice=slice_id)
    assert_same_rows(export.read(file_format), expected)
    assert slice_dirs.items() < export.folders(file_format).items()


def test_replay_avoids_pandas_udf_for_ids_with_few_actions(stored):
    replayed_df = replay_actions(
        stored, table(FEED_SCHEMA, [(n, "update", n % 5) for n in range(50)]), "id"
    )
    assert "Pandas" not in get_executed_plan(replayed_df)


def test_field_caps(stored):
    new_df = table("id string, extra array<int>", [("a", [None]), (None, [1])])
    result_df = fields.field_caps({"old": stored.select("id", "dims"), "new": new_df})
    assert rows_of(
        result_df, "table_name", "field", "doc_count", "filled", "in_all", "conflict"
    ) == [
        ("new", "extra", 2, 1, False, False),
        ("new", "id", 2, 1, True, True),
        ("old", "dims.h", 3, 2, False, False),
        ("old", "dims.w", 3, 2, False, False),
        ("old", "id", 3, 3, True, True),
    ]


def test_bulk_load_appends_without_overwriting_existing_documents(
    spark, tmp_path, destination
):
    batches = [[(1, 1), (2, "unfit")], [(1, 7), (2, 2), (3, 3)]]
    for batch_id, batch in enumerate(batches):
        (tmp_path / str(batch_id)).write_text(
            "\n".join(json.dumps({"id": i, "source": {"id": n}}) for i, n in batch)
        )
        field_mapping = FieldMapping({"id": Field("long")})
        store = mapping.bulk_load(
            spark,
            str(tmp_path / str(batch_id)),
            field_mapping,
            destination,
            with_ids=True,
        )
    assert rows_of(store.read("documents"), "id", "`doc.id`") == [
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]


def test_bulk_load_quarantines_only_invalid_lines(spark, tmp_path, destination):
    lines = [
        '{"n":"7.9","code":null}',
        '{"code":"too long","ip":"x"}',
        '{"n":"many"}',
        '{"other":1}',
        '{"n":1',
        "",
        '{"n":1',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.json").write_text("\n".join(lines))
    field_specs = {
        "n": Field("integer"),
        "code": Field("keyword", null_value="?", ignore_above=3),
        "ip": Field("ip", ignore_malformed=True),
    }
    for _ in range(2):
        store = mapping.bulk_load(
            spark,
            str(tmp_path / "in"),
            FieldMapping(field_specs, strict=True),
            destination,
        )
        loaded = rows_of(store.read("documents"), *field_specs, "ignored", "source")
        assert loaded == [
            (None, None, None, ["ip"], lines[1]),
            (7, "?", None, [], lines[0]),
        ]
        assert collect_values(store.read("quarantine"), "result") == [
            "bad_value",
            "malformed",
            "unknown_field",
        ]


def test_inferred_mapping_loads_source_documents():
    deeply_nested = '{"a":' * 9 + "true" + "}" * 9
    payloads = [
        '{"user":{"age":1},"hits":[{"at":"2024-03-11T04:11:07Z"}],"e":{}}',
        '{"user.age":2}',
        '{"user":{"age":3.0}}',
        deeply_nested,
        "[1]",
        None,
    ]
    df = table("id long, text string", enumerate(payloads))
    inferred = mapping.infer_mapping(df, "id", "text")
    assert rows_of(inferred, "path", "field_type", "docs", "is_mapped") == [
        (".".join("a" * 9), "boolean", 1, True),
        ("hits.at", "date", 1, True),
        ("user.age", "float", 1, False),
        ("user.age", "long", 2, True),
    ]
    loaded_df = mapping.apply_mapping(
        df, "text", FieldMapping.from_inferred(inferred)
    ).where("result = 'loaded'")
    assert rows_of(loaded_df.selectExpr("id", "`user.age`", "size(`hits.at`)")) == [
        (0, 1, 1),
        (1, 2, 0),
        (2, 3, 0),
        (3, None, 0),
    ]


def test_apply_mapping_handles_special_characters_and_name_collisions():
    document = {'why? "so"': 1, "Result": 2, "result": 3, "text": 4}
    field_mapping = FieldMapping(dict.fromkeys(document, Field("long")))
    loaded_df = mapping.apply_mapping(
        table("text string", [json.dumps(document)]), "text", field_mapping
    )
    assert loaded_df.columns[2:-1] == [
        'why? "so"',
        "doc.Result",
        "doc.doc.result",
        "doc.text",
    ]
    assert loaded_df.first()[1:-1] == ("loaded", 1, 2, 3, 4)


def test_numeric_type_is_inferred_from_literal_syntax():
    payload = f'{{"a":{"1" * 40},"b":1{"0" * 19}.0,"c":1e2,"{"7" * 12}":"{"8" * 12}"}}'
    inferred = mapping.infer_mapping(
        table("id long, text string", [(1, payload)]), "id", "text"
    )
    assert dict(rows_of(inferred, "path", "field_type")) == {
        "a": "long",
        "b": "float",
        "c": "float",
        "7" * 12: "text",
    }


def test_dynamic_mapping_loads_all_keys_except_secrets_and_reports_schema_drift(
    spark, shop, destination
):
    messages = [
        '{"tries":1,"ok":true}',
        '{"tries":"many","ok":null}',
        '{"tries":"2","ok":3}',
        "{",
    ]
    messages += [
        '{"result":"ok","Result":1,"message":"m","secret":"made-up","secret.key":"made-up"}'
    ]
    messages += [json.dumps({f"rare{n}": n}) for n in range(1100)] + ['{"rare7":"x"}']
    tables = shop.add(
        "log_lines",
        [
            {"line_id": n, "dataset": "audit", "message": text}
            for n, text in enumerate(messages)
        ],
    )
    report = [
        row[1:] for row in rows_of(load_dynamic_mapping(spark, tables, destination))
    ]
    assert report[:4] == [
        ("loaded", []),
        ("loaded", ["tries"]),
        ("loaded", ["ok"]),
        ("malformed", None),
    ]
    assert report[4:] == [("loaded", [])] * 1101 + [("loaded", ["rare7"])]
    values_df = Store(spark, destination).read("values")
    assert collect_values(values_df.where("path = 'tries'"), "long_value") == [1, 2]
    assert values_df.select("path").distinct().count() == 1105
    assert "made-up" not in str(rows_of(Store(spark, destination).read("leaves")))
