"""Tests that dotted-key expansion matches a recursive Python reference implementation."""

import json
import random

from pyspark.sql import functions as F

from sparksift.functions.dotted_keys import nest_dotted_keys
from sparksift.operators.ingest import processors as do
from sparksift.operators.ingest.steps import run_steps
from tests.support import applied, get_executed_plan, table


def nest_with_spark(documents: list) -> list:
    json_strings = applied(
        lambda text: F.to_json(nest_dotted_keys(F.parse_json(text))),
        map(json.dumps, documents),
    )
    return list(map(json.loads, json_strings))


def nested_slowly(members: dict) -> dict:
    for key in sorted(key for key in members if "." in key):
        *parent_keys, leaf_key = key.split(".")
        node = members
        for parent_key in parent_keys:
            node = node.setdefault(parent_key, {}) if isinstance(node, dict) else None
        if isinstance(node, dict):
            value = members.pop(key)
            node[leaf_key] = [node[leaf_key], value] if leaf_key in node else value
    return members


def test_expands_dotted_keys():
    cases = [
        ({"a.b": 1, "a.c.d": None}, {"a": {"b": 1, "c": {"d": None}}}),
        ({"a": {"b": 1}, "a.b": 2}, {"a": {"b": [1, 2]}}),
        ({"a": 1, "a.b": 2}, {"a": 1, "a.b": 2}),
        ({"list": [1, [{"x.y": "v.w"}]]}, {"list": [1, [{"x": {"y": "v.w"}}]]}),
        ({'a."b': True}, {"a": {'"b': True}}),
        ({"plain": 1.5}, {"plain": 1.5}),
    ]
    assert nest_with_spark([document for document, _ in cases]) == [
        expected for _, expected in cases
    ]
    assert applied(
        lambda text: F.to_json(nest_dotted_keys(F.parse_json(text))), [None]
    ) == [None]


def test_random_and_deeply_nested_documents_match_reference():
    rng = random.Random(3)

    def generate_object(depth: int) -> dict:
        paths = [
            rng.choices(["a", "b", "0", ""], k=rng.randint(1, 3))
            for _ in range(rng.randrange(5))
        ]
        return {".".join(path): generate_value(depth - 1) for path in paths}

    def generate_value(depth: int):
        if depth == 0 or rng.random() < 0.5:
            return rng.choice([None, 1, "a.b", False])
        return (
            generate_object(depth)
            if rng.random() < 0.7
            else [generate_value(depth - 1) for _ in range(2)]
        )

    documents = [*(generate_object(3) for _ in range(300)), {".".join("k" * 60): 1}]
    assert nest_with_spark(documents) == [
        json.loads(json.dumps(d), object_hook=nested_slowly) for d in documents
    ]


def test_expand_dots_avoids_python_udfs():
    df = table("message string", ['{"a.b": 1}'])
    assert "Python" not in get_executed_plan(
        run_steps(df, [do.parse_json("message", "doc"), do.expand_dots("doc")])
    )
