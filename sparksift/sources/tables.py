"""Readers for folders of Parquet tables and JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.sources.files import Location

_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}{_SUFFIX}"


def resolve_names(names: Sequence[str], patterns: Sequence[str]) -> list[str]:
    """Select names by applying glob patterns in order: 'web_*' includes matches and '-*_old' excludes them."""
    selected: set[str] = set()
    for pattern in patterns:
        matches = {
            name for name in names if fnmatchcase(name, pattern.removeprefix("-"))
        }
        selected = selected - matches if pattern.startswith("-") else selected | matches
    return sorted(selected)


def read_tables(
    spark: SparkSession, folder: str, patterns: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the tables at `<folder>/<name>.parquet` whose names match `patterns`."""
    names = [
        entry.removesuffix(_SUFFIX)
        for entry in Location(spark, folder).names()
        if entry.endswith(_SUFFIX)
    ]
    selected = resolve_names(names, patterns)
    if not selected:
        raise FileNotFoundError(f"no table in {folder} fits {list(patterns)}")
    return {name: spark.read.parquet(table_path(folder, name)) for name in selected}


def read_json_lines(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Read each line as an `id` and its raw JSON `source`, so that a malformed line does not affect the others.

    By default, each line is one document and its id is the hash of its text. With `with_ids`, each line is an
    envelope {"id": ..., "source": ...} whose source is the document, as either an object or a string.
    """
    lines = spark.read.text(folder)
    line = F.col("value")
    if not with_ids:
        return lines.filter(F.trim(line) != "").select(
            F.sha2(line, 256).alias("id"), line.alias("source")
        )
    parsed = lines.select(
        line, F.from_json(line, "id string, source string").alias("_envelope")
    )
    return parsed.selectExpr(
        "_envelope.id", "if(_envelope.id IS NULL, value, _envelope.source) AS source"
    )
