"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A small JSON commit record, written last, lists the folders that make up
each table. Readers use the latest record, so a job that fails partway has no visible effect and is safe
to rerun. Nothing is ever overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksift.plans.joins import join_on
from sparksift.plans.partitions import estimate_size_bytes
from sparksift.sources.files import Location

_WRITE_ID_COLUMN = "_write"
# After this many merges, they are compacted into one write to keep reads cheap.
_MAX_MERGES = 16
# Small appends are compacted too, so a table's folder count grows with its size rather than its batch count.
_MAX_SMALL_APPENDS = 32
_SMALL_APPEND_BYTES = 1 << 30


class Store:
    """The committed tables and job metadata under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        latest = self.location.last_match("commits/*.json")
        self._record = (
            json.loads(latest.read_text())
            if latest
            else {"number": 0, "notes": {}, "tables": {}}
        )

    @property
    def notes(self) -> dict:
        """Job metadata committed alongside the tables: settings, counts and progress."""
        return self._record["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._record["tables"]

    def read(self, table: str) -> DataFrame:
        if table not in self:
            raise FileNotFoundError(
                f"{self.location.uri} holds no finished table '{table}'"
            )
        entry = self._record["tables"][table]
        if "part_of" in entry:
            return (
                self.read(entry["part_of"])
                .filter(entry["where"])
                .select(*_quote_identifiers(entry["columns"]))
            )
        return self._current_rows(table, entry, entry["writes"])

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        return (
            self.read(table)
            if table in self
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def save(self, table: str, rows: DataFrame, **notes) -> DataFrame:
        """Replace one table in its own commit and return the written rows."""
        with self.commit(**notes) as commit:
            return commit.replace(table, rows)

    def require_settings(self, **settings) -> None:
        """Raise ValueError if `settings` conflict with those recorded by an earlier run."""
        for name, value in json.loads(json.dumps(settings)).items():
            if self.notes.get(name, value) != value:
                raise ValueError(
                    f"{self.location.uri} was made with {name} {self.notes[name]}, not {value}"
                )

    def require_apart_from(self, source: str) -> None:
        if self.location.overlaps(Location(self.spark, source)):
            raise ValueError(
                f"the destination {self.location.uri} overlaps the source {source}"
            )

    @contextmanager
    def commit(self, **notes) -> Iterator[Commit]:
        """Open a transaction whose table writes become visible atomically when the block exits without error."""
        if not self._record["number"] and (
            self.location.is_file() or self.location.last_match("*.parquet")
        ):
            raise ValueError(
                f"the destination {self.location.uri} already holds another table"
            )
        record = deepcopy(self._record)
        record["number"] += 1
        record["notes"].update(notes)
        yield Commit(self, record)
        record_json = json.dumps(record, indent=1)
        (self.location / f"commits/{record['number']:010d}.json").publish_text(
            record_json
        )
        self._record = json.loads(record_json)

    def _scan(
        self, folder: str, schema: StructType, writes: Sequence[str]
    ) -> DataFrame:
        base = f"{self.location.uri}/{folder}"
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        )
        return reader.option("basePath", base).parquet(
            *(f"{base}/{_WRITE_ID_COLUMN}={write}" for write in writes)
        )

    def _merged_keys(self, table: str, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        return self._scan(
            f"{table}.keys",
            StructType([schema[key] for key in entry["key"]]),
            entry["merges"],
        )

    def _current_rows(
        self, table: str, entry: dict, writes: Sequence[str]
    ) -> DataFrame:
        """Read the given writes, excluding rows that a later merge replaced or deleted."""
        schema = StructType.fromJson(entry["schema"])
        rows = self._scan(table, schema, writes)
        if entry["merges"]:
            merged_keys = self._merged_keys(table, entry).withColumnRenamed(
                _WRITE_ID_COLUMN, "_merge"
            )
            is_superseded = F.col("_merge") > F.col(_WRITE_ID_COLUMN)
            rows = join_on(
                rows,
                merged_keys,
                entry["key"],
                "left_anti",
                null_safe=True,
                where=is_superseded,
            )
        return rows.select(*_quote_identifiers(schema.names))


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]


class Commit:
    """Staged changes to a store, not yet visible to readers. Each write method returns the rows it wrote."""

    def __init__(self, store: Store, record: dict):
        self._store = store
        self._number = record["number"]
        self._tables = record["tables"]
        self.notes: dict = record["notes"]

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._tables.pop(table, None)
        return self._write(table, rows, partition_by)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `rows`. Accumulated small appends are compacted into one write, with files sorted by `sorted_by`."""
        entry = self._tables.get(table, {})
        # Compacting rows under a different schema would drop the columns missing from that schema.
        same_schema = (
            entry
            and StructType.fromJson(entry["schema"]).simpleString()
            == rows.schema.simpleString()
        )
        small_ids = entry.get("small", []) if same_schema else []
        if len(small_ids) >= _MAX_SMALL_APPENDS:
            df = self._store._current_rows(table, entry, small_ids).hint(
                "rebalance", *_quote_identifiers(partition_by)
            )
            entry["writes"] = [
                write for write in entry["writes"] if write not in small_ids
            ]
            compacted = (
                df.sortWithinPartitions(*partition_by, *sorted_by) if sorted_by else df
            )
            small_ids = self._last_write_if_small(
                table, self._write(table, compacted, partition_by)
            )
        written = self._write(table, rows, partition_by)
        self._tables[table]["small"] = small_ids + self._last_write_if_small(
            table, written
        )
        return written

    def name_part(
        self, name: str, table: str, where: str, columns: Sequence[str]
    ) -> None:
        """Register a view over some partitions of `table`, so that one write can back several tables."""
        self._tables[name] = {
            "part_of": table,
            "where": where,
            "columns": list(columns),
        }

    def merge(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert `rows` by `key` without rewriting the rest of the table (merge-on-read).

        If some keys are deleted without replacement, pass `delete_keys` with every key whose stored rows are removed.
        """
        if table not in self._tables:
            return self._write(table, rows, partition_by)
        entry = self._tables[table]
        entry["key"] = list(key)
        if len(entry["merges"]) >= _MAX_MERGES:
            rows, delete_keys = self._absorb_merges(
                table, rows, rows if delete_keys is None else delete_keys
            )
        written = self._write(table, rows, partition_by)
        keys = (written if delete_keys is None else delete_keys).select(*key)
        keys.write.parquet(self._path(f"{table}.keys", entry["writes"][-1]))
        entry["merges"].append(entry["writes"][-1])
        return written

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        write = f"{self._number:010d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(self._path(table, write))
        entry = self._tables.setdefault(table, {"writes": [], "merges": []})
        entry["schema"] = rows.schema.jsonValue()
        entry["writes"].append(write)
        return self._store._current_rows(table, {**entry, "merges": []}, [write])

    def _last_write_if_small(self, table: str, written: DataFrame) -> list[str]:
        return (
            self._tables[table]["writes"][-1:]
            if estimate_size_bytes(written) < _SMALL_APPEND_BYTES
            else []
        )

    def _absorb_merges(
        self, table: str, rows: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        entry = self._tables[table]
        keys = keys.select(*entry["key"])
        merged_rows = self._store._current_rows(table, entry, entry["merges"])
        unchanged_rows = join_on(
            merged_rows, keys, entry["key"], "left_anti", null_safe=True
        )
        all_keys = (
            self._store._merged_keys(table, entry)
            .drop(_WRITE_ID_COLUMN)
            .unionByName(keys)
            .distinct()
        )
        entry["writes"] = [
            write for write in entry["writes"] if write not in entry["merges"]
        ]
        entry["merges"] = []
        return rows.unionByName(unchanged_rows), all_keys

    def _path(self, folder: str, write: str) -> str:
        return f"{self._store.location.uri}/{folder}/{_WRITE_ID_COLUMN}={write}"
