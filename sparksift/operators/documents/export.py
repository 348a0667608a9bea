"""Export documents as disjoint slices of JSON Lines or CSV that round-trip losslessly."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from sparksift.sources.store import Store

# These options preserve values verbatim and distinguish '' (quoted empty field) from null (unquoted).
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SlicedExport:
    """An export of `documents` to `<folder>/<format>/_run=<r>/slice_id=<n>`, hash-partitioned into slices by id.

    Nothing is overwritten. Each write creates a new run, and a slice is read from the latest committed run that
    wrote it.
    """

    documents: DataFrame
    id_column: str
    folder: str
    slices: int

    def write(self, file_format: str, only_slice: int | None = None) -> None:
        """Write all slices in one pass, or just `only_slice`, for example to recover a lost or corrupt slice."""
        slice_id = F.pmod(F.xxhash64(self.id_column), self.slices).cast("int")
        slice_ids = range(self.slices) if only_slice is None else [only_slice]
        run = f"_run={uuid.uuid4().hex[:12]}"
        df = self._rows(file_format).withColumn("slice_id", slice_id)
        store = self._store(file_format)
        store.require_settings(slices=self.slices)
        with store.commit(
            slices=self.slices,
            runs=store.notes.get("runs", {}) | {str(n): run for n in slice_ids},
        ):
            writer = df.filter(F.col("slice_id").isin(*slice_ids)).write.partitionBy(
                "slice_id"
            )
            writer.format(file_format).options(**_format_options(file_format)).save(
                (store.location / run).uri
            )

    def folders(self, file_format: str) -> dict[int, str]:
        """Return the current directory of each non-empty slice."""
        store = self._store(file_format)
        paths = {
            int(n): store.location / f"{run}/slice_id={n}"
            for n, run in store.notes.get("runs", {}).items()
        }
        return {slice_id: path.uri for slice_id, path in paths.items() if path.exists()}

    def read(self, file_format: str) -> DataFrame:
        """Read the exported rows with their `slice_id`. For CSV, struct fields are flattened to dotted names."""
        schema = (
            StructType(list(self._rows(file_format).schema))
            .add("_run", "string")
            .add("slice_id", "integer")
        )
        reader = (
            self.documents.sparkSession.read.schema(schema)
            .format(file_format)
            .options(**_format_options(file_format))
        )
        # Spark reads any CSV value equal to nullValue ('' by default) as null, so use a random sentinel.
        reader = reader.options(
            nullValue=uuid.uuid4().hex, basePath=self._store(file_format).location.uri
        )
        return reader.load(list(self.folders(file_format).values())).drop("_run")

    def _rows(self, file_format: str) -> DataFrame:
        return (
            _flatten_columns(self.documents) if file_format == "csv" else self.documents
        )

    def _store(self, file_format: str) -> Store:
        return Store(self.documents.sparkSession, f"{self.folder}/{file_format}")


def _format_options(file_format: str) -> dict[str, str]:
    return {
        "json": _TIMESTAMP_OPTIONS,
        "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
        "parquet": {},
    }[file_format]


def _flatten_columns(documents: DataFrame) -> DataFrame:
    """Flatten structs into dotted columns and serialize arrays and maps as JSON strings."""

    def flatten_struct(schema: StructType, prefix: str):
        for field in schema:
            name = prefix + field.name
            if isinstance(field.dataType, StructType):
                yield from flatten_struct(field.dataType, f"{name}.")
            else:
                is_atomic = isinstance(field.dataType, AtomicType)
                yield (F.col(name) if is_atomic else F.to_json(name)).alias(name)

    return documents.select(*flatten_struct(documents.schema, ""))
