"""Document reindexing, export and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.times import local_date
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.documents import mapping
from sparksift.operators.documents.by_query import reindex
from sparksift.operators.documents.export import SlicedExport
from sparksift.operators.documents.fields import derive_fields, select_fields
from sparksift.operators.search.term_level import in_range
from sparksift.plans.projection import union_with_labels
from sparksift.sources.store import Store


def reindex_products(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Reindex in-stock products into a search schema with combined text, token count and hash fields."""

    def to_search_schema(products: DataFrame) -> DataFrame:
        derived = derive_fields(
            products.withColumnRenamed("brand", "maker"),
            combined={"all_text": ["title", "maker", "description"]},
            normalized={"title_key": ("title", F.lower)},
            token_counts={"title_tokens": "title"},
            hashes={"maker_hash": "maker"},
            sizes={"text_bytes": "all_text"},
        )
        text_columns = "maker", "all_text", "text_bytes", "title_key", "title_tokens"
        return derived.selectExpr(
            "product_id",
            "doc_version",
            *text_columns,
            "bigint(dims.width) * dims.height AS face_area",
            "maker_hash",
        )

    source = Shop(spark, data_dir).path("products")
    return reindex(
        spark,
        source,
        resolve_destination(spark, destination),
        in_range("stock", gt=0),
        to_search_schema,
    ).read("documents")


def sliced_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export selected fields of products priced at 20 or more to JSON and CSV in four slices, and read them back."""
    products = Shop(spark, data_dir).table("products").filter("price >= 20")
    projected = select_fields(
        products, ["product_id", "title", "listed_*", "dims.*"], ["dims.height"]
    )
    formatted = projected.withColumn(
        "listed_at", local_date("listed_at").cast("string")
    )
    export = SlicedExport(
        formatted, "product_id", resolve_destination(spark, destination), slices=4
    )

    def round_trip(file_format: str, width_col: str) -> DataFrame:
        export.write(file_format)
        return export.read(file_format).selectExpr(
            "product_id",
            "slice_id",
            "title",
            "listed_at AS listed_day",
            f"{width_col} AS width",
        )

    return union_with_labels(
        "file_format",
        {
            "json": round_trip("json", "dims.width"),
            "csv": round_trip("csv", "`dims.width`"),
        },
    )


def infer_mapping(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Infer the audit log's fields and types, and save the mapping for `FieldMapping.from_inferred`."""
    inferred = mapping.infer_mapping(
        Shop(spark, data_dir).log_lines("audit"), "line_id", "message"
    )
    saved = Store(spark, resolve_destination(spark, destination)).save(
        "mapping", inferred
    )
    return saved.selectExpr(
        "path",
        "field_type",
        "docs",
        "value_count",
        "first_id AS first_line_id",
        "is_mapped",
    )


def load_dynamic_mapping(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the audit log using inferred field types, excluding secrets and reporting type mismatches."""
    lines = Shop(spark, data_dir).log_lines("audit")
    output_dir = resolve_destination(spark, destination)
    return mapping.load_dynamic(
        lines, "line_id", "message", output_dir, withheld=["secret"]
    ).read("documents")
