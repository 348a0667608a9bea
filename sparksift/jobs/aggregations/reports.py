"""SQL-style reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.times import local_date, add_utc_months
from sparksift.jobs.shop import Shop
from sparksift.operators.aggregations.buckets import grouped_report, pivot
from sparksift.operators.search.paging import SortKey


def sql_grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group in-stock products by department, listing year and price band, and rank the groups by total stock."""
    report = grouped_report(
        Shop(spark, data_dir).table("products").filter("stock > 0"),
        {
            "department": "department",
            "listed_year": F.year(local_date("listed_at")),
            "price_band": F.floor(F.col("price") / 50) * 50.0,
        },
        {
            "brands": F.count_distinct("brand"),
            "avg_price": F.avg("price"),
            "total_stock": F.sum("stock"),
        },
        [
            SortKey("total_stock", descending=True),
            SortKey("department"),
            SortKey("listed_year", descending=True, nulls_first=True),
            SortKey("price_band"),
        ],
        having=F.col("doc_count") >= 2,
    )
    return report.withColumn("rank", F.col("rank").cast("int"))


def sql_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean request duration per day and service, pivoted by HTTP method."""
    requests = Shop(spark, data_dir).requests(
        "ts", "service", "http_method", "duration_ms"
    )
    pivot_columns = {
        method: f"{method.lower()}_ms" for method in ("GET", "POST", "PUT", "DELETE")
    }
    return pivot(
        requests,
        {"day": local_date("ts"), "service": "service"},
        "http_method",
        pivot_columns,
        F.avg("duration_ms"),
    )


def sql_scalar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive codes, pack counts, dates and availability for each product."""
    products = Shop(spark, data_dir).table("products")
    date_columns = {
        "listed_day": local_date("listed_at"),
        "review_due": add_utc_months("listed_at", 1),
    }
    return products.withColumns(date_columns).selectExpr(
        "product_id",
        "concat_ws('', upper(left(department, 3)), '-', lower(right(brand, 2))) AS code",
        "replace(title, ' ', '_') AS slug",
        "length(category) AS category_length",
        "int(stock div 12) AS packs",
        "stock % 12 AS loose",
        "floor(abs(price - 50)) AS price_gap",
        "month(listed_day) AS listed_month",
        "int(pmod(unix_seconds(listed_at), 86400) div 3600) AS listed_hour",
        "review_due",
        "greatest(dims.width, dims.height) AS longest_side",
        "coalesce(nullif(brand, ''), 'unknown') AS maker",
        "CASE WHEN stock IS NULL THEN 'unknown' WHEN stock <= 0 THEN 'none' WHEN stock < 10 THEN 'low'"
        " ELSE 'ok' END AS availability",
    )
