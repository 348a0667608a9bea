"""Schemas and readers for the shop tables. Any value except IDs and arrival timestamps may be null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.operators.text.rules import TextRules
from sparksift.operators.text.texts import Texts
from sparksift.plans.partitions import spread
from sparksift.plans.scratch import scratch_path
from sparksift.sources.tables import table_path
from sparksift.streaming.feed import Feed

_POINT_TYPE = "struct<lat:double,lon:double>"
_VECTOR_FIELDS = "embedding array<float>, topics array<struct<dim:int,weight:float>>"

# The first column of each table is its ID.
SCHEMAS = {
    "web_requests": (
        "request_id bigint, ts timestamp, ingested_at timestamp, client_ip string, session_id bigint,"
        " email string, service string, http_method string, url string, status int, bytes_sent bigint,"
        f" duration_ms double, agent string, geo {_POINT_TYPE}, tags array<string>"
    ),
    "log_lines": "line_id bigint, received_at timestamp, host string, dataset string, message string",
    "host_metrics": (
        "sample_id bigint, host string, ts timestamp, service string, cpu_pct double, sent_mb bigint,"
        " latency struct<vals:array<double>,counts:array<int>>"
    ),
    "products": (
        "product_id bigint, doc_version bigint, title string, description string, brand string,"
        " department string, category string, tags array<string>, required_matches int, price double,"
        " stock int, listed_at timestamp, popularity double, dims struct<width:int,height:int>,"
        f" offers array<struct<seller:string,price:double,in_stock:boolean>>, {_VECTOR_FIELDS},"
        f" ship_area array<{_POINT_TYPE}>"
    ),
    "reviews": "review_id bigint, product_id bigint, account_id bigint, posted_at timestamp, stars int, body string",
    "bulk_actions": (
        "seq_no bigint, op string, product_id bigint, ext_version bigint, if_version bigint, payload string"
    ),
    "accounts": (
        "account_id bigint, email string, full_name string, country string, tier string, home string,"
        " follows array<string>, visits int, tickets int, idle_days int, basket_avg double,"
        " yearly_spend double, churned boolean"
    ),
    "ratings": "search_id bigint, product_id bigint, grade int",
    "searches": (
        "search_id bigint, query_text string, min_match string, department string, max_price double,"
        f" banned_tags array<string>, {_VECTOR_FIELDS}"
    ),
    "networks": "network_id bigint, cidr string, country string, city string",
    "zones": (
        f"zone_id bigint, zone_name string, kind string, rings array<array<{_POINT_TYPE}>>, center {_POINT_TYPE},"
        " radius_m double"
    ),
    "text_rules": "rule_id bigint, kind string, match_text string, replacement string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


@dataclass(frozen=True)
class Shop:
    """Reads tables from `<folder>/<name>.parquet` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def on_all_cores(self, name: str) -> DataFrame:
        """Read a table partitioned across all cores. Expensive per-row work benefits even if the table is small."""
        return spread(self.table(name), _get_id_column(name))

    def deliveries(self, *columns: str) -> DataFrame:
        """Return `request_id` and the given columns, including duplicate deliveries, which are identical rows."""
        return self.table("web_requests").select("request_id", *columns)

    def requests(self, *columns: str) -> DataFrame:
        """Return deduplicated requests with `request_id` and the given columns."""
        return self.deliveries(*columns).distinct()

    def log_lines(self, dataset: str | None = None) -> DataFrame:
        """Return deduplicated log lines, optionally filtered to one dataset."""
        lines = self.table("log_lines")
        filtered_lines = lines.filter(F.col("dataset") == dataset) if dataset else lines
        return spread(filtered_lines.distinct(), "line_id", lines)

    def actions(self, *operations: str) -> DataFrame:
        """Return bulk actions with one of the given operations and a non-null `product_id`."""
        return self.table("bulk_actions").filter(
            F.col("op").isin(*operations) & F.isnotnull("product_id")
        )

    def titles(self) -> Texts:
        return Texts(self.on_all_cores("products"), "product_id", "title")

    def descriptions(self) -> Texts:
        return Texts(self.on_all_cores("products"), "product_id", "description")

    def review_bodies(self) -> Texts:
        return Texts(self.on_all_cores("reviews"), "review_id", "body")

    def searches(self) -> Texts:
        """Return saved searches, renaming `department` to `only_department` to avoid clashing with the product column."""
        return Texts(
            self.table("searches").withColumnRenamed("department", "only_department"),
            "search_id",
            "query_text",
        )

    def rules(self) -> TextRules:
        return TextRules(self.table("text_rules"))

    def feed(self, name: str, destination: str) -> Feed:
        return Feed(
            self.spark, self.path(name), SCHEMAS[name], f"{destination}/checkpoint"
        )


def _get_id_column(name: str) -> str:
    return SCHEMAS[name].split()[0]


def resolve_destination(spark: SparkSession, destination: str | None) -> str:
    return str(destination) if destination else scratch_path(spark, "job")
