"""Jobs that parse raw log lines into typed records. Invalid lines are quarantined with an error reason.

Ingestion is incremental: each job appends only the lines not already in its destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import json_values as js
from sparksift.functions.normalizers import pattern_replace
from sparksift.functions.patterns import fits
from sparksift.functions.times import DAY, parse_utc
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations.buckets import in_span
from sparksift.operators.ingest import processors as do
from sparksift.operators.ingest.steps import TARGET, Step, ingest, route_rows
from sparksift.operators.ingest.structure import find_structure
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import union_with_labels
from sparksift.sources.store import Store

# Grok pattern for web server access logs, and the custom definitions it adds to the built-in patterns.
ACCESS_GROK_PATTERN = (
    r"%{NOTSPACE:client_ip} - %{NOTSPACE:user_name} \[%{BRACKETED:time}\]"
    r' "%{NOTSPACE:http_method} %{NOTSPACE:url} %{NOTSPACE:protocol}"'
    r' %{STATUS:status:int} %{SIZE:bytes_sent:long} "%{QUOTED:agent}"'
)
ACCESS_PATTERNS = {"STATUS": r"\d{3}", "SIZE": r"\d{1,18}|-"}

_MASK_CARDS = pattern_replace(r"card=\d+", "card=***")
# In a malformed line the secret may have no closing delimiter, so redact everything after the key.
_REDACT_SECRET = pattern_replace(r'(?s)"secret[".].*', '"secret"...')
_ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _ingest(
    shop: Shop, dataset: str, steps: list[Step], destination: str | None, **options
) -> Store:
    return ingest(
        shop.log_lines(dataset),
        steps,
        resolve_destination(shop.spark, destination),
        id_column="line_id",
        **options,
    )


def _daily_access_table_name() -> Column:
    return do.dated_name(F.lit("access-"), "ts", DAY)


def ingest_access_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse web server access logs and write them partitioned by day and sorted by timestamp."""
    steps = [
        do.grok("message", ACCESS_GROK_PATTERN, definitions=ACCESS_PATTERNS),
        do.date("time", [_ACCESS_TIME_FORMAT], "ts"),
        do.url_decode("url"),
        do.set_fields(user_name=F.nullif("user_name", F.lit("-"))),
        do.remove("time"),
    ]
    store = _ingest(
        Shop(spark, data_dir),
        "access",
        steps,
        destination,
        target=_daily_access_table_name(),
        sort_by=["ts"],
    )
    request_columns = (
        "client_ip",
        "user_name",
        "http_method",
        "url",
        "status",
        "bytes_sent",
        "agent",
    )
    return store.read("lines").select(
        "line_id", "target", "error", "ts", *request_columns
    )


def append_daily_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Append three overlapping access log batches to daily tables, counting inserted and skipped lines per batch."""
    lines = Shop(spark, data_dir).log_lines("access")
    output_dir = resolve_destination(spark, destination)
    steps = [
        do.grok("message", r"(?s)[^\[]*\[%{BRACKETED:time}\].*"),
        do.date("time", [_ACCESS_TIME_FORMAT], "ts"),
    ]

    def count_by_target(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(TARGET).agg(F.count("*").alias(count_column))

    def ingest_batch(start: str | None, end: str | None) -> DataFrame:
        batch_df = lines.filter(
            in_span("received_at", start and parse_utc(start), end and parse_utc(end))
        )
        existing_df = Store(spark, output_dir).read_or_empty(
            "lines", f"{TARGET} string"
        )
        updated_df = ingest(
            batch_df,
            steps,
            output_dir,
            _daily_access_table_name(),
            ["ts"],
            id_column="line_id",
        ).read("lines")
        created_count = F.col("stored_lines") - F.zeroifnull("earlier")
        skipped_count = F.zeroifnull("delivered") - created_count
        return (
            count_by_target(updated_df, "stored_lines")
            .join(count_by_target(existing_df, "earlier"), TARGET, "left")
            .join(
                count_by_target(
                    route_rows(batch_df, steps, _daily_access_table_name()), "delivered"
                ),
                TARGET,
                "left",
            )
            .select(
                TARGET,
                created_count.alias("created_lines"),
                skipped_count.alias("skipped_lines"),
                "stored_lines",
            )
        )

    date_ranges = [
        (None, "2024-03-20"),
        ("2024-03-29", None),
        ("2024-03-18", "2024-03-31"),
    ]
    return union_with_labels(
        "run_no",
        {
            run_no: ingest_batch(*date_range)
            for run_no, date_range in enumerate(date_ranges, 1)
        },
    )


def ingest_app_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse application logs, drop DEBUG lines, and mask card numbers before anything is written."""
    steps = [
        do.dissect("message", "[%{time}] [%{level}] [%{logger}] %{text}"),
        do.clean("level", F.trim, F.upper),
        do.drop(F.col("level") == "DEBUG"),
        do.date(
            "time",
            ["ISO8601", "UNIX_MS", "dd/MM/yyyy HH:mm:ss"],
            "ts",
            "Europe/Amsterdam",
        ),
        do.clean("text", _MASK_CARDS, pattern_replace(r"[ \t]+", " ")),
        do.set_fields(
            summary=F.substring_index("text", "\n", 1),
            trace_lines=F.regexp_count("text", F.lit("\n")),
        ),
        do.remove("time"),
    ]
    store = _ingest(
        Shop(spark, data_dir), "app", steps, destination, redactions=[_MASK_CARDS]
    )
    return store.read("lines").select(
        "line_id", "error", "ts", "level", "logger", "summary", "trace_lines"
    )


def ingest_firewall_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse key=value firewall logs, converting sizes to bytes and ports and tags to arrays."""
    field_mapping = {
        "src": "src",
        "verdict": "verdict",
        "size": "size",
        "ports": "port_list",
    }
    steps = [
        do.key_values("message", first=field_mapping, every={"tag": "tags"}),
        do.clean("verdict", F.lower, ignore_missing=True),
        do.byte_size("size", "size_bytes", ignore_missing=True),
        do.split("port_list", ",", "port_texts", ignore_missing=True),
        do.for_each("port_texts", _parse_port, "ports").failing_as("bad_port"),
        do.sort("ports", ignore_missing=True),
        do.append("tags", "firewall"),
        do.remove("size", "port_list", "port_texts"),
    ]
    store = _ingest(Shop(spark, data_dir), "firewall", steps, destination)
    return store.read("lines").select(
        "line_id", "error", "src", "verdict", "size_bytes", "ports", "tags"
    )


def _parse_port(text: Column) -> Column:
    return F.when(fits(text, r"\d{1,5}"), text).cast("int")


def ingest_billing_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse CSV billing records and strictly cast the amount, units and paid columns."""
    column_types = {"amount": "double", "units": "int", "paid": "boolean"}
    raw_columns = [f"{name}_text" for name in column_types]
    steps = [
        do.csv("message", ["invoice", "payer", *raw_columns]),
        *(
            do.convert(f"{name}_text", data_type, name, ignore_missing=True)
            for name, data_type in column_types.items()
        ),
        do.remove(*raw_columns),
    ]
    store = _ingest(Shop(spark, data_dir), "billing", steps, destination)
    return store.read("lines").select(
        "line_id", "error", "invoice", "payer", *column_types
    )


def ingest_audit_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Normalize JSON audit events, removing secrets and expanding dotted keys into nested objects before writing."""

    def get_string_field(*keys: str) -> Column:
        return js.string_value(js.get_member("document", *keys))

    roles = F.transform(
        js.elements(js.get_member("document", "actor", "roles")),
        lambda role: F.upper(js.string_value(role)),
    )
    steps = [
        do.parse_json("message", "document"),
        do.drop(get_string_field("event") == "heartbeat"),
        do.set_fields(
            action=F.lower(get_string_field("event")),
            actor_name=F.coalesce(
                get_string_field("actor", "name"), get_string_field("actor.name")
            ),
            roles=F.concat_ws(",", F.sort_array(roles)),
            client_ip=get_string_field("ip"),
            outcome=get_string_field("outcome"),
            env=get_string_field("labels", "env"),
        ),
        do.fail(F.isnull("actor_name"), "no_actor"),
        do.set_defaults(outcome="unknown"),
        do.remove_keys("document", "secret"),
        do.expand_dots("document"),
    ]
    store = _ingest(
        Shop(spark, data_dir), "audit", steps, destination, redactions=[_REDACT_SECRET]
    )
    return store.read("lines").select(
        "line_id",
        "error",
        "action",
        "actor_name",
        "roles",
        "client_ip",
        "outcome",
        "env",
    )


def find_log_structure(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Infer the fields of each raw log dataset, along with its format, timestamp format and proposed ingest steps.

    The stored `proposals` can be run with `proposed_steps`.
    """
    structure = find_structure(
        Shop(spark, data_dir).log_lines(), "line_id", "dataset", "message"
    )
    with Store(spark, resolve_destination(spark, destination)).commit() as commit:
        proposals = commit.replace("proposals", structure.proposals)
        fields = commit.replace("fields", structure.fields)
    return lookup_join(
        fields, proposals.drop("fields"), ["dataset"], spread_by="field", null_safe=True
    )
