"""Infer the format and schema of unknown logs from a full scan, and propose ingest steps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparksift.functions import json_values as js
from sparksift.functions import metrics, parsing
from sparksift.functions.columns import first_matching_label, let, record
from sparksift.functions.ip import is_ip_address
from sparksift.functions.patterns import find_all, fits, literal
from sparksift.operators.ingest import processors
from sparksift.operators.ingest.steps import Step
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import checkpointed, materialize

# Supported timestamp formats, mapped to the regex that matches their values.
TIME_FORMATS = {
    "ISO8601": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
    "UNIX_MS": r"1\d{12}",
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "dd/MM/yyyy HH:mm:ss": r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d",
    "dd/MMM/yyyy:HH:mm:ss Z": parsing.NAMED_PATTERNS["HTTPDATE"],
}
# Supported delimited formats, mapped to their separators.
SEPARATORS = {
    "csv": ",",
    "tsv": "\t",
    "semicolon_separated": ";",
    "pipe_separated": "|",
}

# Minimum fraction of a field's values that must agree for its type or quoting style to be inferred.
_MIN_AGREEMENT = 0.9
# Minimum fraction of lines a key must appear in to get its own column. The proposed steps put rarer keys in `rest`.
_MIN_COLUMN_FREQUENCY = 0.01
# Field name for the continuation lines of a multiline text message, such as a stack trace.
CONTINUATION = "continuation"
_TOKEN_PATTERN = r'"[^"]*"(?!\S)|\[[^\]]*\](?!\S)|\S+'
_GROK_TEMPLATES = {
    "quoted": '"%%{QUOTED:%s}"',
    "bracketed": r"\[%%{BRACKETED:%s}\]",
    "bare": "%%{NOTSPACE:%s}",
}


class Structure(NamedTuple):
    proposals: DataFrame
    fields: DataFrame


def find_structure(
    lines_df: DataFrame, id_column: str, dataset_column: str, text_column: str
) -> Structure:
    """Return one proposal per dataset, for use with `proposed_steps`, and one row per field, including rare fields.

    A proposal contains the `format` (json, key_value, one of `SEPARATORS`, or text) and the fraction of lines that
    match it; the `fields` to extract as columns; the `time_field` and its `time_formats`; a grok `layout` for text;
    and a description of the `ingest_steps`. Each `field` row has its `field_type`, its `value_count` and the `share`
    of lines that contain it.
    """
    line = F.col(text_column)
    classified_df = materialize(
        lines_df.filter(F.trim(line) != "").select(
            id_column, dataset_column, text_column, _detect_format(line).alias("format")
        )
    )
    formats_df = checkpointed(
        classified_df.groupBy(dataset_column, "format")
        .count()
        .groupBy(dataset_column)
        .agg(
            metrics.most_frequent("format", "count").alias("format"),
            F.sum("count").alias("line_count"),
            F.max("count").alias("_fitting"),
        )
    )
    matching_df = lookup_join(
        classified_df,
        formats_df,
        [dataset_column, "format"],
        spread_by=id_column,
        null_safe=True,
    )
    values_df = with_once(
        matching_df.select(dataset_column, "_fitting", F.inline(_values(line))),
        {"_type": _infer_value_type(F.col("value"))},
    )
    fields_df = materialize(_fields(values_df, dataset_column))
    frequent_fields_df = (
        fields_df.filter(
            (F.col("_field.share") >= _MIN_COLUMN_FREQUENCY) & (F.col("place") >= 0)
        )
        .groupBy(dataset_column)
        .agg(F.sort_array(F.collect_list("_field")).alias("_fields"))
    )
    schemas_df = join_on(
        formats_df, frequent_fields_df, [dataset_column], "left", null_safe=True
    )

    is_text = F.col("format") == "text"
    selected_fields = F.coalesce(
        F.when(is_text, _common_prefix_fields(F.col("_fields"))), "_fields", F.array()
    )
    time_field = F.get(F.filter("_fields", lambda field: field["type"] == "date"), 0)
    proposals_df = schemas_df.withColumn("_fields", selected_fields).select(
        dataset_column,
        "line_count",
        "format",
        (F.col("_fitting") / F.col("line_count")).alias("format_share"),
        F.transform(
            "_fields",
            lambda f: record(name=f["name"], type=f["type"], share=f["share"]),
        ).alias("fields"),
        time_field["name"].alias("time_field"),
        time_field["time_formats"].alias("time_formats"),
        F.when(is_text, _build_grok_pattern(F.col("_fields"))).alias("layout"),
        _describe_steps().alias("ingest_steps"),
    )
    field_stats_df = fields_df.selectExpr(
        dataset_column,
        "name AS field",
        "_field.type AS field_type",
        "value_count",
        "_field.share",
    )
    return Structure(proposals_df, field_stats_df)


def _detect_format(line: Column) -> Column:
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    delimited_conditions = {
        name: F.regexp_count(unquoted, F.lit(f"{literal(sep)}(?! )")) >= 2
        for name, sep in SEPARATORS.items()
    }
    conditions = {
        "json": js.parse_object(line).isNotNull(),
        "key_value": fits(line, r"(?: *+[\w.-]++=[^ ]*+)++ *"),
        **delimited_conditions,
    }
    return first_matching_label(conditions, "text")


def _values(line: Column) -> Column:
    """Parse a line in its detected format into an array of (`place`, `name`, `wrapping`, `value`) structs."""

    def parse_pair(pair: Column) -> Column:
        return record(
            place=F.lit(0),
            name=pair["key"],
            wrapping=F.lit("bare"),
            value=pair["value"].try_cast("string"),
        )

    def parse_token(token: Column, index: Column) -> Column:
        wrapping = first_matching_label(
            {
                "quoted": fits(token, '(?s)".*"'),
                "bracketed": fits(token, r"(?s)\[.*\]"),
            },
            "bare",
        )
        value = F.when(wrapping == "bare", token).otherwise(
            F.substring(token, 2, F.length(token) - 2)
        )
        return record(
            place=index,
            name=F.concat_ws("", F.lit("field"), index + 1),
            wrapping=wrapping,
            value=value,
        )

    def parse_continuation(rest: Column) -> Column:
        return record(
            place=F.lit(-1),
            name=F.lit(CONTINUATION),
            wrapping=F.lit("bare"),
            value=rest,
        )

    tokens = F.transform(
        find_all(F.substring_index(line, "\n", 1), _TOKEN_PATTERN), parse_token
    )
    values_by_format = {
        "json": F.transform(
            F.map_entries(js.members(js.parse_object(line))), parse_pair
        ),
        "key_value": F.transform(parsing.key_values(line), parse_pair),
        "text": F.concat(
            tokens,
            F.transform(F.slice(F.split(line, "\n", 2), 2, 1), parse_continuation),
        ),
    }
    for name, sep in SEPARATORS.items():
        cells = find_all(
            F.concat(line, F.lit(sep)),
            f'((?:"[^"]*")*[^{literal(sep)}]*){literal(sep)}',
            1,
        )
        values_by_format[name] = F.transform(cells, parse_token)
    return F.coalesce(
        *(
            F.when(F.col("format") == name, values)
            for name, values in values_by_format.items()
        )
    )


def _infer_value_type(value: Column) -> Column:
    patterns = {
        **TIME_FORMATS,
        "long": r"-?\d{1,18}",
        "double": js.PLAIN_NUMBER,
        "boolean": "(?i)true|false",
    }
    conditions = {name: fits(value, pattern) for name, pattern in patterns.items()}
    conditions |= {
        "ip": is_ip_address(value),
        "object": value.rlike(r"\A[{\[]"),
        "text": F.trim(value).contains(" "),
    }
    return F.when(~value.isin("", "-"), first_matching_label(conditions, "keyword"))


def _fields(values_df: DataFrame, dataset_column: str) -> DataFrame:
    value_type = F.col("_type")

    def is_dominant(*types: str) -> Column:
        return (
            F.try_divide(F.count_if(value_type.isin(*types)), F.count(value_type))
            >= _MIN_AGREEMENT
        )

    type_conditions = {
        "date": is_dominant(*TIME_FORMATS),
        "long": is_dominant("long"),
        "double": is_dominant("long", "double"),
    }
    type_conditions |= {
        name: is_dominant(name) for name in ("boolean", "ip", "object", "text")
    }
    wrapping_conditions = {
        name: F.count_if(F.col("wrapping") == name) / F.col("_fitting")
        >= _MIN_AGREEMENT
        for name in _GROK_TEMPLATES
    }
    field = record(
        place="place",
        name="name",
        type=first_matching_label(type_conditions, "keyword"),
        share=F.least(F.count("*") / F.col("_fitting"), F.lit(1.0)),
        wrapping=first_matching_label(wrapping_conditions),
        time_formats=F.sort_array(
            F.collect_set(F.when(value_type.isin(*TIME_FORMATS), value_type))
        ),
    )
    grouped = values_df.groupBy(dataset_column, "_fitting", "place", "name")
    return grouped.agg(field.alias("_field"), F.count("*").alias("value_count"))


def _common_prefix_fields(fields: Column) -> Column:
    """Return the leading fields common to nearly all lines. Trailing bare keywords are excluded as free text."""

    def drop_trailing_keywords(prefix: Column) -> Column:
        structured_fields = F.filter(
            prefix,
            lambda field: (field["wrapping"] != "bare") | (field["type"] != "keyword"),
        )
        return F.slice(
            prefix, 1, F.zeroifnull(F.array_max(structured_fields["place"]) + 1)
        )

    first_inconsistent_index = F.array_min(
        F.filter(fields, lambda field: field["wrapping"].isNull())["place"]
    )
    return let(
        F.slice(fields, 1, F.coalesce(first_inconsistent_index, F.array_size(fields))),
        drop_trailing_keywords,
    )


def _build_grok_pattern(fields: Column) -> Column:
    def build_capture(field: Column) -> Column:
        branches = (
            F.when(field["wrapping"] == name, F.format_string(template, field["name"]))
            for name, template in _GROK_TEMPLATES.items()
        )
        return F.coalesce(*branches)

    return F.concat(
        F.lit("(?s) *"),
        F.array_join(F.transform(fields, build_capture), " +"),
        F.lit(r"\s*%{GREEDYDATA:rest}"),
    )


def _describe_steps() -> Column:
    typed_fields = F.filter(
        "_fields", lambda field: field["type"].isin("date", "long", "double", "boolean")
    )
    conversions = F.transform(
        typed_fields,
        lambda field: F.format_string("convert %s to %s", field["name"], field["type"]),
    )
    return F.array_prepend(conversions, F.concat(F.lit("parse as "), "format"))


def proposed_steps(proposal: Row, text_column: str) -> list[Step]:
    """Build the ingest steps for a proposal. Converted values are written to `<field>_<type>`.

    To avoid data loss, `rest` holds keys without their own column, or a message's free text and continuation lines.
    """
    column_names = {
        field.name: field.name.replace(".", "_").replace("-", "_")
        for field in proposal.fields
    }
    if proposal.format == "json":
        members = {
            column: js.get_member("_document", key).try_cast("string")
            for key, column in column_names.items()
        }
        rest = F.to_json(
            F.map_filter(
                js.members("_document"), lambda key, _: ~key.isin(*column_names)
            )
        )
        steps = [
            processors.parse_json(text_column, "_document"),
            processors.set_fields(**{"rest": rest, **members}),
            processors.remove("_document"),
        ]
    elif proposal.format == "key_value":
        rest = F.filter(
            parsing.key_values(text_column),
            lambda pair: ~pair["key"].isin(*column_names),
        )
        steps = [
            processors.set_fields(rest=rest),
            processors.key_values(text_column, column_names),
        ]
    elif proposal.format == "text":
        steps = [processors.grok(text_column, proposal.layout)]
    else:
        steps = [
            processors.csv(text_column, list(column_names), SEPARATORS[proposal.format])
        ]
    for field in proposal.fields:
        column = column_names[field.name]
        if field.name == proposal.time_field:
            steps.append(
                processors.date(column, proposal.time_formats, f"{column}_date")
            )
        elif field.type in ("long", "double", "boolean"):
            steps.append(
                processors.convert(
                    column, field.type, f"{column}_{field.type}"
                ).ignoring_failure()
            )
    return steps
