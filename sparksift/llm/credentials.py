"""Credential detection and redaction using only DataFrame functions.

A working credential has several parts: an identifier, a secret and an endpoint. Strong rules match parts with a
distinctive format. Weak rules match parts that are harmless alone, such as a username or 40 characters of base64,
so they are reported only if a complementary part appears nearby in the same paragraph, or anywhere in the same
configuration section.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.columns import any_of, let, record
from sparksift.llm.rows import sanitize_text, unique_column_name
from sparksift.plans.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule for the leftmost non-overlapping matches of the Java regex `pattern`.

    If `check` is set, matches that do not contain that regex are discarded. `hint` is a cheaper prefilter regex that
    must match every text that `pattern` matches. Rules with the same hint share one prefilter pass.
    """

    kind: str
    role: str | None
    pattern: str
    hint: str = ""
    check: str | None = None
    weak: bool = False


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = "user(?:_?name)?|login|client_?id|key_?id"
_PASSPHRASE_NAMES = "pwd|pass(?:word|wd|phrase)?"
_HOST_NAMES = "host(?:name)?|server|endpoint"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_URL_LOGIN = r"://[^\s:/@]{1,128}:[^\s/@]{1,256}"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{1,5})?"

# Prefilter patterns. The assignment hint looks behind for key names only at ":" or "=", which are rare. The long
# token hint skips from delimiter to delimiter until it finds 20 characters without one.
_ASSIGNMENT_HINT = rf"""[:=](?<=(?i:{_SECRET_NAMES}|{_ACCOUNT_NAMES}|{_PASSPHRASE_NAMES}|{_HOST_NAMES}|["'\x20]).)"""
_LONG_TOKEN_HINT = "(?s)^(?:.{0,19}[^A-Za-z0-9+/])*+.{20}"
_URL_HINT = "://"

_weak_rule = partial(Rule, weak=True)

STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}+",
        _ASSIGNMENT_HINT,
        check=rf"""^[^:=]+[:=]\x20*["']?{_VALUE}{{6}}""",
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", _LONG_TOKEN_HINT),
    Rule("hex", SECRET, "[0-9a-f]{24,}", _LONG_TOKEN_HINT),
)
WEAK_RULES = (
    _weak_rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}[\w.@-]+",
        _ASSIGNMENT_HINT,
    ),
    _weak_rule("session_access", IDENTIFIER, "ASIA[A-Z0-9]{16,}", _LONG_TOKEN_HINT),
    _weak_rule(
        "passphrase",
        SECRET,
        rf"""(?i)(?:{_PASSPHRASE_NAMES}){_ASSIGNMENT_OPERATOR}[^\s"';,\[]{{3,}}""",
        _ASSIGNMENT_HINT,
    ),
    _weak_rule(
        "encoded_key",
        SECRET,
        "[A-Za-z0-9+/]{40,}={0,2}",
        _LONG_TOKEN_HINT,
        check="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    _weak_rule("url_login", SECRET, f"{_URL_LOGIN}(?=@)", _URL_HINT),
    _weak_rule(
        "url_host",
        ENDPOINT,
        rf"(?:@(?<={_URL_LOGIN}@)|://(?![^\s/]{{0,385}}@)){_HOST}",
        _URL_HINT,
    ),
    _weak_rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}(?>{_HOST})(?!://)",
        _ASSIGNMENT_HINT,
    ),
)
RULES = STRONG_RULES + WEAK_RULES

# A blank line or a [section] header starts a new scope.
_HEADER = r"\[[\w\x20.-]{1,80}\]\r?\n"
_SCOPE_BREAK = Rule("scope", None, rf"\n[\x20\t\r]*(?=\n|{_HEADER})")
_SECTION_START = Rule("section", None, rf"(?:\A\ufeff?|\n)[\x20\t\r]*(?={_HEADER})\[")
_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long>>"


def scan_credentials(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = 200,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a `spans` array of `kind`, `start` and exclusive `end` in code points, sorted by start and then by rule.

    Strong matches are always reported. A weak secret is reported if a non-overlapping identifier or endpoint is
    within `reach` characters in the same scope; a weak identifier or endpoint likewise requires a secret. There is
    no distance limit in a scope that starts with a [section] header. A blank line ends either kind of scope.
    Null and empty texts have no spans. Ids are only used for partitioning and may be null or duplicated.
    """
    span = record(start="start", rule="rule", kind="kind", end="end")
    spans = F.transform(
        F.array_sort(F.collect_list(span)),
        lambda s: record(kind=s.kind, start=s.start, end=s.end),
    )
    findings = (
        _find_reportable_matches(docs, rules, reach, id, text)
        .groupBy("document")
        .agg(spans)
    )
    joined, spans_col = _attached(docs, findings, id, text)
    return joined.withColumn(
        "spans", F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    ).drop(spans_col)


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    rules: Sequence[Rule] = RULES,
    reach: int = 200,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace the spans found by `scan_credentials` with `mask`, merging overlapping or adjacent spans.

    Texts without findings, including nulls, are unchanged. Only the few candidate documents are joined to the
    findings; all others pass through without a shuffle.
    """
    is_candidate = _may_contain_credentials(sanitize_text(text), rules)
    candidates = materialize(docs.filter(is_candidate))
    window = (
        Window.partitionBy("document")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = _find_reportable_matches(candidates, rules, reach, id, text).withColumn(
        "covered", F.max("end").over(window)
    )
    # Keep the gap before each match that no earlier match overlaps or touches, plus the text after the last match.
    gap = F.when(
        F.expr("covered IS NULL OR covered < start"),
        record(start=F.zeroifnull("covered"), end="start"),
    )
    tail = record(start=F.max("end"), end=F.max("length"))
    retained_spans = matches.groupBy("document").agg(
        F.array_append(F.array_sort(F.collect_list(gap)), tail)
    )
    joined, spans_col = _attached(candidates, retained_spans, id, text)

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    # UTF-32 is fixed-width, so extracting a span does not require scanning from the start of the text.
    segments = let(
        F.encode(sanitize_text(text), "UTF-32"),
        lambda utf32: F.transform(spans_col, lambda s: extract_span(utf32, s)),
    )
    redacted = F.when(F.isnull(spans_col), F.col(text)).otherwise(
        F.array_join(segments, mask)
    )
    return docs.filter(~is_candidate).unionByName(
        joined.withColumn(text, redacted).drop(spans_col)
    )


def _may_contain_credentials(text: Column, rules: Sequence[Rule]) -> Column:
    """Check for a strong match or a weak secret, since every finding is strong or part of a pair with a secret."""
    conditions_by_hint: dict[str, list[Column]] = {}
    for rule in rules:
        if not rule.weak or rule.role == SECRET:
            conditions_by_hint.setdefault(rule.hint, []).append(
                text.rlike(rule.pattern)
            )
    return any_of(
        text.rlike(hint) & any_of(conditions)
        for hint, conditions in conditions_by_hint.items()
    )


def _document(id: str, text: str) -> Column:
    """Build a document key from the id and a text hash, to avoid shuffling the text. Duplicate rows share a key."""
    return record(id=id, digest=F.xxhash64(text))


def _attached(
    docs: DataFrame, found: DataFrame, id: str, text: str
) -> tuple[DataFrame, str]:
    """Left join one value per document onto `docs`, returning the result and the name of the value column."""
    key_col = unique_column_name(docs, "_document")
    value_col = unique_column_name(docs, "_found")
    keyed = docs.withColumn(key_col, _document(id, text))
    return (
        keyed.join(materialize(found.toDF(key_col, value_col)), key_col, "left").drop(
            key_col
        ),
        value_col,
    )


def _find_reportable_matches(
    docs: DataFrame, rules: Sequence[Rule], reach: int, id: str, text: str
) -> DataFrame:
    """Return all strong matches, plus the weak matches that pair with a complementary match.

    Pairs are found with a binned interval join: scopes are split into bins of width `reach`, and matches are only
    compared within the bins their intervals overlap. This bounds the comparisons per match, however many matches a
    text has. Sections need no join, only the minimum end and maximum start of the complementary matches.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    matches = materialize(_parts(texts, rules))

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first, last = (
            F.floor(bound / max(reach, 1))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.withColumn("cell", F.explode(F.sequence(first, last)))

    join_condition = F.expr(
        "weak.document = other.document AND weak.scope = other.scope AND weak.cell = other.cell"
        f" AND (weak.role = '{SECRET}') <> (other.role = '{SECRET}')"
        f" AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}"
    )
    in_paragraphs = matches.filter("NOT in_section")
    others = explode_bins(in_paragraphs, 0).alias("other").hint("merge")
    nearby = (
        explode_bins(in_paragraphs.filter("is_weak"), reach)
        .alias("weak")
        .join(others, join_condition, "left_semi")
    )

    def has_disjoint_match(is_complementary: Column) -> Column:
        section_window = Window.partitionBy("document", "scope")
        min_end = F.min(F.when(is_complementary, F.col("end"))).over(section_window)
        max_start = F.max(F.when(is_complementary, F.col("start"))).over(section_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    is_secret = F.col("role") == SECRET
    is_paired = (is_secret & has_disjoint_match(~is_secret)) | (
        ~is_secret & has_disjoint_match(is_secret)
    )
    in_sections = (
        matches.filter("in_section")
        .withColumn("paired", is_paired)
        .filter("is_weak AND paired")
        .drop("paired")
    )
    return (
        matches.filter("NOT is_weak")
        .unionByName(nearby.drop("cell").distinct())
        .unionByName(in_sections)
    )


def _parts(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match with its position and scope. Only metadata is shuffled, never the matched text."""
    text = sanitize_text("text")
    scope_rules = [_SCOPE_BREAK, _SECTION_START]
    all_rules = [*rules, *scope_rules]
    hint_cols = {rule.hint: f"hint{i}" for i, rule in enumerate(rules)}
    with_hints = texts.withColumns(
        {name: text.rlike(hint) for hint, name in hint_cols.items()}
    )
    per_rule = (
        F.when(F.col(hint_cols[rule.hint]), _matches(text, rule, i))
        for i, rule in enumerate(rules)
    )
    rule_matches = F.flatten(F.array_compact(F.array(*per_rule)))
    # Scope boundaries are only needed for the few texts that have a match.
    scope_matches = [
        _matches(text, scope_rule, i)
        for i, scope_rule in enumerate(scope_rules, len(rules))
    ]
    all_matches = let(
        rule_matches,
        lambda found: F.when(F.size(found) > 0, F.concat(found, *scope_matches)),
    )
    keyed = with_hints.select(
        "*",
        _document("id", "text").alias("document"),
        F.octet_length(text).alias("length"),
    )
    matches = keyed.select(
        "document", F.col("length").cast("long"), F.inline(all_matches)
    ).distinct()

    def lookup_by_rule(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("rule"))

    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("document", "rule").orderBy("number")
    )
    scope = F.count_if(F.col("rule") == len(rules)).over(
        Window.partitionBy("document").orderBy("start")
    )
    in_section = F.bool_or(F.col("rule") == len(rules) + 1).over(
        Window.partitionBy("document", "scope")
    )
    spans = (
        matches.repartition("document")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
    )
    return (
        spans.withColumn("scope", scope)
        .withColumn("in_section", in_section)
        .filter(F.col("passed") & (F.col("rule") < len(rules)))
        .select("document", "length", "scope", "in_section", "rule", "start", "end")
        .withColumn("kind", lookup_by_rule([rule.kind for rule in all_rules]))
        .withColumn("role", lookup_by_rule([rule.role for rule in all_rules]))
        .withColumn("is_weak", lookup_by_rule([rule.weak for rule in all_rules]))
    )


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Return each match's length and preceding gap. Spark does not expose match offsets, so callers sum these."""

    def build_match_struct(pair: Column, index: Column) -> Column:
        passed = pair.match.rlike(rule.check) if rule.check else F.lit(True)
        gap = F.length(pair.gap)
        size = F.length(pair.match)
        return record(
            rule=F.lit(number), number=index, gap=gap, size=size, passed=passed
        )

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    gaps = F.split(text, rule.pattern)
    pairs = F.filter(
        F.arrays_zip(matches.alias("match"), gaps.alias("gap")),
        lambda pair: pair.match.isNotNull(),
    )
    return F.when(
        text.rlike(rule.pattern), F.transform(pairs, build_match_struct)
    ).otherwise(F.array())
