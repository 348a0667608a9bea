"""All credentials in this module are fake test data."""

import hashlib
import random
import re
from dataclasses import replace

from sparksift.llm import credentials, jobs
from sparksift.llm.credentials import RULES, redact_credentials, scan_credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, generate_prose
from tests.support import read_rows, rows_of, spy_on_row_counts, table

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
ENCODED = "MadeUp/Key" + "0Zz" * 10
FRAGMENTS = ["token", "Secret", "API_KEY", "apikey", "ſecret", "=", " : ", '"']
FRAGMENTS += ["abc", "😀é", " ", "\n", "AKIA", ACCESS, HEX[:12]]


def reference_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def test_strong_spans_match_regex_reference(spark, data_dir, shop):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        f"é token={HEX} user=a " * 8000,
    ]
    synthetic_dir = shop.add(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    for input_dir in (synthetic_dir, data_dir):
        expected = []
        for row in read_rows(input_dir, "documents"):
            spans = reference_scan(row["text"] or "")
            serialized = ",".join(
                f"{kind}:{start}:{end}" for start, _, kind, end in spans
            )
            counts = (
                sum(span[1] == rule_index for span in spans) for rule_index in range(3)
            )
            expected.append(
                (
                    row["doc_id"],
                    *counts,
                    hashlib.sha256(serialized.encode()).hexdigest(),
                )
            )
        assert rows_of(jobs.secret_spans(spark, input_dir).drop("spans")) == sorted(
            expected
        )


def test_weak_matches_require_nearby_complementary_match_in_same_scope():
    cases = {
        ENCODED: [],
        "user=ann host=db.example.org": [],
        "pwd=x1y and pass: x2y": [],
        "see https://example.org/docs": [],
        f"{ACCESS}\n{ENCODED}": ["access", "encoded_key"],
        f"{ACCESS}{' ' * 200}{ENCODED}": ["access", "encoded_key"],
        f"{ACCESS}{' ' * 201}{ENCODED}": ["access"],
        f"{ACCESS}\n \n{ENCODED}": ["access"],
        "[one]\nuser=ann\n[two]\npwd=x1y": [],
        "Server=db.example.org:1433;User=ann;Pwd=x1y": [
            "host",
            "account",
            "passphrase",
        ],
        "postgres://ann:x1y@db.example.org:5432/shop": ["url_login", "url_host"],
        "https://api.example.org with token=made-up": ["url_host", "assign"],
        f"user={HEX}": ["hex"],
    }
    actual = collect_column(scan_credentials(documents(cases)), "spans")
    assert (
        dict(zip(cases, ([span["kind"] for span in spans] for spans in actual)))
        == cases
    )


def test_matches_in_same_section_link_at_any_distance():
    # Fake AWS profile.
    profile = f"aws_access_key_id = {ACCESS}\naws_session_token = {'made-up.' * 90}\naws_secret_access_key = {ENCODED}"
    nearby_kinds, padding = ["account", "access", "assign"], "# remark\n" * 500
    cases = {
        f"[default]\n{profile}": [*nearby_kinds, "encoded_key"],
        f"\ufeff[default]\n{profile}": [*nearby_kinds, "encoded_key"],
        f"😀 Setup\n\n [default]\n{profile}".replace("\n", "\r\n"): [
            *nearby_kinds,
            "encoded_key",
        ],
        f"[one]\n[two]\npwd=x1y\n{padding}user=ann": ["passphrase", "account"],
        f"[one]\nuser=ann\n{padding}[two]\npwd=x1y": [],
        f"[one]\nuser=ann\n{padding}host=db.example.org": [],
        f"[one]\npwd=x1y\n{padding}{ENCODED}": [],
        f"[one]\nuser={HEX}": ["hex"],
        f"user=ann\n{padding}pwd=x1y\n[one]\na=b\n\nuser=ann\n{padding}pwd=x1y": [],
        "[many]\n" + "user=ann\npwd=x1y\n" * 5000: ["account", "passphrase"] * 5000,
    }
    actual = collect_column(scan_credentials(documents(cases)), "spans")
    assert [[span["kind"] for span in spans] for spans in actual] == list(
        cases.values()
    )
    assert collect_column(
        redact_credentials(documents([f"[default]\n{profile}"]), "*"), "text"
    ) == ["[default]\naws_access_*\naws_session_*\naws_secret_access_key = *"]


def test_hint_prefilter_does_not_drop_matches():
    rng = random.Random(1)
    parts = [
        "User_Name",
        "LOGIN",
        "keyid",
        "pwd",
        "Passphrase",
        "host",
        "endpoint",
        ":",
        "=",
        "='",
        "://",
        "a:b@",
    ]
    parts += [*FRAGMENTS, "\r", ACCESS.replace("K", "S"), ENCODED]
    texts = ["".join(rng.choices(parts, k=rng.randrange(2, 12))) for _ in range(4000)]
    texts += [
        f"{'😀 a' * shift}{'x' * (shift % 3)}.{ACCESS}{suffix}"
        for shift in range(25)
        for suffix in ("", ".", "\n")
    ]
    actual = collect_column(scan_credentials(documents(texts)), "spans")
    assert actual == collect_column(
        scan_credentials(documents(texts), [replace(rule, hint="") for rule in RULES]),
        "spans",
    )
    assert {span["kind"] for spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text():
    prose = generate_prose(0, 30)
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f'😀 token = "{HEX}" é {ACCESS}': '😀 [REDACTED]" é [REDACTED]',
        f"\ufeffa {HEX}\ufeffb": "\ufeffa [REDACTED]\ufeffb",
        f"{ACCESS} {ENCODED} end": "[REDACTED] [REDACTED] end",
        f"{prose} {HEX} " * 5000: f"{prose} [REDACTED] " * 5000,
    }
    assert collect_column(redact_credentials(documents(cases)), "text") == list(
        cases.values()
    )


def test_redaction_joins_only_candidate_documents(monkeypatch, like_large_tables):
    clean_texts = [
        *(generate_prose(seed) for seed in range(20)),
        "user=ann at https://example.org",
        "",
    ]
    cases = {
        **dict(zip(clean_texts, clean_texts)),
        "user=ann pwd=x1y": "_ _",
        "pwd=x1y": "pwd=x1y",
        HEX: "_",
    }
    join_row_counts = spy_on_row_counts(monkeypatch, credentials, "_attached")
    assert collect_column(redact_credentials(documents(cases), "_"), "text") == list(
        cases.values()
    )
    assert join_row_counts == [3]


def test_rows_with_null_or_duplicate_ids_are_redacted_independently():
    docs = table(
        "doc_id long, text string",
        [(None, ACCESS), (None, ENCODED), (1, HEX), (1, HEX), (1, "user=ann")],
    )
    assert rows_of(redact_credentials(docs, "_")) == [
        (None, ENCODED),
        (None, "_"),
        (1, "_"),
        (1, "_"),
        (1, "user=ann"),
    ]
