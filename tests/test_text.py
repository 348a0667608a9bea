"""Tests for corpus analysis on synthetic texts."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from sparksift.functions import analysis
from sparksift.operators.text import duplicates
from sparksift.operators.text.duplicates import (
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    find_repeated_positions,
)
from sparksift.operators.text.rules import TextRules, expand_synonyms, with_stems
from sparksift.operators.text.texts import Texts, term_vectors
from sparksift.operators.text.tokens import Tokens
from tests.support import is_close, rows_of, spy_on_row_counts, table


def make_texts(*texts, analyzer=analysis.standard) -> Texts:
    return Texts(
        table("id long, text string", enumerate(texts)), "id", "text", analyzer
    )


def make_rules(*rules) -> TextRules:
    return TextRules(
        table(
            "rule_id long, kind string, match_text string, replacement string",
            [(n, *r) for n, r in enumerate(rules)],
        )
    )


def test_stemming_rules_apply_in_precedence_order():
    rules = make_rules(
        ("suffix", "s", None),
        ("suffix", "ies", "y"),
        ("suffix", "ies", "i"),
        ("protected", "news", "x"),
        ("override", "ours", None),
        ("protected", "ours", None),
    )
    expected = [
        ("as", "as", "none"),
        ("news", "news", "protected"),
        ("ours", "", "override"),
        ("ponies", "pony", "suffix"),
        ("ties", "tie", "suffix"),
    ]
    terms_df = table("term string", [row[0] for row in expected])
    assert rows_of(with_stems(terms_df, rules)) == expected
    assert with_stems(terms_df, make_rules()).filter("stem = term").count() == len(
        expected
    )


def test_synonyms_overlap_but_do_not_chain():
    rules = make_rules(
        ("synonym", "A", "b"),
        ("synonym", "b", "c"),
        ("synonym", "a  a", "Two"),
        ("synonym", "?", "x"),
        ("synonym", "a", None),
    )
    synonyms_df = expand_synonyms(make_texts("a, a a", None), rules)
    assert rows_of(synonyms_df, "pos", "synonym") == [
        (0, "Two"),
        (0, "b"),
        (1, "Two"),
        (1, "b"),
        (2, "b"),
    ]
    assert expand_synonyms(make_texts("a"), make_rules()).count() == 0


def test_synonyms_can_replace_original_tokens():
    texts = make_texts("a tea pot")
    rules = make_rules(("synonym", "tea pot", "teapot"))
    assert rows_of(
        Tokens.with_synonyms(texts, rules, keep_original=False).rows, "pos", "term"
    ) == [
        (0, "a"),
        (1, "teapot"),
    ]
    assert rows_of(
        Tokens.with_synonyms(texts, rules).rows.filter("pos = 1"), "term", "stacked"
    ) == [
        ("tea", False),
        ("teapot", True),
    ]


def test_token_filters_preserve_positions():
    tokens = Tokens.of(
        make_texts("The cats|2 CATS run far", analyzer=analysis.whitespace)
    )
    assert rows_of(tokens.limit(2).with_payloads(), "pos", "term", "payload") == [
        (0, "The", None),
        (1, "cats", 2.0),
    ]
    filtered = tokens.rewrite(F.lower, when=F.length("term") == 4).keep_words(
        table("term string", ["cats", "the", "run"])
    )
    stemmed = filtered.stem(make_rules(("suffix", "s", "")), keep_original=True).unique(
        same_position=True
    )
    assert rows_of(stemmed.rows, "pos", "term", "stacked") == [
        (2, "cat", True),
        (2, "cats", False),
        (3, "run", False),
    ]


def test_offsets_count_code_points():
    vectors_df = term_vectors(
        make_texts("🔦 Brown fox, brown...", "--").rows, "id", "text"
    )
    assert rows_of(vectors_df)[0] == (0, "brown", 2, [0, 2], [2, 13], [7, 18], 1, 2)


def test_finds_repeated_ngrams_within_and_across_texts():
    texts = make_texts("a a a a b", "x a a b", None, "a a")
    assert rows_of(find_repeated_positions(texts, 3)) == [
        (0, [1, 2, 3]),
        (1, [1, 2, 3]),
    ]
    assert rows_of(find_repeated_positions(texts, 3, within_text=False)) == [
        (1, [1, 2, 3])
    ]


def test_near_duplicates_match_brute_force_jaccard(like_large_tables):
    rng = random.Random(6)
    originals = [rng.choices("abcdef", k=size) for size in (2, 3, 6, 7, 12, 22, 30, 42)]
    texts = [
        words[: len(words) - rng.randrange(3)]
        + rng.choices("abcdef", k=rng.randrange(3))
        for words in originals * 12
    ]
    shingles = [set(zip(words, words[1:], words[2:])) for words in texts]
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
    ]
    pairs_df = find_near_duplicate_pairs(make_texts(*map(" ".join, texts), None))
    assert is_close(
        rows_of(pairs_df), [pair for pair in scored_pairs if pair[2] >= 0.8]
    )
    min_match_ids = {b: a for a, b, jaccard in reversed(scored_pairs) if jaccard >= 0.8}
    matches_df = duplicates.first_similar(make_texts(*map(" ".join, texts)))
    assert rows_of(matches_df, "id", "first_similar") == [
        (n, min_match_ids.get(n, n)) for n, s in enumerate(shingles) if s
    ]


def test_candidate_pairs_scale_linearly_with_near_duplicate_cluster_size(monkeypatch):
    candidate_counts = spy_on_row_counts(monkeypatch, duplicates, "_verified")
    template = " ".join(f"word{n}" for n in range(40))
    pairs_per_run = []
    for size in (300, 600):
        matches_df = duplicates.first_similar(
            make_texts(*(f"{template} sku{n}" for n in range(size)))
        )
        assert rows_of(matches_df, "first_similar") == [(0,)] * size
        pairs_per_run.append(sum(candidate_counts) - sum(pairs_per_run))
    assert pairs_per_run[0] <= 2 * 300 and pairs_per_run[1] <= 2.1 * pairs_per_run[0]


def test_exact_duplicates_and_shared_boilerplate_scale_linearly():
    boilerplate = " ".join(f"notice{n}" for n in range(30))
    texts = [boilerplate] * 3000 + [
        f"own{n} words{n} of{n} this{n} one{n} text{n} go{n} here{n} {boilerplate}"
        for n in range(3000)
    ]
    members_df, links_df = find_near_duplicate_groups(make_texts(*texts))
    assert (
        members_df.filter("group = 0 AND copies = 3000").count(),
        links_df.count(),
    ) == (3000, 0)
