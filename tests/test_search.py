"""Tests for the search operators, using small sets of synthetic documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sparksift.functions import analysis, spans
from sparksift.operators.search import (
    accumulate,
    compound,
    full_text,
    nearest,
    relations,
)
from sparksift.operators.search import term_level as exact
from sparksift.operators.search.access import Role, apply_role_permissions
from sparksift.operators.search.batch import (
    with_anchor_word,
    cross_fields_search,
    multi_search,
    sample_term_frequencies,
)
from sparksift.operators.search.expansion import phrase_prefix_search
from sparksift.operators.search.highlight import highlight_fragments
from sparksift.operators.search.index import SearchIndex
from sparksift.operators.search.paging import SortKey, to_sort_columns, page
from sparksift.operators.search.percolate import percolate
from sparksift.operators.search.phrases import phrase_search
from sparksift.operators.search.query import filter_matches, search
from sparksift.operators.search.requests import rescore
from sparksift.operators.text.texts import Texts
from sparksift.plans.ranking import top_rows
from tests import brute_force as slow
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    rows_of,
    spy_on_row_counts,
    settings,
    table,
    collect_values,
)


@pytest.fixture(scope="module")
def documents():
    return table(
        "id long, text string, tags array<string>,"
        " parts array<struct<name:string,size:int>>, labels map<string,string>",
        [
            (
                1,
                "The quick brown fox",
                ["Red wine", None],
                [{"name": "oak leg", "size": 1}, {"name": "top", "size": 9}],
                {"env": "a"},
            ),
            (
                2,
                "brown, QUICK foxes",
                [""],
                [{"name": "oak top", "size": 9}, None],
                {"env": "b"},
            ),
            (3, "quick old brown dog", [None], [], {}),
            (4, "", [], None, None),
            (5, None, None, [{"name": None, "size": None}], None),
        ],
    )


OAK_AND_LARGE = compound.boolean(
    must=[full_text.match("parts.name", "oak"), exact.in_range("parts.size", gte=5)]
)
QUERIES = {
    "nothing": (exact.match_none(), []),
    "an empty string is a value": (exact.exists("tags"), [1, 2]),
    "negation keeps missing fields": (
        compound.boolean(must_not=[exact.term("tags", "")]),
        [1, 3, 4, 5],
    ),
    "one value within both bounds": (exact.in_range("parts.size", gt=1, lt=9), []),
    "a key of a map": (exact.term("labels.env", "b"), [2]),
    "objects lose their pairing": (OAK_AND_LARGE, [1, 2]),
    "nested objects keep it": (compound.nested("parts", OAK_AND_LARGE), [2]),
    "text in an array": (full_text.match("tags", "WINE"), [1]),
    "a phrase within one value": (
        full_text.match_phrase("parts.name", "oak top", slop=5),
        [2],
    ),
    "no terms": (full_text.match("text", "?"), []),
    "all terms": (full_text.match("text", "quick dog", "and"), [3]),
    "most terms": (
        full_text.match("text", "the fox dog", minimum_should_match="-1"),
        [1],
    ),
    "typos": (full_text.match("text", "qiuck fxo", "and", fuzziness="auto"), [1]),
    "a fixed first letter": (full_text.fuzzy("text", "box", prefix_length=1), []),
    "a phrase": (full_text.match_phrase("text", "quick brown"), [1]),
    "a word in between": (
        full_text.match_phrase("text", "quick brown", slop=1),
        [1, 3],
    ),
    "swapped words": (full_text.match_phrase("text", "quick brown", slop=2), [1, 2, 3]),
    "a phrase prefix": (full_text.match_phrase_prefix("text", "quick fo"), [2]),
    "few expansions": (
        full_text.match_phrase_prefix("text", "fo", max_expansions=1),
        [1],
    ),
    "no expansion": (full_text.match_phrase_prefix("text", "quick zz"), []),
    "a prefix in any order": (
        full_text.match_bool_prefix("text", "brown fo", "and"),
        [1, 2],
    ),
    "an early span": (
        full_text.positional_query(
            "text", lambda t: spans.within_first(spans.term_spans(t, "brown"), 1)
        ),
        [2],
    ),
    "only frequent terms": (
        full_text.common_terms("text", "quick brown", 0.5),
        [1, 2, 3],
    ),
    "a rare term selects": (full_text.common_terms("text", "quick dog", 0.5), [3]),
}


@pytest.mark.parametrize("case", QUERIES)
def test_query_returns_expected_documents(documents, case):
    query, expected_ids = QUERIES[case]
    hits = rows_of(search(documents, query), "id", "score")
    assert [hit[0] for hit in hits] == expected_ids and all(
        score >= 0 for _, score in hits
    )


def test_compound_scores(documents):
    def get_score(query):
        return search(documents, query).filter("id = 1").first().score

    boost_2, boost_3 = (compound.boost(exact.match_all(), factor) for factor in (2, 3))
    assert (
        get_score(
            compound.boolean(
                must=[boost_2], should=[boost_3, exact.match_none()], filters=[boost_3]
            )
        )
        == 5
    )
    assert get_score(compound.dis_max([boost_2, boost_3], tie_breaker=0.5)) == 4
    assert (
        get_score(compound.script_score(boost_3, lambda score: score + F.col("id")))
        == 4
    )
    assert (
        get_score(
            compound.function_score(
                boost_2,
                [F.lit(3.0), (boost_2, 4.0), (exact.match_none(), 9.0)],
                "sum",
                "sum",
                max_boost=6,
            )
        )
        == 8
    )


def test_stored_range_relations():
    day_ranges = [
        (n, {"low": low, "high": high})
        for n, (low, high) in enumerate([(1, 3), (3, 5), (0, 9), (7, None)])
    ]
    df = table("id long, days struct<low:int,high:int>", day_ranges)
    for relation, expected_ids in {
        "intersects": [0, 1, 2],
        "contains": [2],
        "within": [1],
    }.items():
        assert (
            collect_values(
                filter_matches(df, exact.stored_range("days", 3, 6, relation)), "id"
            )
            == expected_ids
        )


def test_match_uses_per_field_analyzer(documents):
    assert collect_values(
        filter_matches(
            documents,
            full_text.match("text", "QUICK"),
            analyzers={"text": analysis.whitespace},
        ),
        "id",
    ) == [2]


def test_roles_hide_nested_fields(documents):
    view = apply_role_permissions(
        documents, [Role(exact.exists("tags"), ["parts"], ["*.size"])], always=["id"]
    )
    assert (
        view.schema.simpleString()
        == "struct<id:bigint,parts:array<struct<name:string>>>"
    )
    assert (
        view.count(),
        apply_role_permissions(documents, [], always=["id"]).count(),
    ) == (2, 0)


def test_terms_lookup_on_multivalued_field(documents):
    hits = relations.terms_lookup(
        documents, "id", "parts.size", table("size int", [9, 1, None]), "size"
    )
    assert collect_values(hits, "id") == [1, 2]


def random_texts(id_col: str, count: int, max_words: int, seed: int) -> Texts:
    rng = random.Random(seed)
    rows = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, max_words))))
        for n in range(count)
    ]
    return Texts(
        table(f"{id_col} long, text string", [*rows, (count, None)]), id_col, "text"
    )


def test_phrase_slop_with_repeated_words(like_large_tables):
    texts = random_texts("id", 40, 12, 1)
    phrases = random_texts("query", 25, 4, 2)
    expected = []
    for query_id, phrase in rows_of(phrases.rows):
        for doc_id, text in rows_of(texts.rows):
            slops = (
                slow.phrase_slops(slow.tokens(phrase), slow.tokens(text))
                if len(slow.tokens(phrase)) > 1
                else []
            )
            if min(slops, default=9) <= 3:
                expected.append((query_id, doc_id, min(slops), slops.count(0)))
    assert rows_of(phrase_search(texts, phrases, slop=3)) == expected


def test_single_batch_and_indexed_search_results_match(spark, destination):
    texts = random_texts("id", 60, 9, 3)
    queries = Texts(
        table("query long, text string", [(1, "D e d"), (2, "?")]), "query", "text"
    )
    hits = multi_search(texts, queries, size=99)
    assert_same_rows(
        hits.select("id", "score"),
        search(texts.rows, full_text.match("text", "d e")).select("id", "score"),
    )
    index = SearchIndex(spark, destination)
    index.build(texts.rows, "id", ["text"])
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_same_rows(index.search("text", queries, size=99), hits)


def test_incrementally_updated_index_matches_full_rebuild(spark, tmp_path):
    def make_documents(texts):
        return table("id long, text string", texts.items())

    texts = {1: "oak lamp", 2: "oak oak desk", 3: None}
    SearchIndex(spark, tmp_path / "kept").build(make_documents(texts), "id", ["text"])
    batches = [{1: None, 4: "steel lamp", 9: None}, {1: "desk", 4: "steel", 3: "new"}]
    for version in (0, 0, 1, 0):
        SearchIndex(spark, tmp_path / "kept").update(
            make_documents(batches[version]).withColumn("version", F.lit(version))
        )
    updated = SearchIndex(spark, tmp_path / "kept")
    rebuilt = SearchIndex(spark, tmp_path / "fresh")
    with pytest.raises(FileNotFoundError):
        rebuilt.postings()
    rebuilt.build(make_documents(texts | batches[0] | batches[1]), "id", ["text"])
    for read_table in (
        SearchIndex.postings,
        SearchIndex.lengths,
        SearchIndex.term_statistics,
        SearchIndex.field_statistics,
    ):
        assert_same_rows(read_table(updated), read_table(rebuilt))


@pytest.mark.parametrize("words", [1, 1500])
def test_postings_lookup_prunes_shard_partitions(spark, destination, words):
    index = SearchIndex(spark, destination)
    index.build(
        table("id long, text string", [(1, "w0 other"), (2, "more")]),
        "id",
        ["text"],
        shards=4096,
    )
    postings = index.postings(table("term string", [f"w{n}" for n in range(words)]))
    assert re.search(r"PartitionFilters: \[[^\]]*shard", get_executed_plan(postings))
    assert rows_of(postings, "term", "id") == [("w0", 1)]


def test_index_rejects_mismatched_analyzer(spark, documents, destination):
    SearchIndex(spark, destination, analysis.whitespace).build(
        documents, "id", ["text"]
    )
    for analyzer in (analysis.standard, analysis.letter):
        with pytest.raises(ValueError, match="analyzer"):
            SearchIndex(spark, destination, analyzer).update(
                documents.withColumn("version", F.lit(1))
            )
        with pytest.raises(ValueError, match="analyzer"):
            SearchIndex(spark, destination, analyzer).search(
                "text", Texts(documents, "id", "text")
            )


def test_stop_words_leave_position_gaps_in_phrases(spark, destination):
    analyzer = analysis.custom_analyzer(stop_words=["and", "or", "the"])
    texts = Texts(
        table("id long, text string", [(1, "the oak and lamp"), (2, "oak lamp")]),
        "id",
        "text",
        analyzer,
    )
    phrases = {1: "the oak or lamp", 2: "oak lamp and"}
    for expected_id, phrase in phrases.items():
        for make_query in (full_text.match_phrase, full_text.match_phrase_prefix):
            assert collect_values(
                search(
                    texts.rows, make_query("text", phrase), analyzers={"text": analyzer}
                ),
                "id",
            ) == [expected_id]

    queries = Texts(
        table("query long, text string", phrases.items()), "query", "text", analyzer
    )
    index = SearchIndex(spark, destination, analyzer)
    index.build(texts.rows, "id", ["text"])
    indexed_hits = index.phrase_search("text", queries)
    for hits in (
        phrase_search(texts, queries),
        phrase_prefix_search(texts, queries),
        indexed_hits,
    ):
        assert rows_of(hits, "query", "id") == [(1, 1), (2, 2)]
    assert rows_of(index.field_statistics()) == [("text", 2, 4)]


def test_single_and_batch_cross_fields_scores_match():
    df = table(
        "id long, a string, b string",
        [(1, "oak", "z z"), (2, None, "oak"), (3, "x y", "oak"), (4, "", "")],
    )
    queries = Texts(table("query long, text string", [(1, "oak")]), "query", "text")
    boosts = {"a": 2, "b": 1}
    single_hits = search(df, full_text.multi_match(boosts, "oak", "cross_fields"))
    batch_hits = cross_fields_search(df, "id", boosts, queries)
    assert_same_rows(
        single_hits.select("id", "score"), batch_hits.select("id", "score")
    )


def test_highlights_include_should_and_exclude_must_not_clauses():
    df = table("text string", ["Oak old lamp. Far off stands a lamp. Kettle, not elm."])
    excluded = compound.boolean(
        must=[full_text.match("text", "elm"), full_text.match("text", "absent")]
    )
    should = [
        full_text.match_phrase("text", "oak lamp", slop=1),
        full_text.fuzzy("text", "ketle"),
    ]
    fragments = highlight_fragments(
        df, compound.boolean(should=should, must_not=[excluded]), ["text"], ("[", "]")
    )
    assert rows_of(fragments, "rank", "fragment") == [
        (1, "[Oak] old [lamp]."),
        (2, "[Kettle], not elm."),
    ]


def test_vector_search_emits_top_k_per_partition_regardless_of_batch_count(
    spark, monkeypatch
):
    def make_vectors(id_col: str, count: int) -> nearest.Vectors:
        df = spark.range(0, count, 1, 2).selectExpr(
            f"id AS {id_col}", "array(float(id % 7), float(id % 5)) AS v"
        )
        return nearest.Vectors(df, id_col, "v")

    args = make_vectors("id", 400), make_vectors("query", 3), 2, ["dot", "l1"], 4
    expected = nearest.vector_search(*args).toArrow()
    candidate_counts = spy_on_row_counts(monkeypatch, nearest, "top_rows")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_same_rows(nearest.vector_search(*args), expected)
    assert candidate_counts == [2 * 3 * 2 * 4]


def test_percolate_query_without_terms_matches_all_documents(
    documents, like_large_tables
):
    stored_queries = Texts(
        table("query long, words string", [(1, None), (2, "fox dog quick")]),
        "query",
        "words",
    )
    matches = percolate(Texts(documents, "id", "text"), stored_queries, F.lit("2"))
    assert rows_of(matches, "query", "id") == [
        *((1, n) for n in range(1, 6)),
        (2, 1),
        (2, 3),
    ]


def test_tiled_vector_search_matches_broadcast_search(spark, monkeypatch):
    rng = random.Random(5)
    edge_cases = [None, [1.0], [1.0, None, 0.0], [0.0] * 3]
    doc_vectors, query_vectors = (
        nearest.Vectors(
            table(
                f"{id_col} long, v array<float>",
                enumerate(
                    edge_cases
                    + [rng.choices([-1.0, 0.0, 2.0], k=3) for _ in range(count)]
                ),
            ),
            id_col,
            "v",
        )
        for id_col, count in (("id", 80), ("query", 12))
    )
    args = doc_vectors, query_vectors, 3, ["cosine", "dot", "l1", "l2"], 4
    broadcast_hits = nearest.vector_search(*args)
    assert collect_values(
        broadcast_hits.filter("query = 3 AND rank = 1"), "metric"
    ) == ["dot", "l1", "l2"]
    monkeypatch.setattr(nearest, "_TILE_BYTES", 300)
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_same_rows(nearest.vector_search(*args), broadcast_hits)


def test_rescore_applies_only_within_window():
    hits = table("id long, rank int, score double", [(n, n, 1.0) for n in (1, 2, 3)])
    rescored = rescore(
        hits, "id", F.lit(1.0), window_size=2, size=3, query_weight=5, rescore_weight=10
    )
    assert rows_of(rescored, "rank", "score") == [(1, 15), (2, 15), (3, 5)]


@pytest.mark.parametrize(
    "descending, nulls_first",
    [(False, False), (False, True), (True, False), (True, True)],
)
def test_pagination_returns_each_row_exactly_once(descending, nulls_first):
    df = table("id long, age int", enumerate([18, None, 24, 18, None, None, 18]))
    sort = [SortKey("age", descending, nulls_first), SortKey("id")]
    seen = []
    while hits := rows_of(
        page(df, sort, 2, after=seen[-1] if seen else None), "place", "age", "id"
    ):
        assert hits == rows_of(
            page(df, sort, 2, offset=len(seen)), "place", "age", "id"
        )
        seen += [hit[1:] for hit in hits]
    assert seen == [
        (row.age, row.id) for row in df.orderBy(*to_sort_columns(sort)).collect()
    ]


def test_filters_are_pushed_down_and_only_scoring_computes_statistics(
    documents, tmp_path, capsys
):
    documents.write.parquet(str(tmp_path / "stored"))
    parquet_df = documents.sparkSession.read.parquet(str(tmp_path / "stored"))
    query = compound.boolean(
        must=[full_text.match("text", "quick fox")],
        filters=[exact.in_range("id", gt=1)],
    )

    def get_plan(df) -> str:
        df.select("id", *df.columns[5:]).explain("formatted")
        return capsys.readouterr().out

    unscored_plan = get_plan(filter_matches(parquet_df, query))
    scored_plan = get_plan(search(parquet_df, query))
    assert (
        "GreaterThan(id,1)" in unscored_plan
        and "ReadSchema: struct<id:bigint,text:string>" in unscored_plan
    )
    assert (
        unscored_plan.count("regexp_extract_all") == 1
        and "Exchange" not in unscored_plan
    )
    assert (
        scored_plan.count("regexp_extract_all") == 2
        and "hashpartitioning" not in scored_plan
    )


@pytest.mark.parametrize("adjacent", ["query", "id"])
def test_scores_are_summed_across_chunk_boundaries(spark, monkeypatch, adjacent):
    rng = random.Random(14)
    rows = [
        (rng.randrange(9), f"d{rng.randrange(150)}", rng.choice([-1.0, 0.5, 2.0]))
        for _ in range(3000)
    ]
    matches = table("query long, id string, score double", rows)
    sums = matches.groupBy("query", "id").agg(
        F.count("*").alias("shared_terms"), F.sum("score").alias("score")
    )
    hit_counts = sums.groupBy("query").agg(F.count("*").alias("total_hits"))
    expected = top_rows(sums, [F.desc("score"), "id"], 5, ["query"]).join(
        hit_counts, "query"
    )
    monkeypatch.setattr(accumulate, "CHUNK_ROWS", 40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = accumulate.top_k_by_score_sum(
            matches.repartition(3, adjacent).sortWithinPartitions(adjacent),
            "query",
            "id",
            adjacent,
            5,
        )
        assert_same_rows(actual, expected.select(*actual.columns))


def test_phrase_anchor_is_word_with_lowest_corpus_frequency():
    texts = [
        (n, "delivery included" if n % 500 else "oak delivery") for n in range(2000)
    ]
    frequencies = sample_term_frequencies(
        Texts(table("id long, text string", texts), "id", "text")
    )
    phrases = table(
        "query long, words array<string>",
        [(0, ["oak", "delivery"]), (1, ["included", None, "oak"])],
    )
    assert rows_of(
        with_anchor_word(phrases, "query", frequencies), "query", "word", "anchor"
    ) == [(0, "oak", 0), (1, "oak", 2)]
