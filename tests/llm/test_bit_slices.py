import math
import random

import pytest

from sparksift.llm import jobs
from sparksift.llm.bit_slices import build_index, quantize_vectors, search_index
from tests.llm.corpus import sql
from tests.support import assert_same_rows, rows_of, run_sql, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_search(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id, query in quantized.items():
        ranked = sorted(
            (-sum(map(math.prod, zip(query, quantized[i]))), i)
            for i in quantized.keys() - {query_id}
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "component",
    [
        pytest.param(lambda rng: rng.gauss(0, 0.2), id="small"),
        pytest.param(lambda rng: rng.choice([0.0, 0.0, 0.004, -0.004]), id="many ties"),
        pytest.param(
            lambda rng: rng.uniform(-4e6, 4e6), id="scores near the limit of a long"
        ),
    ],
)
def test_search_matches_brute_force(component):
    rng = random.Random(0)
    vectors = {
        vec_id: [component(rng) for _ in range(rng.choice([0, 3, 7, 7]))]
        for vec_id in range(-20, 280)
    }
    quantized_df = quantize_vectors(table(VECTOR_SCHEMA, vectors.items()))
    result_df = search_index(
        build_index(quantized_df, rows_per_block=100),
        quantized_df,
        k=5,
        queries_per_block=40,
    )
    assert rows_of(result_df) == reference_search(vectors, 5)


def test_search_skips_invalid_vectors_and_returns_all_neighbors_when_fewer_than_k():
    invalid = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf]),
        (7, [1e300]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(
        VECTOR_SCHEMA, [(1, [1.0, -0.001]), (2, [0.5, 2.0]), (2, [0.5, 2.0]), *invalid]
    )
    quantized_df = quantize_vectors(
        vectors_df.selectExpr("*", "0 AS id", "0 AS components", "0 AS block")
    )
    assert rows_of(search_index(build_index(quantized_df), quantized_df, k=5)) == [
        (1, 1, 2, 32256),
        (2, 1, 1, 32256),
    ]


def test_job_matches_sql(spark, data_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, data_dir),
        run_sql(sql("nearest_embeddings"), data_dir),
    )
