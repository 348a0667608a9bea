import pytest

from tests.support import table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        table(schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
