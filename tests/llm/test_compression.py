import base64
import random
import string

from sparksift.llm import jobs
from sparksift.llm.compression import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_prose,
    sql,
)
from tests.support import assert_same_rows, read_frame, rows_of, run_sql


def test_counts_match_hand_computed_values():
    text = "a b c d e é\n \na b c d e é\n \n<x> a b c d"
    result_df = apply_quality_rules(documents([text, None]))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert rows_of(result_df, "doc_id", *count_columns, "reason") == [
        (0, 17, 19, 2, 1, 12, "repeated_words"),
        (1, 0, 0, 0, 0, 0, "too_few_words"),
    ]


def test_base_thresholds_are_inclusive():
    at_repeat_limit = " ".join(
        ["a b c d e"] + [f"w{i}" for i in range(40)] + ["a b c d e"]
    )
    texts = [
        at_repeat_limit,
        at_repeat_limit.replace("w0 ", ""),
        "1 2 3 4 5 6 7 8 9 0",
        "1 2 3 4 5 6 7 8 9",
    ]
    assert collect_column(apply_quality_rules(documents(texts)), "base_failed") == [
        False,
        True,
        False,
        True,
    ]


def test_compression_bands_reject_texts_missed_by_word_count_rules():
    rng = random.Random(0)
    # Synthetic random noise.
    encoded = base64.encodebytes(rng.randbytes(6000)).decode()
    random_chars = "".join(rng.choices(string.printable[:95], k=1200))
    templated = " ".join(
        f"item{i} has-been-shipped-to-the-central-warehouse" for i in range(200)
    )
    cases = {
        generate_prose(0, 12): None,
        generate_prose(1, 300): None,
        generate_prose(2, 80_000): None,
        encoded: "incompressible",
        random_chars: "incompressible",
        templated: "repetitive",
        f"{generate_prose(3, 2000)} {templated} {encoded}": "odd_chunks",
    }
    assert collect_column(apply_quality_rules(documents(cases)), "reason") == list(
        cases.values()
    )


def random_words(alphabet: str, length: int) -> str:
    """Generate `length` characters of synthetic noise as random words drawn from `alphabet`."""
    rng = random.Random(length)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(length)
    )[:length]


def test_upper_thresholds_depend_on_unicode_script():
    noise = [
        random_words(string.ascii_lowercase, length)
        for length in (4096, 20_000, 100_000)
    ]
    noise += [
        random_words(f"{string.ascii_letters}{string.digits}+/", length)
        for length in (256, 512, 1024, 2000)
    ]
    # Both texts exceed the compression ratio threshold for unaccented Latin prose.
    accented = random_words(f"{string.ascii_lowercase}áčé", 3800)
    ideographs = random_words(
        "".join(chr(0x4E00 + 17 * rank) * (1000 // rank) for rank in range(1, 1000)),
        1500,
    )
    cases = dict.fromkeys(noise, "incompressible") | dict.fromkeys(
        [accented, ideographs, generate_prose(0, 50), generate_prose(1, 900)]
    )
    assert collect_column(apply_quality_rules(documents(cases)), "reason") == list(
        cases.values()
    )


def test_rejects_long_anomalous_run_regardless_of_document_fraction():
    # Synthetic random noise.
    blob = base64.encodebytes(random.Random(0).randbytes(18_500)).decode()
    cases = {
        f"{generate_prose(0, 8000)} {blob} {generate_prose(1, 8000)}": "odd_run",
        f"{generate_prose(0, 80_000)} {blob[:10_240]} {generate_prose(1, 8000)}": "odd_run",
        f"{generate_prose(0, 8000)} {'-' * 10_240} {generate_prose(1, 8000)}": "odd_run",
        " ".join(
            f"{generate_prose(i, 4000)} {blob[3000 * i : 3000 * (i + 1)]}"
            for i in range(6)
        ): None,
    }
    assert collect_column(apply_quality_rules(documents(cases)), "reason") == list(
        cases.values()
    )


def test_thresholds_are_interpolated_by_text_length():
    rules = QualityRules(bands=((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    assert [
        round(rules.band(length)[0], 9) for length in (0, 100, 1000, 10_000, 10**9)
    ] == [0.5, 0.5, 0.3, 0.1, 0.1]


def test_counts_match_sql(spark, data_dir, shop):
    edge_case_dir = shop.add(
        "documents",
        [{"doc_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    for input_dir in (data_dir, edge_case_dir):
        expected = run_sql(sql("repetition_counts"), input_dir)
        assert_same_rows(
            jobs.quality_rules(spark, input_dir).select(expected.column_names), expected
        )


def test_compression_bands_keep_high_quality_documents(spark, data_dir):
    results = (
        jobs.quality_rules(spark, data_dir)
        .toPandas()
        .merge(read_frame(data_dir, "labels"))
    )
    assert results[(results.quality == 1) & ~results.base_failed].kept.all()
    assert not results[results.base_failed].kept.any()
