"""Synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from sparksift.llm import jobs
from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "no\xa0break here\x1cor\x85here",
    "İstanbul ΟΔΟΣ Straße é 각 日本語のテキスト 👩‍👩‍👧 \U0001d7d8՘̣࢘",
    "it's we're I'll 'd '' 12345 ½",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "nul\x00byte",
    "same text twice",
    "same text twice",
]
_SYLLABLES = "ka lo mi nu re sa ti vo be da fe gu hi jo pe wa".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    return table("doc_id long, text string", enumerate(texts))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column into a list, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sql(name: str) -> str:
    return Path(jobs.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
