"""A quality classifier: an additive model over surface text features, which require no lexicon."""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from sparksift.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from sparksift.llm.rows import each, sanitize_text, with_computed_columns

_CHAR_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "sentence_mark",
    "exclamation",
    "symbol",
)
# Columns of the feature matrix. A model's tables refer to them by index.
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "log_words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "log_words_per_line",
    "distinct_line_share",
)
_SHORT_WORD_LENGTH = 3
# Code points beyond the lookup table are rare ideographs or are not expected in text.
_TABLE_SIZE = 0x20001


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    boosting: BoostingConfig = BoostingConfig(),
    max_examples: int = MAX_EXAMPLES,
    id: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a quality model on at most `max_examples` labelled documents, where label 1 means high quality.

    Features are extracted in Spark and collected to the driver for fitting, at 128 bytes per example. Null labels
    and texts without words are ignored. With no training examples, the model scores every text 0.5.
    """

    def make_batch_fn():
        extractor = FeatureExtractor()
        return each(lambda value: (extractor.measure(value),))

    examples = sample_labelled_texts(docs, labels, label, max_examples, id, text)
    table = (
        with_computed_columns(
            examples, F.col("text"), "features array<double>", make_batch_fn
        )
        .drop("text")
        .dropna()
        .toArrow()
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["label"].to_numpy()
    # Sort for reproducibility: floating-point sums depend on row order, which Spark does not guarantee.
    order = np.lexsort([targets, *feature_matrix.T])
    return fit_additive(feature_matrix[order], targets[order], boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score"
) -> DataFrame:
    """Add the probability that each text is high quality. Null, empty and whitespace-only texts score 0."""

    def make_batch_fn():
        extractor = FeatureExtractor()

        def score_batch(texts: list[str]):
            features = [extractor.measure(value) for value in texts]
            has_words = np.array([row is not None for row in features])
            feature_matrix = np.array(
                [row or [0.0] * len(FEATURES) for row in features]
            )
            return zip((model.probabilities(feature_matrix) * has_words).tolist())

        return score_batch

    return with_computed_columns(
        docs, sanitize_text(text), f"`{into}` double", make_batch_fn
    )


class FeatureExtractor:
    """Computes `FEATURES` for a text. Character classes are looked up lazily and cached."""

    def __init__(self):
        self._kinds = np.full(_TABLE_SIZE, len(_CHAR_CLASSES), np.uint8)

    def measure(self, text: str) -> list[float] | None:
        words = text.split()
        if not words:
            return None
        num_words = len(words)
        word_counts = Counter(words)
        word_lengths = np.fromiter(map(len, words), np.int64, num_words)
        lines = [line for line in text.split("\n") if line.strip()]
        return [
            *self._kind_shares(text),
            math.log(num_words),
            word_lengths.sum() / num_words,
            np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / num_words,
            len(word_counts) / num_words,
            max(word_counts.values()) / num_words,
            sum(map(operator.eq, words, words[1:])) / num_words,
            (len(set(pairwise(words))) + 1) / num_words,
            math.log(num_words / len(lines)),
            len(set(lines)) / len(lines),
        ]

    def _kind_shares(self, text: str) -> list[float]:
        code_points = np.minimum(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), _TABLE_SIZE - 1
        )
        class_ids = self._kinds.take(code_points)
        if class_ids.max() == len(_CHAR_CLASSES):
            for code_point in np.unique(code_points[class_ids == len(_CHAR_CLASSES)]):
                self._kinds[code_point] = _CHAR_CLASSES.index(
                    _classify_char(chr(code_point))
                )
            class_ids = self._kinds.take(code_points)
        return (
            np.bincount(class_ids, minlength=len(_CHAR_CLASSES)) / len(text)
        ).tolist()


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper_case" if category == "Lu" else "lower_case"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in "!?¡¿！？":
        return "exclamation"
    is_punctuation = character in ".,;:'\"、。，" or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    return "sentence_mark" if is_punctuation else "symbol"
