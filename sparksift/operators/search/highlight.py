"""Highlight matched terms in the text of search hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import SEPARATOR, WORD_CHARACTER
from sparksift.functions.arrays import cumulative_sums, scatter_to_array
from sparksift.functions.columns import alias_columns, let, record
from sparksift.functions.patterns import find_all
from sparksift.operators.search.query import Corpus, QueryLike
from sparksift.plans.projection import with_once

_WORD = f"{WORD_CHARACTER}+"
_SENTENCE_END = r"(?<=[.!?])\s++"


def highlight(
    documents: DataFrame,
    field: str,
    text: str,
    tags: tuple[str, str] = ("<em>", "</em>"),
    context: int = 5,
) -> DataFrame:
    """Return the documents whose `field` contains a word from `text`, wrapping each match in `tags`.

    Adds `matches` (the match count), `highlighted` (the full field) and `snippet` (the first match with `context`
    words on either side). All other text is preserved verbatim.
    """
    words = Corpus(documents).analyze(field, text)
    segments = F.col("_pieces")
    positions = F.col("_places")

    def is_match(segment: Column) -> Column:
        return F.lower(segment).isin(*words)

    def highlight_segments(segment_array: Column) -> Column:
        pre_tag, post_tag = map(F.lit, tags)
        tagged = F.transform(
            segment_array,
            lambda s: F.when(is_match(s), F.concat(pre_tag, s, post_tag)).otherwise(s),
        )
        return F.array_join(tagged, "")

    def is_separator(index: int) -> Column:
        return F.try_element_at(segments, F.lit(index)).rlike(SEPARATOR).cast("int")

    # Words and separators alternate, so consecutive words are two segments apart.
    segmented = with_once(
        documents, {"_pieces": find_all(field, f"{WORD_CHARACTER}+|{SEPARATOR}+")}
    )
    with_positions = with_once(
        segmented,
        {
            "_places": F.array_compact(
                F.transform(segments, lambda s, pos: F.when(is_match(s), pos + 1))
            )
        },
    )
    snippet_start = F.greatest(F.get(positions, 0) - 2 * context, 1 + is_separator(1))
    snippet_end = F.least(
        F.get(positions, 0) + 2 * context, F.array_size(segments) - is_separator(-1)
    )
    return with_positions.filter(F.array_size(positions) > 0).select(
        *documents.columns,
        F.array_size(positions).alias("matches"),
        highlight_segments(segments).alias("highlighted"),
        highlight_segments(
            F.slice(segments, snippet_start, snippet_end - snippet_start + 1)
        ).alias("snippet"),
    )


def highlight_fragments(
    documents: DataFrame,
    query: QueryLike,
    fields: Sequence[str],
    tags: tuple[str, str] = ("<em>", "</em>"),
    max_fragments: int = 5,
    **settings,
) -> DataFrame:
    """Return the top sentences per hit and `field`, one per row, with matched tokens wrapped in `tags`.

    Each `fragment` gets a `rank` by its number of `marks`, then by position. Clauses highlight only what they match:
    phrase terms are not highlighted outside the phrase, and `must_not` clauses highlight nothing. Fields must be
    single strings whose analyzers tokenize like the standard analyzer. No shuffle is required.
    """
    corpus = Corpus(documents, **settings)
    matches = corpus.clause(query).matches
    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    spans_by_field = {
        name: F.concat(empty_spans, *corpus.marked_spans(name)) for name in fields
    }
    entries = (
        record(field=F.lit(name), _text=name, _spans=spans)
        for name, spans in spans_by_field.items()
    )
    texts = corpus.select(
        F.inline(F.array(*entries)), where=matches, scored=False
    ).filter("array_size(_spans) > 0")

    positions = F.flatten(
        F.transform("_spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    flags = scatter_to_array(
        F.transform(
            F.sort_array(F.array_distinct(positions)),
            lambda pos: record(pos=pos, value=pos),
        )
    )
    sentences = F.split(F.btrim("_text", F.lit(" \t\n\v\f\r")), _SENTENCE_END)
    segmented = with_once(texts, {"_flags": flags, "_sentences": sentences})
    end_offsets = cumulative_sums(
        F.transform(
            "_sentences", lambda sentence: F.regexp_count(sentence, F.lit(_WORD))
        )
    )

    def build_fragment(sentence: Column, end_offset: Column) -> Column:
        def apply_flags(tokens: Column) -> Column:
            mask = F.slice(
                "_flags", end_offset - F.array_size(tokens) + 1, F.array_size(tokens)
            )
            return record(
                marks=F.array_size(F.array_compact(mask)),
                fragment=_highlight_tokens(sentence, tokens, mask, tags),
            )

        return let(find_all(sentence, _WORD), apply_flags)

    def with_sort_key(sentence: Column, pos: Column) -> Column:
        return F.when(
            sentence["marks"] > 0,
            record(fewness=-sentence["marks"], at=pos, sentence=sentence),
        )

    candidates = F.array_compact(
        F.transform(
            F.zip_with("_sentences", end_offsets, build_fragment), with_sort_key
        )
    )
    top_fragments = F.slice(F.sort_array(candidates), 1, max_fragments)["sentence"]
    outputs = {
        "rank": F.col("_place") + 1,
        "marks": "_best.marks",
        "fragment": "_best.fragment",
    }
    ranked = segmented.select("*", F.posexplode(top_fragments).alias("_place", "_best"))
    return ranked.select(*documents.columns, "field", *alias_columns(outputs))


def _highlight_tokens(
    sentence: Column, tokens: Column, flags: Column, tags: tuple[str, str]
) -> Column:
    def tag_token(token: Column, flag: Column) -> Column:
        return F.when(flag.isNull(), token).otherwise(
            F.concat(F.lit(tags[0]), token, F.lit(tags[1]))
        )

    separators = F.split(sentence, _WORD)
    words = F.zip_with(tokens, flags, tag_token)
    return F.array_join(
        F.zip_with(
            separators, words, lambda separator, word: F.concat_ws("", separator, word)
        ),
        "",
    )
