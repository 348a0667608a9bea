"""Test encoding, decoding and token counting against the Hugging Face tokenizers library."""

import hashlib
import json
import random
import unicodedata
from dataclasses import replace
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparksift.llm import jobs
from sparksift.llm.tokens import codec
from sparksift.llm.tokens.codec import (
    Decoder,
    Encoder,
    Transducer,
    decode,
    encode,
    round_trip,
    sufficient_lookahead,
)
from sparksift.llm.tokens.counting import TokenCounter, count_merges, count_tokens
from sparksift.llm.tokens.vocabulary import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_prose,
    tokenizer_path,
)
from tests.support import read_rows, rows_of, table

FRAGMENTS = [
    *"ab'srelvtΣ1 \n.!<|>̣́가é😀࢘",
    "'re",
    "<|endoftext|>",
    "aaaaaaaaaaaa",
    "''''''''''",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = tokenizer_path(request.param)
    hf_tokenizer = Tokenizer.from_file(path)
    vocabulary = load_vocabulary(path)
    return SimpleNamespace(
        path=path,
        vocabulary=vocabulary,
        lookahead=sufficient_lookahead(vocabulary),
        ids=lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        text=lambda ids: hf_tokenizer.decode(ids, skip_special_tokens=False),
    )


def test_edge_case_and_long_texts_match_reference(tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        "ab" * 100_000,
        "=" * 70_000 + "'s",
    ]
    decoded_df = decode(
        encode(documents(texts), tokenizer.vocabulary), tokenizer.vocabulary
    )
    actual = rows_of(
        count_tokens(decoded_df, tokenizer.vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
        "n_tokens",
    )
    assert actual == [
        (n, ids, tokenizer.text(ids), len(ids))
        for n, ids in enumerate(map(tokenizer.ids, texts))
    ]
    assert rows_of(round_trip(documents(texts), tokenizer.vocabulary)) == rows_of(
        decoded_df
    )


def test_tokenization_is_independent_of_slice_size(tokenizer):
    vocabulary = load_vocabulary(tokenizer.path)
    encoder = Encoder(vocabulary, tokenizer.lookahead)
    counter = TokenCounter(vocabulary)

    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        st.integers(1, 15),
    )
    def assert_matches_reference(text, slice_chars):
        vocabulary.splitter.slice_chars = slice_chars
        assert list(chain.from_iterable(encoder.stream(text))) == tokenizer.ids(text)
        assert counter.count(text) == len(tokenizer.ids(text))

    assert_matches_reference()


def test_transducer_emits_incrementally_with_bounded_buffer(tokenizer):
    word = "".join(
        random.Random(0).choices(["in", "the", "e", "r", "ss", "a", "tion"], k=5000)
    )
    transducer = Transducer(tokenizer.vocabulary, tokenizer.lookahead)
    emitted = []
    for letter in word:
        emitted += transducer.feed(letter.encode())
        assert len(transducer.pending) <= 2 * tokenizer.lookahead
    assert emitted + transducer.finish() == tokenizer.ids(word)


def test_batch_encoding_matches_per_word_encoding(tokenizer):
    rng = random.Random(0)
    transducer = Transducer(tokenizer.vocabulary, tokenizer.lookahead)
    parts = [b"in", b"the", b"e", b"ss", b"aaaa", b"!", b"\0", "語".encode()]
    words = [
        b"".join(rng.choices(parts, k=size))
        for size in [*range(200), *[1, 2, 3, 4] * 200]
    ]
    actual = [
        np.frombuffer(ids, np.int32).tolist() for ids in transducer.finish_each(words)
    ]
    assert actual == [transducer.finish(word) for word in words]
    assert transducer.finish_each([]) == []


def test_word_cache_eviction_preserves_document_boundaries(tokenizer, monkeypatch):
    monkeypatch.setattr(codec, "_WORDS_AT_ONCE", 50)
    monkeypatch.setattr(codec, "_REMEMBERED_CHARS", 300)
    texts = [
        "",
        " ",
        *(generate_prose(seed, seed * 7) for seed in range(1, 20)),
        "<|endoftext|>",
        "",
        "",
    ]
    streams = Encoder(tokenizer.vocabulary, tokenizer.lookahead).streams(texts)
    assert [list(chain.from_iterable(chunks)) for chunks in streams] == list(
        map(tokenizer.ids, texts)
    )


def test_unicode_3_2_bmp_tokenization_matches_reference(tokenizer):
    assigned_chars = (
        c
        for c in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs")
    )
    text = "".join(f"a{character}! " for character in assigned_chars)
    chunks = Encoder(tokenizer.vocabulary, tokenizer.lookahead).stream(text)
    assert np.concatenate(list(chunks)).tolist() == tokenizer.ids(text)


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_byte(tokenizer):
    merges = [
        (byte, byte + 1, 256 + rank) for rank, byte in enumerate(range(8, -1, -1))
    ]
    chain_vocabulary = replace(
        tokenizer.vocabulary,
        inner_ids=list(range(256)),
        final_ids=list(range(256)),
        merges=merges,
        ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
    )
    reference = Transducer(chain_vocabulary, 10_000)
    assert reference.finish(bytes(range(9)))[0] != reference.finish(bytes(range(10)))[0]
    assert sufficient_lookahead(chain_vocabulary) == 10
    for padding in range(25):
        word = b"x" * padding + bytes(range(10)) * 5
        assert Transducer(chain_vocabulary, 10).finish(word) == reference.finish(word)
        assert len(word) - count_merges(word, chain_vocabulary) == len(
            reference.finish(word)
        )


def test_incremental_decoding_buffers_incomplete_characters(tokenizer):
    decoder = Decoder(tokenizer.vocabulary, readable=True)
    chunks = [decoder.feed([token]) for token in tokenizer.ids("ünï 𓀀 語")]
    assert "" in chunks
    assert ("".join(chunks) + decoder.finish()).strip() == "ünï 𓀀 語"


def test_decoding_arbitrary_ids_matches_reference(tokenizer):
    decoder = Decoder(tokenizer.vocabulary)
    rng = random.Random(0)
    for _ in range(300):
        ids = rng.choices(
            [*range(90, 300), 49_407, 50_256, 999_999], k=rng.randrange(8)
        )
        assert "".join(
            decoder.feed([token]) for token in ids
        ) + decoder.finish() == tokenizer.text(ids)


def test_null_ids_are_skipped(tokenizer):
    df = table("doc_id long, token_ids array<int>", [(0, None), (1, [None, 64, -5])])
    assert collect_column(decode(df, tokenizer.vocabulary), "decoded") == ["", "a"]


def test_load_vocabulary_rejects_unsupported_normalizer(tokenizer, tmp_path):
    config = json.loads(Path(tokenizer.path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(tmp_path / "other.json")


def test_jobs_match_reference_on_corpus(spark, data_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))
    digests, counts = [], []
    for row in read_rows(data_dir, "documents"):
        text = row["text"] or ""
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
        counts.append((row["doc_id"], len(text.encode()), len(ids), len(ids) > 2048))
    assert rows_of(jobs.bpe_round_trip(spark, data_dir)) == sorted(digests)
    assert rows_of(jobs.token_counts(spark, data_dir)) == sorted(counts)
