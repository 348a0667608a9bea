"""Load a byte-level BPE vocabulary from a file in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import count
from pathlib import Path

from sparksift.llm.tokens.words import (
    DROP_SPACES_PATTERN,
    KEEP_SPACES_PATTERN,
    Splitter,
)

_COMPOSE = {"type": "NFC"}
_LOWER = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_DROP_WHITESPACE = {
    "type": "Split",
    "pattern": {"Regex": DROP_SPACES_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer as plain data. It is serialized to the executors, so only the driver needs the file."""

    splitter: Splitter
    # Indexed by token id: the token string in the file, and the bytes it decodes to.
    spellings: list[str]
    contents: list[bytes]
    # The token id of each byte within a word, and at the end of a word.
    inner_ids: list[int]
    final_ids: list[int]
    # The (left, right, merged) ids of each merge in rank order, and the rank of each pair.
    merges: list[tuple[int, int, int]]
    ranks: dict[tuple[int, int], int]
    has_decoder: bool

    def symbols(self, word: bytes, ends: bool = True) -> list[int]:
        """Return the token ids of a word's bytes before merging. Pass `ends=False` for a partial word."""
        symbols = list(map(self.inner_ids.__getitem__, word))
        if ends and word:
            symbols[-1] = self.final_ids[word[-1]]
        return symbols


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file. Raises ValueError for settings that this package cannot reproduce exactly."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = config.get("decoder")
    _require(model["type"] == "BPE", "a model other than BPE")
    for setting in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require(not model.get(setting), setting)
    _require(decoder is None or decoder["type"] == "ByteLevel", "this decoder")

    token_to_id = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = _byte_alphabet()
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | special_tokens).items()
    }
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

    def decode_token(token: str) -> bytes:
        if token in special_tokens:
            return token.encode()
        stem = token.removesuffix(word_suffix)
        return bytes(char_to_byte[char] for char in stem) + (
            b"" if stem == token else b" "
        )

    return Vocabulary(
        splitter=_splitter(config, special_tokens),
        spellings=tokens,
        contents=[decode_token(token) for token in tokens],
        inner_ids=[token_to_id[char] for char in alphabet],
        final_ids=[token_to_id[char + word_suffix] for char in alphabet],
        merges=merges,
        ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
        has_decoder=decoder is not None,
    )


def _splitter(config: dict, special_tokens: dict[str, int]) -> Splitter:
    normalizers = _steps(config.get("normalizer"), "normalizers")
    *split_steps, byte_level = _steps(config.get("pre_tokenizer"), "pretokenizers") or [
        {"type": None}
    ]
    _require(
        byte_level["type"] == "ByteLevel" and not byte_level["add_prefix_space"],
        "this pre-tokenizer",
    )
    keeps_spaces = byte_level.get("use_regex", True)
    _require(
        split_steps == ([] if keeps_spaces else [_DROP_WHITESPACE]),
        "this split pattern",
    )
    # Collapsing whitespace is a no-op when the pre-tokenizer drops it afterwards.
    supported_steps = (
        [_COMPOSE, _LOWER] if keeps_spaces else [_COMPOSE, _COLLAPSE_WHITESPACE, _LOWER]
    )
    _require(
        normalizers == [step for step in supported_steps if step in normalizers],
        "this normalizer",
    )
    for token in config["added_tokens"]:
        unsupported = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and normalizers)
        )
        _require(not unsupported, f"the way {token['content']} is matched")
    pattern = KEEP_SPACES_PATTERN if keeps_spaces else DROP_SPACES_PATTERN
    return Splitter(
        pattern,
        special_tokens,
        compose=_COMPOSE in normalizers,
        lower=_LOWER in normalizers,
    )


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _require(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"tokenizer files with {feature} are not supported")


def _byte_alphabet() -> list[str]:
    """Return the character for each byte. Visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    fallback_codes = count(0x100)
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(0x100)
    ]
