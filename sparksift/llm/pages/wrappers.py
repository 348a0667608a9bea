"""Wrappers: union-free regular expressions over the token streams of a host's pages.

Based on Crescenzi, Mecca and Merialdo 2001, "RoadRunner". Each page starts as its own wrapper, and aligning two
wrappers produces one that matches the pages of both. A text mismatch turns constant text into a slot, and a tag
mismatch makes a term optional. When a term recurs, all terms up to the recurrence form a repeated group. A label
therefore appears at most once per sequence, and wrapper size scales with a host's templates, not its page count.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from difflib import SequenceMatcher
from functools import reduce
from itertools import chain, pairwise
from operator import iadd
from typing import Any, NamedTuple

import xxhash

from sparksift.llm.pages.markup import CONTAINER_TAGS, CLOSE, TEXT, Page, tag_of

# Text counts as template text once it is identical on this many distinct pages and differs on none.
_MIN_EVIDENCE_PAGES = 3
# Without a class, id or role, these tags are ambiguous in a template, so their first child disambiguates them.
_LAYOUT_TAGS = frozenset({"div", "section", "table", "tbody", "tr", "td"})


class Term(NamedTuple):
    """An element with its child pattern in `body`, or a text node with its block indices or statistics in `slot`."""

    label: str
    body: tuple = ()
    slot: Any = None
    optional: bool = False
    repeated: bool = False


# A sequence of term groups. A group with multiple terms repeats as a unit.
Pattern = tuple[tuple[Term, ...], ...]
Combine = Callable[[Any, Any], Any]


class SlotStats(NamedTuple):
    """Statistics for one text slot across pages. `digest` is the hash of the text, or None once two pages differ."""

    pages: int
    chars: int
    link_chars: int
    digest: int | None
    witnesses: list[int]

    @property
    def is_template(self) -> bool:
        return self.digest is not None and len(self.witnesses) == _MIN_EVIDENCE_PAGES

    def plus(self, other: SlotStats) -> SlotStats:
        totals = (
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
        )
        if self.digest is None or self.digest != other.digest:
            return SlotStats(*totals, None, [])
        return SlotStats(
            *totals,
            self.digest,
            sorted({*self.witnesses, *other.witnesses})[:_MIN_EVIDENCE_PAGES],
        )


def pattern_of(tokens: Iterable[str]) -> Pattern:
    """Parse a token stream into a pattern, collapsing repeats. Each slot lists the indices of its text blocks."""
    open_elements: list[tuple[str, list[Term]]] = [("", [])]
    block_index = 0
    for token in tokens:
        if token == TEXT:
            open_elements[-1][1].append(Term(TEXT, slot=[block_index]))
            block_index += 1
        elif token == CLOSE:
            label, children = open_elements.pop()
            label += (
                f">{children[0].label}" if label in _LAYOUT_TAGS and children else ""
            )
            open_elements[-1][1].append(Term(label, _fold_siblings(children)))
        else:
            open_elements.append((token, []))
    return _fold_siblings(open_elements[0][1])


def _fold_siblings(terms: list[Term]) -> Pattern:
    terms = _disambiguate_containers(terms) if terms[1:] else terms
    label_counts = Counter(term.label for term in terms)
    return _fold_repeats(
        [term._replace(repeated=label_counts[term.label] > 1) for term in terms],
        [],
        iadd,
    )


def _disambiguate_containers(terms: list[Term]) -> list[Term]:
    """Relabel same-label containers that start differently, such as grid columns, so they don't count as repeats."""
    text_labels = [
        _first_text_label(term) if tag_of(term.label) in CONTAINER_TAGS else None
        for term in terms
    ]
    variant_counts = Counter(
        label
        for label, text_label in set(zip((term.label for term in terms), text_labels))
        if text_label
    )
    return [
        (
            term._replace(label=f"{term.label}>{text_label}")
            if text_label and variant_counts[term.label] > 1
            else term
        )
        for term, text_label in zip(terms, text_labels)
    ]


def _first_text_label(term: Term) -> str | None:
    """Return the label of the first text node's parent element."""
    labels = (
        term.label if child.label == TEXT else _first_text_label(child)
        for child in chain(*term.body)
    )
    return next(filter(None, labels), None)


def build_wrapper(page: Page, pattern: Pattern) -> Pattern:
    """Build a wrapper for a single page, given the result of `pattern_of(page.tokens)`.

    Pages are fingerprinted by their headlines and longest block, so copies of an article with different ads count once.
    """
    fingerprint = xxhash.xxh3_64_intdigest(
        "\n".join([*page.headlines, max(page.blocks, key=len, default="")]).encode()
    )

    def attach_stats(term: Term) -> Term:
        if term.label != TEXT:
            return Term(term.label, walk(term.body), None, term.optional, term.repeated)
        texts = [page.blocks[index] for index in term.slot]
        digest = xxhash.xxh3_64_intdigest("\n".join(texts).encode())
        link_chars = sum(page.linked[index] for index in term.slot)
        return Term(
            TEXT,
            (),
            SlotStats(1, sum(map(len, texts)), link_chars, digest, [fingerprint]),
            *term[3:],
        )

    def walk(groups: Pattern) -> Pattern:
        return tuple(tuple(map(attach_stats, group)) for group in groups)

    return walk(pattern)


def align(
    first: Pattern, second: Pattern, combine: Combine = SlotStats.plus
) -> Pattern:
    """Return a pattern that matches everything either input matches. `combine` merges the slots of aligned text."""
    left = list(chain(*first))
    right = list(chain(*second))
    aligned: list[Term] = []
    for is_match, left_run, right_run in _runs(left, right):
        if is_match:
            aligned += (
                _merge_terms(left_term, right_term, combine)
                for left_term, right_term in zip(left_run, right_run)
            )
        else:
            aligned += (term._replace(optional=True) for term in left_run + right_run)
    return _fold_repeats(
        aligned,
        [{term.label for term in group} for group in first + second if len(group) > 1],
        combine,
    )


def _runs(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[bool, list[Term], list[Term]]]:
    """Diff two term sequences by label, yielding `(is_match, left_run, right_run)` tuples."""
    labels = [term.label for term in left], [term.label for term in right]
    if labels[0] == labels[1]:
        yield True, left, right
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *labels, autojunk=False
    ).get_opcodes():
        yield opcode == "equal", left[left_start:left_end], right[right_start:right_end]


def _merge_terms(left: Term, right: Term, combine: Combine) -> Term:
    flags = left.optional or right.optional, left.repeated or right.repeated
    if left.label == TEXT:
        return Term(TEXT, (), combine(left.slot, right.slot), *flags)
    return Term(left.label, align(left.body, right.body, combine), None, *flags)


def _fold_repeats(
    terms: list[Term], repeat_groups: list[set[str]], combine: Combine
) -> Pattern:
    """Group each run of terms whose labels recur or already repeat together in one of `repeat_groups`."""
    last_index = {term.label: index for index, term in enumerate(terms)}
    for labels in repeat_groups:
        last_index.update(
            dict.fromkeys(labels, max(last_index[label] for label in labels))
        )
    groups, start, end = [], 0, 0
    for index, term in enumerate(terms):
        end = max(end, last_index[term.label])
        if index == end:
            groups.append(
                (term,)
                if index == start
                else _group(terms[start : index + 1], repeat_groups, combine)
            )
            start = index + 1
    return tuple(groups)


def _group(
    terms: list[Term], repeat_groups: list[set[str]], combine: Combine
) -> tuple[Term, ...]:
    """Merge terms by label. A term is optional unless it occurs in every repetition and every nested group."""
    by_label: dict[str, list[Term]] = {}
    for term in terms:
        by_label.setdefault(term.label, []).append(term)
    positions = {label: index for index, label in enumerate(by_label)}
    repetitions = [{terms[0].label}]
    for prev_term, term in pairwise(terms):
        if positions[term.label] < positions[prev_term.label]:
            repetitions.append(set())
        repetitions[-1].add(term.label)
    required_labels = set.intersection(
        *repetitions,
        *(labels for labels in repeat_groups if not labels.isdisjoint(positions)),
    )
    merged = (
        reduce(lambda acc, term: _merge_terms(acc, term, combine), group)
        for group in by_label.values()
    )
    return tuple(
        term if term.label in required_labels else term._replace(optional=True)
        for term in merged
    )


def size(pattern: Pattern) -> int:
    return sum(1 + size(term.body) for term in chain(*pattern))


def flatten_terms(
    pattern: Pattern, parent_path: bytes
) -> Iterator[tuple[bytes, Pattern]]:
    """Yield each term without its body, keyed by a hash of `parent_path` and the labels leading to the term."""
    for term in chain(*pattern):
        path = _path(parent_path, term.label)
        yield path, ((term._replace(body=()),),)
        yield from flatten_terms(term.body, path)


def assemble_wrapper(
    pattern: Pattern, parent_path: bytes, terms_by_path: Mapping[bytes, Pattern]
) -> Pattern:
    """Rebuild a wrapper by looking up the paths of `pattern` in `terms_by_path`. Inverse of `flatten_terms`."""
    groups = []
    for page_term in chain(*pattern):
        if (path := _path(parent_path, page_term.label)) in terms_by_path:
            ((term,),) = terms_by_path[path]
            groups.append(
                (
                    term._replace(
                        body=assemble_wrapper(page_term.body, path, terms_by_path)
                    ),
                )
            )
    return tuple(groups)


def _path(parent_path: bytes, label: str) -> bytes:
    return xxhash.xxh3_128_digest(parent_path + b"/" + label.encode())


def render(wrapper: Pattern) -> str:
    """Format a wrapper as a readable expression, such as `<ul> <li> #text </>+ </> <p> #template </>?`."""

    def render_term(term: Term) -> str:
        quantifier = (
            "*"
            if term.optional and term.repeated
            else "?" * term.optional + "+" * term.repeated
        )
        if term.label == TEXT:
            return ("#template" if term.slot.is_template else TEXT) + quantifier
        return " ".join(
            filter(None, [f"<{term.label}>", render(term.body), f"</>{quantifier}"])
        )

    return " ".join(
        f"({' '.join(map(render_term, group))})+" if group[1:] else render_term(*group)
        for group in wrapper
    )


def to_json(wrapper: Pattern) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Pattern:
    def parse_term(label: str, body: list, slot: list | None, *flags: bool) -> Term:
        return Term(label, parse_pattern(body), slot and SlotStats(*slot), *flags)

    def parse_pattern(groups: list) -> Pattern:
        return tuple(tuple(parse_term(*fields) for fields in group) for group in groups)

    return parse_pattern(json.loads(text))
