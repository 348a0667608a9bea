"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Any other token is the label of an opening tag, such as `div.story`.
TEXT, CLOSE = "#text", "/"
# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE = "!"

# Elements nested deeper than this still split text blocks, but emit no tokens.
_MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Tags that neither begin nor end a block of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big body cite code col data del dfn em embed font head html i img input ins"
    " kbd link mark math meta mfrac mi mn mo mrow msqrt msub msup mtext nobr output param picture q rp rt ruby s samp"
    " small source span strike strong sub sup time track tt u var wbr".split()
)
# When these elements are boilerplate, they are skipped without ending the surrounding text block.
_EMBEDDED_TAGS = frozenset("button canvas ins select small span svg".split())
# Elements that each opening tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Tags, and keywords in a class, id or role, that identify menus, notices, ads, forms and reader comments.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies share"
    " sharing sidebar signup social subscribe toolbar widget".split()
)
# Class names that describe an article's topic or features rather than the element's role.
_ARTICLE_METADATA_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with)-\S*")
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CONTAINER_TAGS = frozenset({"div", "section"})
# Matches the full heading text of a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no |reader )?(?:comments?|replies)(?: ?\(\d+\))?:?", re.IGNORECASE
)


class Page(NamedTuple):
    """A page's token stream, with the text and link character count of each text token in order."""

    tokens: tuple[str, ...]
    blocks: list[str]
    linked: list[int]
    headlines: list[str]


def tag_of(label: str) -> str:
    return label.lstrip(BOILERPLATE).partition(">")[0].partition(".")[0]


def tokenize(html: str) -> Page:
    """Tokenize HTML, dropping scripts, styles and comments, decoding entities and collapsing whitespace."""
    stream = _TokenStream()
    parts = _MARKUP.split(html)
    stream.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            stream.tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            stream.text(text)
    return stream.finished()


class _TokenStream:
    def __init__(self):
        self._tokens = []
        self._blocks = []
        self._linked = []
        self._headlines = []
        # Stack of open elements, as (tag, has_token) pairs.
        self._open: list[tuple[str, bool]] = []
        self._open_tags, self._depth = Counter(), 0
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        # Tag of the embedded boilerplate element being skipped, and open tag counts for its subtree.
        self._insert, self._in_insert = None, Counter()

    def text(self, text: str) -> None:
        if self._insert:
            return
        text = unescape(text)
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_chars += len(text)

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if (
            not self._insert
            and not is_closing
            and tag in _EMBEDDED_TAGS
            and _label(tag, attributes).startswith(BOILERPLATE)
        ):
            self._insert, self._in_insert = tag, Counter()
        if self._insert and self._belongs_to_insert(tag, is_closing, attributes):
            return
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        if tag in _INLINE_TAGS:
            return
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
            return
        self._end_block()
        if is_closing:
            self._in_link = False
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif tag not in ("br", "hr") and not attributes.endswith("/"):
            self._begin(tag, attributes)

    def finished(self) -> Page:
        self._end_block()
        while self._open:
            self._close()
        return Page(tuple(self._tokens), self._blocks, self._linked, self._headlines)

    def _belongs_to_insert(self, tag: str, is_closing: bool, attributes: str) -> bool:
        """Track nesting and return whether `tag` belongs to the element being skipped.

        If that element's closing tag is missing, it ends with the enclosing block.
        """
        is_paragraph_boundary = tag == "p" and self._insert in _INLINE_TAGS
        if (
            (is_closing or is_paragraph_boundary)
            and self._open_tags[tag]
            and not self._in_insert[tag]
        ):
            self._insert = None
            return False
        depth_delta = -1 if is_closing else 0 if attributes.endswith("/") else 1
        self._in_insert[tag] = max(self._in_insert[tag] + depth_delta, 0)
        if not self._in_insert[self._insert]:
            self._insert = None
        return True

    def _begin(self, tag: str, attributes: str) -> None:
        while self._open and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        label = _label(tag, attributes)
        has_token = self._depth < _MAX_DEPTH + label.startswith(BOILERPLATE)
        if has_token:
            self._tokens.append(label)
            self._depth += 1
        self._open.append((tag, has_token))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, has_token = self._open.pop()
        self._open_tags[tag] -= 1
        if has_token:
            self._tokens.append(CLOSE)
            self._depth -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            if _COMMENTS_HEADING.fullmatch(block):
                self._mark_headed_box()
            self._tokens.append(TEXT)
            self._blocks.append(block)
            self._linked.append(min(self._link_chars, len(block)))
            if self._open_tags["h1"] or self._open_tags["h2"]:
                self._headlines.append(block)
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _mark_headed_box(self) -> None:
        """Mark the container that was just opened as boilerplate if it starts with a subheading."""
        container_tag, heading_tag = map(
            tag_of, [CLOSE, CLOSE, *self._tokens[-2:]][-2:]
        )
        if container_tag in CONTAINER_TAGS and heading_tag in HEADINGS - {"h1"}:
            self._tokens[-2] = BOILERPLATE + self._tokens[-2].lstrip(BOILERPLATE)


def _label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class, id or role, dropping digits so `post-17` matches `post-18`."""
    if not attributes:
        return BOILERPLATE * (tag in _BOILERPLATE_TAGS) + tag
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, which is usually generated from its text.
    name_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(attr_values.get(name, "") for name in name_attrs)
    if tag in ("article", "main"):
        names = _ARTICLE_METADATA_CLASS.sub("", names)
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    keywords = _ADVERT_WORDS if tag in _INLINE_TAGS else _BOILERPLATE_WORDS
    is_boilerplate = (
        is_hidden or tag in _BOILERPLATE_TAGS or not words.isdisjoint(keywords)
    )
    name = re.sub("[^A-Za-z_-]", "", next(iter(names.split()), ""))
    return BOILERPLATE * is_boilerplate + tag + (f".{name}" if name else "")
