"""Match a page against its host's wrapper and select the slots that contain the article.

Slots are weighted by their average text length across the host's pages. This lets a short article outrank long
comments below it. Text shared by every page is detected as template text without any hint in the markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

from sparksift.llm.pages.markup import (
    CONTAINER_TAGS,
    BOILERPLATE,
    HEADINGS,
    TEXT,
    Page,
    tag_of,
)
from sparksift.llm.pages.wrappers import SlotStats, Pattern, align, build_wrapper

_PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote", "ul", "ol", "dl"}
# A slot is treated as a menu if the fraction of its characters inside links exceeds this threshold.
_MAX_LINK_DENSITY = 0.8


@dataclass
class _ContentNode:
    """A wrapper term matched by the page. `weight` is its subtree's mean non-link, non-template characters per page."""

    label: str
    repeated: bool
    children: list[_ContentNode] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    evidence: SlotStats | None = None

    def __post_init__(self):
        self.tag, stats = tag_of(self.label), self.evidence
        own_weight = (
            (stats.chars - stats.link_chars) / stats.pages
            if stats and not stats.is_template
            else 0
        )
        self.weight = own_weight + sum(child.weight for child in self.children)

    def walk(self) -> Iterator[_ContentNode]:
        yield self
        for child in self.children:
            yield from child.walk()

    def numbers(self) -> list[int]:
        """Return the indices of the page's text blocks in this subtree."""
        return [index for node in self.walk() for index in node.blocks]

    def varies(self) -> bool:
        """Return whether any text in this subtree is known to differ across the host's pages."""
        return any(
            node.evidence and node.evidence.digest is None for node in self.walk()
        )


def extract_main_text(page: Page, pattern: Pattern, wrapper: Pattern) -> str:
    """Join the article's text blocks in page order, first extending `wrapper` if it does not cover `pattern`."""
    try:
        nodes = _match_wrapper(pattern, wrapper)
    except KeyError:
        nodes = _match_wrapper(pattern, align(wrapper, build_wrapper(page, pattern)))
    root = _ContentNode("body", False, nodes)
    indices = chain.from_iterable(
        _blocks(node) for node in _find_article(_remove_boilerplate(root, root.weight))
    )
    return "\n\n".join(page.blocks[index] for index in sorted(set(indices)))


def _match_wrapper(pattern: Pattern, wrapper: Pattern) -> list[_ContentNode]:
    terms_by_label = {term.label: term for term in chain(*wrapper)}
    pairs = ((term, terms_by_label[term.label]) for term in chain(*pattern))
    return [
        _ContentNode(
            term.label,
            match.repeated,
            _match_wrapper(term.body, match.body),
            term.slot or [],
            match.slot,
        )
        for term, match in pairs
    ]


def _remove_boilerplate(
    part: _ContentNode, page_weight: float, in_article: bool = False
) -> _ContentNode:
    """Remove nodes marked as boilerplate, keeping any headings in a header that belong to the article."""
    in_article = in_article or part.tag in ("article", "main")
    content_nodes = []
    for child in part.children:
        if not child.label.startswith(BOILERPLATE) or _is_page_container(
            child, page_weight
        ):
            content_nodes.append(
                _remove_boilerplate(child, page_weight, in_article)
                if child.children
                else child
            )
        elif child.tag == "header":
            headings = (node for node in child.walk() if node.tag in HEADINGS)
            content_nodes += (
                node
                for node in headings
                if in_article or (node.tag == "h1" and node.varies())
            )
    return _ContentNode(part.label, part.repeated, content_nodes)


def _is_page_container(part: _ContentNode, page_weight: float) -> bool:
    """Return whether the node encloses the main content, such as a page-wide form or a `with-sidebar` layout."""
    if part.weight <= page_weight / 2:
        return False
    if (
        part.weight - sum(node.weight for node in part.walk() if node.tag == "h1")
        <= page_weight / 2
    ):
        return False
    return any(node.tag in ("main", "h1") for node in part.walk())


def _find_article(root: _ContentNode) -> list[_ContentNode]:
    """Select the highest-weight article element, or else the densest container, plus any separate title and lead."""
    article = max(
        (node for node in root.walk() if node.tag == "article"),
        key=lambda part: part.weight,
        default=None,
    )
    if article and (
        article.weight >= root.weight / 3
        or any(node.tag == "h1" for node in article.walk())
    ):
        body = [article]
    else:
        main = next((node for node in root.walk() if node.tag == "main"), root)
        body = _trim_container(max(_iter_containers(main), key=_text_density))
    has_title = any(node.tag == "h1" for subtree in body for node in subtree.walk())
    return body if has_title else body + _find_title_and_lead(root, body)


def _find_title_and_lead(
    root: _ContentNode, body: list[_ContentNode]
) -> list[_ContentNode]:
    """Find the title and the nearby lead paragraphs between it and `body`.

    If the top-level heading is the site name, use the last second-level heading before the body as the title.
    """
    body_start = min(chain.from_iterable(node.numbers() for node in body), default=0)
    headings = [
        (node, parent)
        for parent in root.walk()
        for node in parent.children
        if node.tag in HEADINGS and node.weight
    ]
    headings.sort(key=lambda pair: min(pair[0].numbers()))
    h1_candidates = [(node, parent) for node, parent in headings if node.tag == "h1"]
    single_block_h2s = [
        (node, parent)
        for node, parent in headings
        if node.tag == "h2" and len(node.numbers()) == 1
    ]
    h2_candidates = [
        (node, parent)
        for node, parent in single_block_h2s
        if node.varies() and node.numbers()[0] < body_start
    ]
    if not h1_candidates and not h2_candidates:
        return []
    title, parent = h1_candidates[0] if h1_candidates else h2_candidates[-1]
    lead_range = range(max(title.numbers()), body_start)
    paragraphs = (
        node
        for sibling in parent.children
        for node in (sibling, *sibling.children)
        if node.tag == "p"
    )
    return [
        title,
        *(
            node
            for node in paragraphs
            if node.weight and all(index in lead_range for index in node.numbers())
        ),
    ]


def _iter_containers(part: _ContentNode) -> Iterator[_ContentNode]:
    yield part
    for child in part.children:
        if child.tag not in _PROSE_TAGS and not child.repeated:
            yield from _iter_containers(child)


def _text_density(part: _ContentNode) -> float:
    """Score a container's direct prose. A title boosts it; without one, repeated records like comments count less."""
    prose_weight = sum(
        child.weight for child in part.children if child.tag in _PROSE_TAGS
    )
    record_weight = sum(
        child.weight
        for child in part.children
        if child.tag not in _PROSE_TAGS and child.repeated
    )
    has_title = any(child.tag == "h1" and child.weight for child in part.children)
    return (
        3 * (prose_weight + record_weight)
        if has_title
        else prose_weight + record_weight / 3
    )


def _trim_container(part: _ContentNode) -> list[_ContentNode]:
    """Return the container's children, dropping any divs before or after its prose."""
    prose_nodes = [child for child in part.children if child.tag in _PROSE_TAGS]
    if not sum(child.weight for child in prose_nodes if child.tag not in HEADINGS):
        return part.children
    indices = [index for child in prose_nodes for index in child.numbers()]
    prose_range = range(min(indices), max(indices))

    def should_keep(child: _ContentNode) -> bool:
        return child.tag != "div" or any(
            index in prose_range for index in child.numbers()
        )

    return list(filter(should_keep, part.children))


def _blocks(part: _ContentNode, parent_label: str = "div") -> Iterator[int]:
    """Yield the indices of a subtree's text blocks, excluding menus and template text.

    Plain headings, table cells and list items can legitimately be constant, so they are dropped as template text only
    when their whole container has no page-specific text.
    """
    if (
        part.tag in CONTAINER_TAGS
        and not part.weight
        and not any(_is_linked_prose(node) for node in part.walk())
    ):
        return
    if stats := part.evidence:
        is_menu = stats.link_chars > _MAX_LINK_DENSITY * stats.chars and tag_of(
            parent_label
        ) not in HEADINGS | {"p"}
        is_boilerplate = stats.is_template and (
            tag_of(parent_label) == "div" or "." in parent_label
        )
        if not is_menu and not is_boilerplate:
            yield from part.blocks
    for child in part.children:
        yield from _blocks(child, part.label)


def _is_linked_prose(part: _ContentNode) -> bool:
    """Return whether a zero-weight title or paragraph is page-specific text that is entirely inside a link."""
    return part.tag in ("h1", "p") and any(
        child.evidence and not child.evidence.is_template for child in part.children
    )
