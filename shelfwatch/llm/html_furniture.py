"""Structural heuristics for removing boilerplate and locating a page's article."""

from collections import Counter
from collections.abc import Callable, Iterable

from shelfwatch.llm.html_blocks import FLOW_TAGS, HEADINGS, Block, Element, Page

_SENTENCE_ENDS = tuple('.!?…。！？؟।"”')
_MAX_BYLINE_LENGTH = 60

# Prose needed for a region with a headline to count as an article, in characters or as a fraction
# of the page's prose.
_HEADED_LENGTH, _HEADED_SHARE = 300, 0.15


def remove_boilerplate(page: Page) -> list[Block]:
    """Drop menus, notices, ads, comments and headers, keeping the article's headline.

    The ``suspect`` flag is ignored on wrappers: elements that contain the page's ``main`` element,
    or a headline and most of the text. Regardless of class or id, a list or container whose
    non-heading blocks are all mostly links is treated as a menu, and a nested article as a comment.
    """
    elements, blocks = page.elements, page.blocks

    def aggregate(metric: Callable[[Block], int]) -> Counter:
        return _subtree_totals(
            elements, ((block.element, metric(block)) for block in blocks)
        )

    lengths = aggregate(lambda block: len(block.text))
    h1_counts = aggregate(lambda block: block.element.tag == "h1")
    title_matches = aggregate(page.is_titled_by)
    link_counts = aggregate(_is_link)
    prose_counts = aggregate(
        lambda block: not _is_link(block) and block.element.tag not in HEADINGS
    )
    main_counts = _subtree_totals(
        elements, ((element, element.tag == "main") for element in elements)
    )
    dropped, in_header, in_article, in_main = (
        _find_comment_elements(blocks),
        set(),
        set(),
        set(),
    )
    for element in elements[1:]:
        parent = element.parent
        tag = element.tag
        has_headline = element in h1_counts
        is_wrapper = element in main_counts or (
            has_headline and 2 * lengths[element] > lengths[None]
        )
        only_links = element in link_counts and element not in prose_counts
        if parent in in_article or tag == "article":
            in_article.add(element)
        if parent in in_main or tag in ("main", "article"):
            in_main.add(element)
        if (
            parent in in_header
            or tag == "header"
            or (element.header and not is_wrapper)
        ):
            in_header.add(element)
        if (
            parent in dropped
            or element.furniture
            or (element.suspect and not is_wrapper)
            or (
                element in in_header
                and element not in in_main
                and element not in title_matches
            )
            or (
                only_links
                and tag in ("ul", "ol", "div", "section")
                and not has_headline
            )
            or (tag == "article" and parent in in_article and not has_headline)
        ):
            dropped.add(element)
    dropped |= {element for element in in_header if element.tag not in HEADINGS}

    # Drop headings whose container has no other content left, e.g. "Responses" above comments.
    remaining_counts = aggregate(
        lambda block: block.element not in dropped and block.element.tag not in HEADINGS
    )
    dropped_counts = aggregate(
        lambda block: block.element in dropped and block.element not in in_header
    )
    emptied = dropped_counts.keys() - remaining_counts.keys() - h1_counts.keys()
    return [
        b
        for b in blocks
        if b.element not in dropped and b.element.parent not in emptied
    ]


def find_article_elements(page: Page) -> set[Element]:
    """Return the article container and its descendants, or an empty set if none is found.

    Prefer ``article`` elements, then the innermost regions with both a headline and enough prose,
    then ``main``. Candidates are ranked by whether they have a headline, then by prose length.
    """
    elements = page.elements

    def aggregate(metric: Callable[[Block], int]) -> Counter:
        return _subtree_totals(
            elements, ((block.element, metric(block)) for block in page.blocks)
        )

    prose_chars = aggregate(
        lambda b: (len(b.text) - b.linked) * (b.element.tag not in HEADINGS)
    )
    h1_counts = aggregate(lambda block: block.element.tag == "h1")
    candidates = [
        element
        for element in elements
        if element.tag == "article"
        and (element in h1_counts or 3 * prose_chars[element] > prose_chars[None])
    ]
    if not candidates:
        title_matches = aggregate(page.is_titled_by)
        body_counts = aggregate(
            lambda b: b.element.tag not in HEADINGS and not _is_byline(b)
        )
        min_chars = min(_HEADED_LENGTH, _HEADED_SHARE * prose_chars[None])
        h1_regions = {
            element.parent
            for element in h1_counts
            if element and element not in prose_chars
        }
        candidates = [
            element
            for element in elements[1:]
            if element in h1_regions
            and (
                prose_chars[element] > min_chars
                or (element in title_matches and element in body_counts)
            )
        ] or [
            element
            for element in elements
            if element.tag == "main" and element in prose_chars
        ]
    if not candidates:
        return set()
    in_article = {
        max(
            candidates, key=lambda element: (element in h1_counts, prose_chars[element])
        )
    }
    for element in elements:
        if element.parent in in_article:
            in_article.add(element)
    return in_article


def _find_comment_elements(blocks: list[Block]) -> set[Element]:
    """Find likely user comments: similar sibling containers that each start with a byline."""
    first_blocks: dict[Element, Block] = {}
    multi_block_nodes = set()
    for block in blocks:
        node = block.element.parent if block.element.tag in FLOW_TAGS else block.element
        for ancestor in (node, node.parent):
            if first_blocks.setdefault(ancestor, block) is not block:
                multi_block_nodes.add(ancestor)
    containers = [
        node
        for node in first_blocks
        if node and node.tag in ("div", "section", "article")
    ]
    candidates = {
        node
        for node in containers
        if node in multi_block_nodes and _is_byline(first_blocks[node])
    }
    sibling_counts = Counter((node.parent, node.step) for node in containers)
    byline_counts = Counter((node.parent, node.step) for node in candidates)
    min_counts = {node: 3 if node.step == node.tag else 2 for node in candidates}
    return {
        node
        for node in candidates
        if min_counts[node]
        <= byline_counts[node.parent, node.step]
        == sibling_counts[node.parent, node.step]
    }


def _is_link(block: Block) -> bool:
    return 2 * block.linked > len(block.text)


def _is_byline(block: Block) -> bool:
    is_fragment = len(block.text) <= _MAX_BYLINE_LENGTH and not block.text.endswith(
        _SENTENCE_ENDS
    )
    return is_fragment and block.element.tag in ("p", "div")


def _subtree_totals(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum values over each element's subtree, omitting zeros. Key ``None`` holds the page total."""
    totals: Counter = Counter()
    for element, value in values:
        if value:
            totals[element] += value
    if totals:
        for element in reversed(elements):
            if element in totals:
                totals[element.parent] += totals[element]
    return totals
