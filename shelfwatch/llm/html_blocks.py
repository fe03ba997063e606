"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Flow tags structure the text within a region; region tags divide the page into regions.
FLOW_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_REGION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)

# Elements whose content is never extracted as text, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags that pages may leave unclosed: start tag -> (tags it closes, tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}

# Boilerplate indicators: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``step`` is its tag path segment: the tag plus its class and id tokens.

    ``furniture`` flags explicit boilerplate, identified by tag or ARIA role. ``suspect`` flags
    likely boilerplate: a form, or an element with a boilerplate keyword in its class or id.
    """

    parent: "Element | None"
    tag: str
    step: str
    furniture: bool = False
    suspect: bool = False
    header: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


@dataclass(frozen=True)
class Page:
    """A parsed page: title, block-level elements (parents first) and non-empty blocks in order."""

    title: str
    elements: list[Element]
    blocks: list[Block]

    def is_titled_by(self, block: Block) -> bool:
        """Return whether the block is an ``h1`` whose text is a prefix of the page title."""
        return block.element.tag == "h1" and self.title.startswith(block.text)


def parse_page(html: str) -> Page:
    """Parse a page as leniently as a browser would."""
    parser = _BlockParser()
    last_tag_pos = html.rfind("<")
    trimmed_html = (
        html[:last_tag_pos]
        if _TRUNCATED_TAG.match(html, max(last_tag_pos, 0))
        else html
    )
    # Browsers treat marked sections as comments, but HTMLParser may raise an error on them.
    parser.feed(trimmed_html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return Page(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _BlockParser(HTMLParser):
    """Tracks element nesting in malformed HTML in constant time per tag, regardless of depth."""

    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element(None, "body", "body")]
        self.blocks: list[Block] = []
        self._open = [("body", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in FLOW_TAGS or tag in _REGION_TAGS
        if tag in ("br", "hr") and not self._open[-1][2]:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block and not self._open[-1][2]:
            self.end_block()
            self._close_from(self._innermost(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

        _, container, skip, in_link = self._open[-1]
        attributes = dict(attrs)
        skip = skip or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if is_block and not skip:
            self.elements.append(
                container := _build_element(container, tag, attributes)
            )
        elif not skip and ("class" in attributes or "role" in attributes):
            inline = _build_element(container, tag, attributes)
            skip = inline.furniture or inline.suspect
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (tag, container, skip, in_link or (tag == "a" and "href" in attributes))
        )

    def handle_endtag(self, tag: str) -> None:
        self._close_from(self._innermost(HEADINGS if tag in HEADINGS else (tag,)))

    def handle_data(self, data: str) -> None:
        tag, _, skip, in_link = self._open[-1]
        if tag == "title":
            self.title += data
        elif not skip:
            self._pieces.append(data)
            self._linked += in_link * len(data)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))] or [0]
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            self._depths[self._open.pop()[0]].pop()


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _build_element(parent: Element, tag: str, attributes: dict) -> Element:
    if not attributes and tag in FLOW_TAGS:
        return Element(parent, tag, tag)
    classes = attributes.get("class") or ""
    element_id = attributes.get("id") or ""
    tokens = set()
    if classes or element_id:
        # Ignore heading and anchor ids: they usually repeat a title, which may contain any word.
        names = (
            classes
            if tag in HEADINGS or tag in ("a", "span")
            else f"{classes} {element_id}"
        )
        for name in names.split():
            name_tokens = [token.lower() for token in _NAME_WORD.findall(name)]
            if _MODIFIER_WORDS.isdisjoint(name_tokens):
                tokens.update(name_tokens)
    role = attributes.get("role")
    return Element(
        parent,
        role if role in ("main", "article") else tag,
        ".".join([tag, *sorted(tokens)]),
        furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        suspect=tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(tokens),
        header=tag == "header"
        or (tag in _REGION_TAGS and not _HEADER_WORDS.isdisjoint(tokens)),
    )
