"""Parse an HTML page into text blocks within a tree of block-level elements."""

from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags that start a new block, have no end tag, or contain no body text, respectively.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent the close).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its id, classes and role, separated by spaces."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int


@dataclass(slots=True)
class TextBlock:
    """A run of text within one element. `steps` is its tree distance from the previous block."""

    text: str
    element: Element
    link_share: float
    steps: int


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's text blocks and elements in document order, tolerating malformed markup."""
    parser = _BlockParser()
    # HTMLParser raises on marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    # Any unparsed input is either text or truncated markup, which close() would emit as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: Element
    is_read: bool
    is_link: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.elements = [Element("html", "", None, 0)]
        self._stack = [_OpenElement("", self.elements[0], is_read=True, is_link=False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._shallowest = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._close_from(self._innermost("p"))
            self.end_block()
        if tag in _IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                self._innermost(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_idx if close_idx > scope_idx else 0)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._close_from(self._innermost(tag))

    def handle_data(self, data):
        if self._stack[-1].is_read:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].is_link

    def end_block(self):
        """Flush any buffered text into a new block."""
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].element
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            tree_distance = prev_depth + element.depth - 2 * self._shallowest
            self.blocks.append(
                TextBlock(
                    text, element, min(1, self._link_chars / len(text)), tree_distance
                )
            )
            self._shallowest = element.depth
        self._parts, self._link_chars = [], 0

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        element = parent.element
        if tag in _BLOCK_TAGS:
            names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
            element = Element(tag, names, element, element.depth + 1)
            self.elements.append(element)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_visible = (
            tag not in _SKIPPED_TAGS
            and "hidden" not in attributes
            and "display:none" not in style
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, element, parent.is_read and is_visible, is_link)
        )

    def _innermost(self, *tags: str) -> int:
        """Return the stack index of the innermost open element matching `tags`, or 0 if none."""
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _close_from(self, stack_idx: int) -> None:
        while 0 < stack_idx < len(self._stack):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._places[self._stack.pop().tag].pop()
            self._shallowest = min(self._shallowest, self._stack[-1].element.depth)
