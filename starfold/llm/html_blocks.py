"""Parse HTML into leaf blocks: runs of text uninterrupted by block-level elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they render text.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul
""".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_TAGS_CLOSED_BY = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Markers inherited by an element's descendants, mapped to the cues that trigger them: tags (in
# angle brackets), ARIA roles, and words in class names and ids. Regions are ordered from the most
# to the least specific indicator of main text.
REGION_CUES = {
    "article": "<article> articlebody",
    "story": "article entry post story",
    "main": "<main>",
    "content": "content main",
}
BOILERPLATE_CUES = {
    "menu": "<nav> <menu> breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip",
    "masthead": "<header> banner header masthead topbar",
    "footer": "<footer> colophon contentinfo copyright foot footer legal",
    "sidebar": "<aside> aside complementary recommended related side sidebar teaser widget",
    "notice": "<dialog> alert alertdialog consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "<form> login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
    "byline": "byline meta share sharing social tags toolbar",
}
_CUE_TO_MARKER = {
    cue: marker
    for marker, cues in (REGION_CUES | BOILERPLATE_CUES).items()
    for cue in cues.split()
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_BLOCK_TAG_SET = set(BLOCK_TAGS)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its inherited state and the index range of the blocks it contains."""

    tag: str
    tags: frozenset[str] = frozenset()
    marks: frozenset[str] = frozenset()
    is_hidden: bool = False
    container: "Element | None" = None
    depth: int = 0
    first: int = 0
    stop: int = 0


@dataclass(slots=True)
class Block:
    """A leaf block: normalized text, its block element, and the markers common to all its text."""

    text: str
    element: Element
    marks: frozenset[str]
    link_share: float


@dataclass
class Page:
    """A parsed page: blocks in document order, and the outermost elements of each region type."""

    blocks: list[Block]
    regions: dict[str, list[Element]]


def parse_page(html: str) -> Page:
    """Split a page into blocks. Malformed markup is parsed on a best-effort basis."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = Page([], defaultdict(list))
        self._stack = [Element("html")]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._marks: frozenset[str] | None = None
        self._linked = 0

    def finish(self) -> Page:
        self._end_block()
        for element in self._stack:
            element.stop = len(self._page.blocks)
        return self._page

    def updatepos(self, start: int, stop: int) -> int:
        """Skip line number tracking, which is expensive and not needed here."""
        return stop

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAG_SET and self._stack[-1].tag not in _NON_TEXT_TAGS:
            self._end_block()
            while self._block_element().tag in _TAGS_CLOSED_BY.get(tag, ("p",)):
                self._close(self._block_element())
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            parent.tags | {tag} if tag in _BLOCK_TAG_SET or tag == "a" else parent.tags,
            _marks(tag, attributes, parent.marks),
            parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            self._block_element(),
            len(self._stack),
            len(self._page.blocks),
        )
        for region in REGION_CUES.keys() & element.marks - parent.marks:
            self._page.regions[region].append(element)
        self._stack.append(element)
        self._open[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            if tag in _BLOCK_TAG_SET and not element.is_hidden:
                self._end_block()
            contains_open_block = element.depth < self._block_element().depth
            if tag in _BLOCK_TAG_SET or element.is_hidden or not contains_open_block:
                self._close(element)

    def handle_data(self, text: str) -> None:
        element = self._stack[-1]
        if element.is_hidden:
            return
        self._pieces.append(text)
        if text.strip():
            self._marks = (
                element.marks if self._marks is None else self._marks & element.marks
            )
            self._linked += len(text.strip()) * ("a" in element.tags)

    def _block_element(self) -> Element:
        top = self._stack[-1]
        return top if top.tag in _BLOCK_TAG_SET else top.container

    def _close(self, element: Element) -> None:
        while len(self._stack) > element.depth:
            closed = self._stack.pop()
            closed.stop = len(self._page.blocks)
            self._open[closed.tag].pop()

    def _end_block(self) -> None:
        if self._marks is not None:
            text = " ".join("".join(self._pieces).split())
            link_density = min(1, self._linked / len(text))
            self._page.blocks.append(
                Block(text, self._block_element(), self._marks, link_density)
            )
        self._pieces, self._marks, self._linked = [], None, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _marks(
    tag: str, attributes: dict[str, str], inherited: frozenset[str]
) -> frozenset[str]:
    cues = [f"<{tag}>"]
    if attributes:
        role = attributes.get("role", "").lower()
        cues += [role, f"<{role}>", attributes.get("itemprop", "").lower()]
        # The id of a heading or paragraph describes its topic, not its role in the layout.
        has_structural_id = tag not in (
            "h1",
            "h2",
            "h3",
            "h4",
            "h5",
            "h6",
            "p",
            "span",
            "a",
        )
        names = f"{attributes.get('class', '')} {attributes.get('id', '') * has_structural_id}"
        cues += [
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        ]
    own_markers = {_CUE_TO_MARKER[cue] for cue in cues if cue in _CUE_TO_MARKER}
    if not own_markers:
        return inherited
    if "main" in own_markers:
        # Ancestors of the main element are layout wrappers, not boilerplate.
        return (inherited | own_markers).difference(BOILERPLATE_CUES)
    if "article" in own_markers:
        inherited -= {"form"}
    if inherited & {"article", "story", "main"}:
        own_markers.discard("masthead")
    return inherited | own_markers
