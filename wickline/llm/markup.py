"""Parse a possibly malformed HTML page into block-level elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
        " header hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
    )
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate rather than article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply respond share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
# Words that only qualify a boilerplate word with a position or subcomponent.
QUALIFIER_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons container content entry"
    " form global icons inline inner item left link links list main media mobile outer page panel"
    " post posts primary reader right secondary section site slot sticky stories text thread tools"
    " top unit user wrap wrapper".split()
)
# Classes on these tags only style content, e.g. a table header row or a highlighted code comment.
_VERBATIM = ("code", "pre")
_TABLE_HEADS = ("th", "thead", "tr")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a state or topic, such as 'has-sidebar' or 'tag-cookies'.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|is|no|with|without|tag|category|author)[-_]\S*"
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Truncate to eight digits: already outside Unicode, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
# Minimum prose length, and ratio to the rest of the page, for boilerplate to count as a wrapper.
_FRAMED_PROSE, _FRAMED_RATIO = 200, 4


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that a node is boilerplate.

    HINTED means a boilerplate word occurs within a longer name. This is ambiguous, as it matches
    'market-share' as well as 'acme-share'.
    """

    NONE = 0
    HINTED = 1
    NAMED = 2


@dataclass(eq=False, slots=True)
class PageNode:
    """An HTML element, or a text block if `tag` is empty.

    Identical nodes at the same path in two pages have the same `token` hash. `prose` counts the
    characters in the node's subtree, excluding links and boilerplate.
    """

    parent: PageNode | None
    tag: str
    token: int
    marking: BoilerplateLevel = BoilerplateLevel.NONE
    text: str = ""
    prose: int = 0
    has_headline: bool = False


def parse_html(html: str | None) -> list[PageNode]:
    """Return the page's nodes in document order, starting with the root."""
    parser = _PageParser()
    position = 0
    html = html or ""
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if is_end_tag:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Builds a page's node tree from its tags, inferring the end tags that are optional in HTML."""

    def __init__(self) -> None:
        self.parts = [PageNode(None, "body", 0)]
        self.open, self.n_open = self.parts[:], Counter()
        self.pieces: list[str] = []
        self.n_linked = 0
        self.in_link = False
        self.in_code = False
        self.muted_by, self.muted_depth, self.muted_in = "", 0, self.parts[0]

    def add_text(self, raw_text: str) -> None:
        if not self.muted_depth:
            text = unescape(
                _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text)
                if "&#" in raw_text
                else raw_text
            )
            self.pieces.append(text)
            self.n_linked += len(text.strip()) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        self.in_code |= tag == "code"
        is_styling_only = (
            self.in_code or self.n_open["pre"] or tag in (*_VERBATIM, *_TABLE_HEADS)
        )
        name, level = _classify_element(
            tag, attributes, names_count=not is_styling_only
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            level = BoilerplateLevel.NAMED if self.muted_depth else level
            tags_to_close = (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
                *(HEADING_TAGS if tag in HEADING_TAGS else ()),
            )
            while self.open[-1].tag in tags_to_close:
                self.n_open[self.open.pop().tag] -= 1
            self.open.append(self._add(tag, f"<{tag} {name}", level))
            self.n_open[tag] += 1
        elif attributes.endswith("/") and tag != "a":
            return
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_by
        elif level == BoilerplateLevel.NAMED:
            self.muted_by, self.muted_depth, self.muted_in = tag, 1, self.open[-1]
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        self.in_code &= tag != "code" and not self.n_open[tag]
        if self.n_open[tag]:
            self._end_block()
            while True:
                closed_node = self.open.pop()
                self.n_open[closed_node.tag] -= 1
                if self.muted_depth and closed_node is self.muted_in:
                    self.muted_depth = 0
                if closed_node.tag == tag:
                    break
            self.in_link = False
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_by
        elif tag == "a":
            self.in_link = False

    def finish(self) -> list[PageNode]:
        self._end_block()
        self._clear_wrappers()
        for node in self.parts[1:]:
            if node.parent.marking and not (
                node.tag == "h1" and _find_headline_article(node)
            ):
                node.marking, node.prose = max(node.marking, node.parent.marking), 0
        for node in reversed(self.parts[1:]):
            node.has_headline |= node.tag == "h1" and not node.marking
            node.parent.prose += node.prose
            node.parent.has_headline |= node.has_headline
        return self.parts

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate level of <main>, the headline's article and their ancestors."""
        cleared: set[PageNode] = set()
        for node in self.parts:
            if node.tag == "main":
                _unmark_ancestors(node, cleared)
            elif node.tag == "h1" and (article := _find_headline_article(node)):
                _unmark_ancestors(article, cleared)
                break
        if not cleared:
            _unmark_ancestors(_find_content_wrapper(self.parts), cleared)

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                block = self._add("", text, BoilerplateLevel.NONE)
                block.text, block.prose = text, max(0, len(text) - self.n_linked)
            self.pieces, self.n_linked = [], 0

    def _add(self, tag: str, signature: str, level: BoilerplateLevel) -> PageNode:
        parent = self.open[-1]
        path_hash = (
            xxh3_64_intdigest(signature.encode(errors="replace"), parent.token) >> 1
        )
        self.parts.append(PageNode(parent, tag, path_hash, level))
        return self.parts[-1]


def _unmark_ancestors(node: PageNode | None, cleared: set[PageNode]) -> None:
    while node and node not in cleared:
        cleared.add(node)
        node.marking, node = BoilerplateLevel.NONE, node.parent


def _find_content_wrapper(nodes: list[PageNode]) -> PageNode | None:
    """Find a container that is marked as boilerplate but holds the page's headline and prose.

    Examples are a form wrapping the whole page, or a layout with a class like 'sidebar-left'.
    """
    prose_lengths = {node: node.prose for node in nodes}
    nodes_with_headline = {n for n in nodes if n.tag == "h1"}
    for node in reversed(nodes[1:]):
        if not node.marking:
            prose_lengths[node.parent] += prose_lengths[node]
            if node in nodes_with_headline:
                nodes_with_headline.add(node.parent)
    if nodes[0] in nodes_with_headline:
        return None
    min_length = max(_FRAMED_PROSE, _FRAMED_RATIO * prose_lengths[nodes[0]])
    candidates = (node for node in nodes if node.marking and node.tag in CONTAINER_TAGS)
    wrappers = (
        node
        for node in candidates
        if node in nodes_with_headline and prose_lengths[node] >= min_length
    )
    return max(wrappers, key=prose_lengths.get, default=None)


def _find_headline_article(headline: PageNode) -> PageNode | None:
    """Find the article containing a headline, directly or via up to three header or div wrappers."""
    ancestor = headline.parent
    for _ in range(3):
        if ancestor.tag not in ("header", "hgroup", "div"):
            break
        ancestor = ancestor.parent
    return ancestor if ancestor.tag == "article" else None


def _classify_element(
    tag: str, attributes: str, names_count: bool
) -> tuple[str, BoilerplateLevel]:
    """Return an element's first class, id or role with digits removed, and its boilerplate level."""
    level = BoilerplateLevel.NAMED if tag in BOILERPLATE_TAGS else BoilerplateLevel.NONE
    if not attributes:
        return "", level
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore a heading's id, which is usually derived from its text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(values.get(key, "") for key in keys)
    ).split()
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        level = BoilerplateLevel.NAMED
    elif names_count:
        level = max([level, *map(_classify_name, names)])
    return re.sub("[0-9]+", "", "".join(names[:1])), level


def _classify_name(name: str) -> BoilerplateLevel:
    words = set(re.findall("[a-z]+", name))
    if BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.HINTED
        if words - BOILERPLATE_WORDS - QUALIFIER_WORDS
        else BoilerplateLevel.NAMED
    )
