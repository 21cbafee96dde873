"""Parse HTML into a tree of block elements annotated with markup hints, with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe|xmp|noembed|noframes)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML void elements, block-level elements, and elements whose content is not extracted as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption summary legend address".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl blockquote figure details hgroup table thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main aside nav header footer form fieldset menu dialog center td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "template svg select datalist button object canvas audio video".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Keywords that identify page sections in tags, roles, classes and ids.
_BOILERPLATE_TAGS = frozenset("nav aside footer form fieldset menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead skip
    footer foot contentinfo copyright legal disclaimer sidebar side aside rail complementary widget related
    recommended popular trending teaser share sharing social tags byline meta ad ads advert adverts advertisement
    advertising adsbygoogle sponsor sponsored promo banner cookie cookies consent gdpr notice alert alertdialog
    dialog modal popup overlay newsletter subscribe signup login search form comment comments reply replies
    respond responses discussion disqus""".split()
)
_HEADER_WORDS = frozenset(["header", "head", "logo", "brand"])
_CONTENT_WORDS = frozenset("article main content post entry story".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_WORDS = frozenset("has with without no is tag category".split())


class MarkupHint(Enum):
    """The role suggested by an element's tag and attributes."""

    NONE = auto()
    LANDMARK = auto()
    CONTENT = auto()
    HEADER = auto()
    CLUTTER = auto()
    HIDDEN = auto()


@dataclass(slots=True)
class Node:
    """An element, or a text block if `tag` is empty. Nodes are indexed in document order (pre-order)."""

    parent: int
    depth: int
    tag: str = ""
    cue: MarkupHint = MarkupHint.NONE
    text: str = ""
    link_length: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS


def _classify_markup(tag: str, attributes: str) -> MarkupHint:
    keywords = set()
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "style" and _HIDDEN_STYLE.search(value):
            return MarkupHint.HIDDEN
        if key in ("class", "id", "role", "itemprop") and not (
            key == "id" and tag in _PARAGRAPH_TAGS - {"p"}
        ):
            for name in value.split():
                parts = [word.lower() for word in _NAME_WORD.findall(name)]
                keywords.update(parts if _MODIFIER_WORDS.isdisjoint(parts[:-1]) else ())
    if tag in _IGNORED_TAGS:
        return MarkupHint.HIDDEN
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        return MarkupHint.CLUTTER
    if tag == "header" or keywords & _HEADER_WORDS:
        return MarkupHint.HEADER
    if tag in ("article", "main"):
        return MarkupHint.LANDMARK
    return MarkupHint.CONTENT if keywords & _CONTENT_WORDS else MarkupHint.NONE


class _TreeBuilder:
    """Streaming tree builder. An end tag also closes nested open elements, and unmatched end tags are ignored."""

    def __init__(self):
        self.nodes = [Node(-1, 0, "div")]
        # Stack of open elements: (tag, own or enclosing block node, hint that hides its text or None).
        self._open = [("", 0, None)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_length = 0
        self._is_in_link = False

    def _add(self, **fields) -> int:
        parent = self._open[-1][1]
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, **fields))
        return len(self.nodes) - 1

    def text(self, raw: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._link_length += len(raw) * self._is_in_link

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(text=text, link_length=min(self._link_length, len(text)))
        self._pieces, self._link_length = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self.end_block()
            while (
                open_tag := self.nodes[self._open[-1][1]].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        if tag == "br":
            self.text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
        ):
            return
        hint, (_, node, hidden_by) = _classify_markup(tag, attributes), self._open[-1]
        if MarkupHint.HIDDEN in (hint, hidden_by):
            hidden_by = MarkupHint.HIDDEN
        elif tag in _BLOCK_TAGS:
            hidden_by = None
        elif hint is MarkupHint.CLUTTER and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            hidden_by = hint
        self._open.append(
            (
                tag,
                self._add(tag=tag, cue=hint) if tag in _BLOCK_TAGS else node,
                hidden_by,
            )
        )
        self._open_tags[tag] += 1
        self._is_in_link |= tag == "a" and "href" in attributes.lower()

    def _is_in_shown_block(self) -> bool:
        tag, _, hidden_by = self._open[-1]
        return tag in _BLOCK_TAGS and not hidden_by

    def end(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        self._is_in_link &= tag != "a"
        target_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_count and (
            is_block or not self._is_in_shown_block()
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            self._is_in_link &= closed_tag != "a"


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a node tree, tolerating malformed or deeply nested input. The root represents <body>."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for token in _TOKEN.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.nodes
