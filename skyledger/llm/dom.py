"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text.
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure figcaption".split(),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies search share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_CONTAINER_TAGS = "address article caption center details div fieldset hgroup main section summary table td th tr"
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | set(_CONTAINER_TAGS.split())
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the page text. Unclosed raw text elements extend to the end of the page.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>", re.IGNORECASE)
    for tag in (
        *_RAW_TEXT_TAGS,
        *"audio button canvas iframe noscript object select svg template video".split(),
    )
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DEEPEST, _WIDEST, _LEAST_REPEATS = 120, 64, 4


class Node(NamedTuple):
    """An element, or a merged series of similar siblings. ``kind`` is its first CSS class with digits removed.

    Only ``TEXT`` nodes have ``blocks``: tuples of (position in the page, text, link character count).
    """

    tag: str
    kind: str
    is_furniture: bool
    children: list["Node"]
    blocks: list[tuple[int, str, int]]
    is_series: bool = False


def parse(html: str) -> Node:
    """Parse a page into a tree, merging repeated siblings such as paragraphs into one node.

    Character references are decoded, and whitespace within a block is collapsed. Text in elements beyond
    the depth limit, which exceeds any realistic layout, is attached to the deepest retained ancestor.
    """
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return _merge_siblings([builder.root])


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "", False, [], [])
        self._open, self._parts = [self.root], []
        self._in_link = False
        self._link_chars = 0
        self._position = 0

    def add_text(self, text: str) -> None:
        if text:
            self._parts.append(text := unescape(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._position += 1
            self._open[-1].children.append(
                Node(TEXT, "", False, [], [(self._position, text, self._link_chars)])
            )
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        css_class, hints = _parse_attributes(attributes)
        hints = hints | {tag} if tag in _BOILERPLATE_TAGS else hints
        # A header inside an article contains the headline, so it isn't boilerplate.
        if hints == {"header"} and any(node.tag == "article" for node in self._open):
            hints = frozenset()
        if tag not in _BLOCK_TAGS and (not hints or self._open[-1].tag == "pre"):
            return
        self.end_block()
        to_close = _IMPLIED_END_TAGS.get(tag, ())
        while tag in _BLOCK_TAGS and (
            (last := self._open[-1].tag) == "p"
            or last in HEADING_TAGS
            or last in to_close
        ):
            self._open.pop()
        if len(self._open) < _DEEPEST:
            self._open[-1].children.append(
                node := Node(tag, css_class, bool(hints), [], [])
            )
            self._open.append(node)

    def close(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        depth = next(
            (i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag),
            None,
        )
        if depth or tag in _BLOCK_TAGS:
            self.end_block()
        if depth:
            del self._open[depth:]


@lru_cache(4096)
def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's first CSS class with digits removed, and the keywords that mark it as boilerplate."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hints = _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", identifiers))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        hints |= {"hidden"}
    return re.sub(r"\d+", "", values.get("class", "").partition(" ")[0]), hints


def _merge_siblings(series: list[Node]) -> Node:
    """Recursively merge a series of similar nodes into one, pruning elements without text.

    Prose elements and paragraph containers (sections, or elements with a class) are merged regardless of
    count. Other siblings are merged if at least ``_LEAST_REPEATS`` share the same structure; otherwise they
    are treated as layout elements and distinguished by position.
    """
    groups: dict[tuple, list[Node]] = {}
    for node in series:
        signatures = [
            (child[:3], frozenset(inner.tag for inner in child.children))
            for child in node.children
        ]
        totals, seen = Counter(signatures), Counter()
        for child, (label, inner_tags) in zip(node.children, signatures):
            is_paragraph_container = "p" in inner_tags and (
                child.tag == "section" or child.kind
            )
            if child.tag in PROSE_TAGS or is_paragraph_container:
                key = label
            else:
                seen[label, inner_tags] += totals[label, inner_tags] < _LEAST_REPEATS
                key = label, inner_tags, seen[label, inner_tags]
            groups.setdefault(key, []).append(child)
    if len(groups) > _WIDEST:
        by_tag: dict[tuple, list[Node]] = {}
        for group in groups.values():
            by_tag.setdefault((group[0].tag, group[0].is_furniture), []).extend(group)
        groups = by_tag
    children = [
        child
        for child in map(_merge_siblings, groups.values())
        if child.children or child.blocks
    ]
    return Node(
        *series[0][:3],
        children,
        [block for node in series for block in node.blocks],
        len(series) > 1,
    )
