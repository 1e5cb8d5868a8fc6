"""Wrapper induction: infer the DOM tree shared by a site's pages and identify its content regions.

Each page is aligned with the wrapper using simple tree matching (Yang, 1991), and unmatched nodes are
inserted. Each wrapper node, or *slot*, accumulates the text aligned with it. Text that is constant within
its slot is template text. The main content is the subtree that holds most of the varying text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from skyledger.llm.dom import PROSE_TAGS, Node

_TEMPLATE_TEXT_THRESHOLD = 0.8
# Pages often quote the same paragraph, so prose must appear on more pages to count as template text.
_LEAST_PAGES, _LEAST_PAGES_FOR_PROSE = 2, 5
_NOVEL_SHARE, _LINK_SHARE = 0.1, 0.6
_FRAME_SHARE = 0.9
_DOMINANT_SHARE = 2 / 3
_LANDMARK_SHARE = 0.2
_LANDMARK_TAGS = ("main", "article", "h1")


def extract_site_texts(pages: Sequence[Node]) -> list[str]:
    """Induce a wrapper from one site's pages and return each page's content blocks joined by spaces.

    Near-duplicates of earlier pages aren't counted, since they are no evidence that their text is template text.
    """
    wrapper = Slot(pages[0], None)
    seen_texts = set()
    aligned = []
    for page in pages:
        texts = set(_iter_non_boilerplate_texts(page))
        is_novel = sum(map(len, texts - seen_texts)) >= _NOVEL_SHARE * sum(
            map(len, texts)
        )
        seen_texts |= texts
        aligned.append(wrapper.absorb(page, match_trees(wrapper, page)[1], is_novel))
    return [
        " ".join(
            text
            for _, text in sorted(
                _iter_content_blocks(_find_main_region(page), wrapper.pages)
            )
        )
        for page in aligned
    ]


TreeAlignment = dict[int, tuple["Slot", "Pairs"]]


class Filled(NamedTuple):
    """A page node paired with the wrapper slot it was aligned to."""

    slot: "Slot"
    node: Node
    children: list["Filled"]


class Slot:
    """A node of the wrapper tree. Read its cached properties only after all pages have been merged in."""

    def __init__(self, node: Node, parent: "Slot | None") -> None:
        self.label = self.tag, self.kind, self._is_marked = node[:3]
        self._in_prose = (
            parent is not None and parent.tag in PROSE_TAGS and not parent.kind
        )
        self._in_headline = parent is not None and parent.tag == "h1"
        self._root = parent._root if parent else self
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()
        self.pages = self._chars = self._link_chars = 0
        self.is_series = False

    def absorb(
        self, node: Node, alignment: TreeAlignment, update_counts: bool
    ) -> Filled:
        """Merge a matching node into this slot. An unmatched child gets a new slot after its previous sibling's."""
        self.is_series |= node.is_series
        if update_counts:
            self.pages += 1
            for text, link_chars in {
                text: link_chars for _, text, link_chars in node.blocks
            }.items():
                self.texts[text] += 1
                self._chars += len(text)
                self._link_chars += link_chars
        aligned = []
        for index, child in enumerate(node.children):
            if index not in alignment:
                alignment[index] = Slot(child, self), {}
                self.children.insert(
                    self.children.index(aligned[-1].slot) + 1 if aligned else 0,
                    alignment[index][0],
                )
            slot, child_alignment = alignment[index]
            aligned.append(slot.absorb(child, child_alignment, update_counts))
        return Filled(self, node, aligned)

    def is_constant(self, text: str, total_pages: int) -> bool:
        min_pages, page_count = (
            (_LEAST_PAGES_FOR_PROSE, total_pages)
            if self._in_prose
            else (_LEAST_PAGES, self.pages)
        )
        return self.texts[text] >= max(min_pages, _TEMPLATE_TEXT_THRESHOLD * page_count)

    @cached_property
    def is_furniture(self) -> bool:
        """Whether link density or markup indicates boilerplate. This catches menus and ads, whose text also varies."""
        is_link_dense = (
            self._link_chars > _LINK_SHARE * self._chars and not self._in_headline
        )
        return is_link_dense or self._is_marked and not self._is_frame()

    @cached_property
    def varying_chars(self) -> int:
        """The total length of the non-boilerplate texts in this subtree that are unique to one page."""
        unique_chars = sum(
            len(text) for text, page_count in self.texts.items() if page_count == 1
        )
        return (
            0
            if self.is_furniture
            else unique_chars + sum(child.varying_chars for child in self.children)
        )

    @cached_property
    def has_landmark(self) -> bool:
        """Whether this subtree has varying text inside a ``main``, ``article`` or ``h1`` element."""
        return self.varying_chars > 0 and (
            self.tag in _LANDMARK_TAGS or any(c.has_landmark for c in self.children)
        )

    def _is_frame(self) -> bool:
        """Return whether this slot contains the main content despite its boilerplate markup.

        A page-level container may be named after its sidebar, or an article after its comments.
        """
        tags = {self.tag, *(slot.tag for slot in self._descendants)}
        if self.tag in ("header", "nav", "aside", "footer"):
            return "main" in tags
        spans_page = self._all_chars >= _FRAME_SHARE * self._root._all_chars
        return (
            "main" in tags
            or {"h1", "p"} <= tags
            or spans_page
            and any(s._is_marked for s in self._descendants)
        )

    @cached_property
    def _descendants(self) -> list["Slot"]:
        return [
            slot for child in self.children for slot in (child, *child._descendants)
        ]

    @cached_property
    def _all_chars(self) -> int:
        return self._chars + sum(child._all_chars for child in self.children)


def match_trees(slot: Slot, node: Node) -> tuple[int, TreeAlignment]:
    """Return the score and alignment of the maximum tree matching that preserves parents and sibling order.

    A leaf with matching text scores double, which disambiguates similar siblings. The alignment maps the
    index of each matched child of ``node`` to its slot and the alignment of its subtree.
    """
    if slot.label != node[:3]:
        return 0, {}
    if not node.children:
        return 1 + any(text in slot.texts for _, text, _ in node.blocks), {}
    matches = [
        [match_trees(child_slot, child_node) for child_node in node.children]
        for child_slot in slot.children
    ]
    scores = [[0] * (len(node.children) + 1)]
    for row in matches:
        scores.append([0])
        for j, (score, _) in enumerate(row):
            scores[-1].append(
                max(scores[-1][j], scores[-2][j + 1], scores[-2][j] + score)
            )

    alignment = {}
    i = len(slot.children)
    j = len(node.children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            alignment[j] = slot.children[i], matches[i][j][1]
    return scores[-1][-1] + 1, alignment


def _iter_non_boilerplate_texts(node: Node) -> Iterator[str]:
    yield from (
        text
        for _, text, link_chars in node.blocks
        if link_chars <= _LINK_SHARE * len(text)
    )
    for child in node.children:
        if not child.is_furniture:
            yield from _iter_non_boilerplate_texts(child)


def _find_main_region(region: Filled) -> Filled:
    """Find the main content region by descending while one container dominates in varying text per page."""

    def weight(child: Filled) -> float:
        return child.slot.varying_chars / child.slot.pages

    while region.slot.tag != "article" and (
        candidates := [child for child in region.children if child.slot.varying_chars]
    ):
        total = sum(map(weight, candidates))
        landmarks = [
            child
            for child in candidates
            if child.slot.has_landmark and weight(child) >= _LANDMARK_SHARE * total
        ]
        main = max(landmarks or candidates, key=weight)
        is_body_text = any(
            child.slot.tag in PROSE_TAGS or child.slot.has_landmark
            for child in candidates
        )
        # A series of repeated siblings too short to be collapsed on this page may be known from other pages.
        same_label_slots = [
            child.slot for child in candidates if child.slot.label == main.slot.label
        ]
        is_body_text |= len(same_label_slots) > 1 and any(
            slot.is_series for slot in same_label_slots
        )
        if (
            main.slot.tag in PROSE_TAGS
            or not landmarks
            and (is_body_text or weight(main) < _DOMINANT_SHARE * total)
        ):
            break
        region = main
    return region


def _iter_content_blocks(region: Filled, total_pages: int) -> Iterator[tuple[int, str]]:
    slot, node, children = region
    if not slot.is_furniture:
        yield from (
            (position, text)
            for position, text, _ in node.blocks
            if not slot.is_constant(text, total_pages)
        )
        for child in children:
            yield from _iter_content_blocks(child, total_pages)
