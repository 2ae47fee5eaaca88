"""Compute layout features that locate each block in a page's article, boilerplate or elsewhere."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from staylake.llm.html_blocks import Element, Page, common_ancestor

# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "byline complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar topbar widget".split()
)
# Keywords that indicate the article itself, and the wider content area that contains it.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_AREA_WORDS = frozenset("content main".split())

# Names such as "has-sidebar" or "tag-social" describe an element's state or topic, not its type.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Short text without sentence-ending punctuation, such as an author, a date or a link.
_CAPTION = re.compile(r".{0,59}[^.!?。！？]")
_HEADINGS = ("h1", "h2", "h3")

# When scoring candidates for the core, text is weighted higher below the headline and inside
# content markup. Its weight decays with each tree level between it and the candidate.
_HEADING_WEIGHT = 3.0
_CONTENT_MARKUP_WEIGHT = 4.0
_PARENT_SHARE = 0.5


class PlacedBlock(NamedTuple):
    """A text block with layout features derived from the element tree.

    The core is the element that most directly contains the bulk of the page's non-link text.
    ``in_article`` is null if the page has no article markup. ``among_links`` is the fraction of
    blocks in the container that are mostly links, or 0 if the container is the core. ``hops`` is
    the tree distance to the previous block, and ``sibling`` is the index of the previous block in
    the same container.
    """

    text: str
    link_chars: int
    among_links: float
    in_furniture: bool
    in_core: bool
    in_article: bool | None
    is_headline: bool
    hops: int
    sibling: int | None


PLACED_BLOCK_SCHEMA = (
    "struct<text: string, link_chars: int, among_links: double, in_furniture: boolean, "
    "in_core: boolean, in_article: boolean, is_headline: boolean, hops: int, sibling: int>"
)


def extract_placed_blocks(html: str) -> list[PlacedBlock]:
    """Return a page's blocks in document order, with their layout features."""
    return list(_Layout(Page(html)).placed_blocks())


class _Layout:
    """Layout analysis for a single page. Attributes are computed in dependency order."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.blocks = page.blocks
        self.words = {
            element: _tokenize_names(element.names) for element in page.elements
        }
        self.plain_chars = [
            0,
            *accumulate(len(b.text) - b.link_chars for b in page.blocks),
        ]
        self.links = [
            0,
            *accumulate(2 * b.link_chars > len(b.text) for b in page.blocks),
        ]
        self.marked = self._nearest_marked()
        self.furniture = self._furniture()
        self.containers = self._containers()
        self.headline = self._headline(page.title)
        self.core = self._core()

    def placed_blocks(self) -> Iterator[PlacedBlock]:
        core_indices = self._blocks_of_core()
        article_indices = self._blocks_of_article(core_indices)
        previous_box = self.elements[0]
        last_index_by_container = {}
        for index, block in enumerate(self.blocks):
            box = block.element.box
            container = self.containers[block.element]
            n_blocks = max(container.n_blocks, 1)
            yield PlacedBlock(
                text=block.text,
                link_chars=block.link_chars,
                among_links=(container is not self.core)
                * _sum_over_blocks(self.links, container)
                / n_blocks,
                in_furniture=block.element in self.furniture,
                in_core=index in core_indices,
                in_article=(
                    None if article_indices is None else index in article_indices
                ),
                is_headline=index == self.headline,
                hops=box.depth
                + previous_box.depth
                - 2 * common_ancestor(box, previous_box).depth,
                sibling=last_index_by_container.get(container),
            )
            previous_box, last_index_by_container[container] = box, index

    def _nearest_marked(self) -> dict[Element, Element | None]:
        """Map each element to its closest article or main tag, falling back to content keywords."""
        nearest = {None: None}
        for element in self.elements:
            ancestor = nearest[element.parent]
            is_marked = (
                _has_content_tag(element)
                or self._is_named(element)
                and not _has_content_tag(ancestor)
            )
            nearest[element] = element if is_marked else ancestor
        return nearest

    def _is_named(self, element: Element) -> bool:
        words = (
            self.words[element] if element.tag in ("div", "section", "td") else set()
        )
        return bool(words & _ARTICLE_WORDS or words & _CONTENT_AREA_WORDS)

    def _furniture(self) -> set[Element]:
        """Return boilerplate elements, excluding forms and keyword matches that wrap the body."""
        has_landmark, has_article = set(), set()
        for element in reversed(self.elements):
            if element.tag in ("h1", "main") or element in has_landmark:
                has_landmark.update((element, element.parent))
            if self.marked[element] is element or element in has_article:
                has_article.add(element.parent)

        def wraps_body(element: Element) -> bool:
            text_ratio = _sum_over_blocks(self.plain_chars, element) / max(
                self.plain_chars[-1], 1
            )
            # User comments are often marked up as articles too.
            contains_article = (
                element in has_article and not self.words[element] & _COMMENT_WORDS
            )
            return (
                element in has_landmark
                and text_ratio > 1 / 3
                or contains_article
                and text_ratio > 2 / 3
            )

        boilerplate = set(self._threads()) - has_landmark
        for element in self.elements:
            has_boilerplate_hint = (
                element.tag == "form" or self.words[element] & _BOILERPLATE_WORDS
            )
            in_boilerplate = (
                element.parent in boilerplate or element.tag in _BOILERPLATE_TAGS
            )
            if in_boilerplate or has_boilerplate_hint and not wraps_body(element):
                boilerplate.add(element)
        return boilerplate

    def _threads(self) -> Iterator[Element]:
        """Yield comments and teasers found by structure, or their parent if it has little else."""
        sibling_groups = defaultdict(list)
        for element in self.elements:
            if element.tag in ("article", "div", "li") and element.n_blocks > 1:
                sibling_groups[element.parent, element.tag, element.names].append(
                    element
                )
        for (parent, _, _), entries in sibling_groups.items():
            if (
                len(entries) > 1
                and self._trails_the_text(entries)
                and self._are_signed(entries)
            ):
                n_other_blocks = parent.n_blocks - sum(
                    entry.n_blocks for entry in entries
                )
                has_title = n_other_blocks == 1 and _CAPTION.fullmatch(
                    self.blocks[parent.first_block].text
                )
                yield from [parent] if has_title or not n_other_blocks else entries

    def _trails_the_text(self, entries: list[Element]) -> bool:
        """Return whether the sibling entries come after the main text.

        They must be preceded by text, must not be directly followed by a block at the same level,
        and must each contain less than half of the page's non-link text.
        """
        first, stop = entries[0], entries[-1].stop_block
        container = first.parent.parent if first.tag == "li" else first.parent
        return (
            self.plain_chars[first.first_block] > 0
            and all(
                block.element.box.parent is not container
                for block in self.blocks[stop : stop + 1]
            )
            and all(
                2 * _sum_over_blocks(self.plain_chars, entry) < self.plain_chars[-1]
                for entry in entries
            )
        )

    def _are_signed(self, entries: list[Element]) -> bool:
        starts_with_caption = (self._is_caption(entry.first_block) for entry in entries)
        ends_with_caption = (
            self._is_caption(entry.stop_block - 1) for entry in entries
        )
        return all(starts_with_caption) or all(ends_with_caption)

    def _is_caption(self, index: int) -> bool:
        block = self.blocks[index]
        return block.element.box.tag not in _HEADINGS and bool(
            _CAPTION.fullmatch(block.text)
        )

    def _containers(self) -> dict[Element, Element]:
        """Map each element to its closest multi-block element, boilerplate root or content root."""
        nearest = {None: self.elements[0]}
        for element in self.elements:
            is_multi_block = (
                element.box is element and element.n_blocks > 1 and element.tag != "p"
            )
            is_boilerplate_root = (
                element in self.furniture and element.parent not in self.furniture
            )
            is_container = (
                is_multi_block or is_boilerplate_root or self.marked[element] is element
            )
            nearest[element] = element if is_container else nearest[element.parent]
        return nearest

    def _headline(self, title: str) -> int | None:
        """Return the block index of the highest-scoring headline, if any. Ties go to the first."""
        scores = Counter()
        for index, block in enumerate(self.blocks):
            tag = block.element.box.tag
            matches_title = title.startswith(block.text)
            in_content = block.element not in self.furniture
            if tag == "h1" or tag in _HEADINGS and matches_title and in_content:
                scores[index] = (
                    matches_title
                    + in_content
                    + (self.marked[block.element] is not None)
                )
        return max(+scores, key=scores.get, default=None)

    def _core(self) -> Element:
        scores = Counter()
        for block in self.blocks:
            if block.element not in self.furniture:
                plain_chars = len(block.text) - block.link_chars
                weight = _CONTENT_MARKUP_WEIGHT if self.marked[block.element] else 1.0
                scores[self.containers[block.element]] += weight * plain_chars
        lead_blocks = (
            []
            if self.headline is None
            else self.blocks[self.headline : self.headline + 2]
        )
        for container in {self.containers[block.element] for block in lead_blocks}:
            scores[container] *= _HEADING_WEIGHT
        for element in reversed(self.elements):
            scores[element.parent] += _PARENT_SHARE * scores[element]

        candidates = self.elements
        if not lead_blocks or _has_content_tag(self.marked[lead_blocks[0].element]):
            candidates = [
                e for e in candidates if scores[e] and _has_content_tag(self.marked[e])
            ]
        return max(reversed(candidates or self.elements), key=scores.__getitem__)

    def _blocks_of_core(self) -> set[int]:
        """Return the block indices of the core and its siblings with the same tag and names.

        An article's text is often split across such siblings.
        """
        parts, signature = [self.core], (
            self.core.parent,
            self.core.tag,
            self.core.names,
        )
        if self.core.names or self.core.tag == "section":
            parts = [
                e for e in self.elements if (e.parent, e.tag, e.names) == signature
            ]
        return {
            index
            for part in parts
            for index in range(part.first_block, part.stop_block)
        }

    def _blocks_of_article(self, core_indices: set[int]) -> range | None:
        """Return the block range of the article enclosing the core, if any.

        For a wider content area, include only the blocks from the headline through the core.
        """
        content_root = self.marked[self.core]
        if content_root is None or not core_indices:
            return None
        block_range = range(content_root.first_block, content_root.stop_block)
        if content_root.tag == "article" or self.words[content_root] & _ARTICLE_WORDS:
            return block_range
        start = (
            min(self.headline, *core_indices)
            if self.headline in block_range
            else min(core_indices)
        )
        return range(start, max(core_indices) + 1)


def _tokenize_names(names: str) -> set[str]:
    return (
        set(map(str.lower, _NAME_WORD.findall(_STATE_CLASS_PATTERN.sub("", names))))
        if names
        else set()
    )


def _has_content_tag(element: Element | None) -> bool:
    return element is not None and element.tag in ("article", "main")


def _sum_over_blocks(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop_block] - prefix_sums[element.first_block]
