"""Detect boilerplate lines and article boundaries from a page's DOM structure."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

from reportdock.llm.html_lines import (
    STRUCTURAL_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
)
from reportdock.llm.html_marks import is_comment_heading

_ROOT_TAGS = ("html", "body")
# Lines above this link density are treated as navigation, unless they are paragraphs.
_MAX_LINK_DENSITY = 0.6
# Score multiplier for content inside `article` or `main`, applied again if it has a headline.
_ARTICLE_SIGNAL_WEIGHT = 4
# Minimum paragraph count for a full article: more than just a byline and a lead.
_ARTICLE_PARAGRAPHS = 3
# Maximum length of a comment's author line.
_BYLINE_CHARS = 60


class Page:
    """The parsed lines and block elements of a page.

    `eligible` is a boolean mask of the lines that are neither navigation links nor boilerplate.
    """

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines, self.elements = lines, elements
        self._articles, self._mains = self._enclosing("article"), self._enclosing(
            "main"
        )
        self._titles = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
        self._linked_before = [
            0,
            *np.cumsum([line.link_share > 0 for line in lines]).tolist(),
        ]
        categories = self._marks()
        self.eligible = np.array(
            [self._allowed(line, categories[line.block]) for line in lines], bool
        )
        for start, stop in self._comment_sections():
            self.eligible[start:stop] = False
        is_headline = self.eligible & np.array(
            [line.block.tag == "h1" for line in lines], bool
        )
        self._headlines_before = [0, *np.cumsum(is_headline).tolist()]

    def article(self, content_chars: np.ndarray) -> np.ndarray:
        """Return a mask of article lines, given each line's character count in content regions."""
        chars_by_style = Counter()
        for i in np.flatnonzero(content_chars).tolist():
            chars_by_style[_style_key(self.lines[i].block)] += content_chars[i]
        dominant_style = max(chars_by_style, key=chars_by_style.get)
        is_prose = [
            line.block.tag in PROSE_TAGS or _style_key(line.block) == dominant_style
            for line in self.lines
        ]

        container = self._best_holder(
            content_chars, set(self._signed_entries(is_prose))
        )
        article_mask = (
            self._extent(container) & self.eligible & ((content_chars > 0) | is_prose)
        )
        for comment in self._signed_entries(is_prose, spared_line=container.first):
            article_mask[comment.first : comment.stop] = False
        return article_mask

    def _best_holder(
        self, content_chars: np.ndarray, comments: set[Element]
    ) -> Element:
        """Return the container with the most content, weighted by its article signals.

        A container with a headline and several paragraphs of its own takes priority regardless of
        other content on the page. Elements in `comments` do not add to their parent's score.
        """
        scores, paragraph_counts = Counter(), Counter()
        for i in np.flatnonzero(content_chars).tolist():
            block = self.lines[i].block
            container = _find_container(block)
            scores[container] += content_chars[i]
            paragraph_counts[container] += block.tag == "p"
            if (
                container.parent
                and container.parent.tag not in _ROOT_TAGS
                and container not in comments
            ):
                scores[container.parent] += content_chars[i] / 3

        headline_containers = {
            _find_container(self.lines[i].block)
            for i in self._titles
            if self.eligible[i]
        }
        any_declared = any(
            self._is_declared(element) or element.is_body for element in scores
        )

        def rank_key(element: Element) -> tuple[bool, float]:
            is_declared = self._is_declared(element) or element.is_body
            is_full_article = (
                element in headline_containers
                and paragraph_counts[element] >= _ARTICLE_PARAGRAPHS
            )
            has_priority = (
                is_full_article
                and is_declared >= any_declared
                and element.tag not in _ROOT_TAGS
            )
            signal_count = is_declared + self._has_headline(element)
            return has_priority, scores[element] * _ARTICLE_SIGNAL_WEIGHT**signal_count

        return max(scores, key=rank_key)

    def _extent(self, container: Element) -> np.ndarray:
        """Return a mask of the lines spanned by the article that `container` belongs to."""
        mask = np.zeros(len(self.lines), bool)
        article_root = self._articles[container] or (
            not self._has_headline(container) and self._mains[container]
        )
        sections = (
            [article_root] if article_root else self._with_like_siblings(container)
        )
        for section in sections:
            mask[section.first : section.stop] = True
        if container.tag in _ROOT_TAGS and self._has_headline(container):
            mask &= np.array(self._headlines_before[1:]) > 0
        elif sections[0].first and not self._has_headline(sections[0]):
            mask[sections[0].first - 1] = (
                self.lines[sections[0].first - 1].block.tag == "h1"
            )
        return mask

    def _with_like_siblings(self, section: Element) -> list[Element]:
        """Return `section` and siblings with the same tag and class, which an article may span."""
        if not section.classes and section.tag != "section":
            return [section]
        siblings = (
            element for element in self.elements if element.parent is section.parent
        )
        return [
            sibling
            for sibling in siblings
            if _style_key(sibling) == _style_key(section)
        ]

    def _signed_entries(
        self, is_prose: list[bool], spared_line: int = -1
    ) -> list[Element]:
        """Find unmarked comments: same-style siblings that each start with a short byline."""
        sibling_groups = defaultdict(list)
        for element in self.elements:
            start = element.first
            if element.stop - start > 1 and not start <= spared_line < element.stop:
                if not is_prose[start] and len(self.lines[start].text) <= _BYLINE_CHARS:
                    sibling_groups[element.parent, _style_key(element)].append(element)
        return [
            comment
            for group in sibling_groups.values()
            if len(group) > 1
            for comment in group
        ]

    def _comment_sections(self) -> Iterator[tuple[int, int]]:
        """Yield the line range from each comment heading to the end of its enclosing element.

        The heading must follow some text, and no heading of the same or higher rank may follow it
        in that element, because an article may have its own section about comments.
        """
        heading_indices = [
            i for i, line in enumerate(self.lines) if line.block.tag in HEADING_TAGS
        ]
        next_heading_by_tag = {}
        first_text_idx = self.eligible.argmax() if self.lines else 0
        for i in reversed(heading_indices):
            heading = container = self.lines[i].block
            if i > first_text_idx and is_comment_heading(self.lines[i].text):
                while container.parent and container.stop - container.first == 1:
                    container = container.parent
                if (
                    next_heading_by_tag.get(heading.tag, container.stop)
                    >= container.stop
                ):
                    yield i, container.stop
            elif self.eligible[i]:
                next_heading_by_tag |= {
                    tag: i for tag in HEADING_TAGS if tag >= heading.tag
                }

    def _opens_text(self, element: Element) -> bool:
        """Return whether `element` has the page's only `h1` and a `p` comes next in its parent."""
        return (
            len(self._titles) == 1
            and element.first <= self._titles[0] < element.stop < element.parent.stop
            and element.parent.tag not in _ROOT_TAGS
            and self.lines[element.stop].block.tag == "p"
        )

    def _is_title_part(self, header: Element) -> bool:
        """Return whether this is an article header rather than a site header, which has links."""
        has_links = self._linked_before[header.stop] > self._linked_before[header.first]
        return self._is_declared(header) or (self._opens_text(header) and not has_links)

    def _marks(self) -> dict[Element | None, str]:
        """Map each element to its own or inherited category: a boilerplate type, "title" or ""."""
        wrappers = self._wrappers()
        categories = {None: ""}
        for element in self.elements:
            # Treat an article nested in another article as a comment.
            is_nested = element.role == "article" and self._articles[element.parent]
            category = element.marked_as or ("furniture" if is_nested else "")
            if category == "header" and self._is_title_part(element):
                category = "title"
            elif element in wrappers:
                category = ""
            inherited = categories[element.parent]
            categories[element] = (
                (category or inherited) if inherited in ("", "title") else inherited
            )
        return categories

    def _wrappers(self) -> set[Element]:
        """Find elements that wrap the article, even if they are marked as boilerplate.

        Some sites wrap the whole page in a form, or name a layout after its sidebar. A wrapper
        contains `main`, or else contains the title and has either most of the page's text or more
        text of its own than the unmarked parts of the page.
        """
        char_offsets = np.cumsum([0, *(len(line.text) for line in self.lines)]).tolist()
        nearest_marked = {None: None}
        own_chars = Counter()
        for element in self.elements:
            nearest_marked[element] = (
                element if element.marked_as else nearest_marked[element.parent]
            )
        for line in self.lines:
            own_chars[nearest_marked[line.block]] += len(line.text) * (
                line.block.tag not in HEADING_TAGS
            )

        def contains_article(element: Element) -> bool:
            if element.marked_as == "comments" or element.tag in (
                "aside",
                "footer",
                "nav",
            ):
                return False
            has_most_text = (
                2 * (char_offsets[element.stop] - char_offsets[element.first])
                > char_offsets[-1]
            )
            return has_most_text or (
                element.marked_as == "furniture"
                and own_chars[element] > own_chars[None]
            )

        candidates = self._around("h1") or self._around("article")
        return self._around("main") | set(filter(contains_article, candidates))

    def _allowed(self, line: Line, category: str) -> bool:
        block = line.block
        if block.tag in HEADING_TAGS and (
            category or self._is_declared(block) or self._opens_text(block)
        ):
            return category in ("", "title")
        is_paragraph = block.tag == "p" and not line.is_menu
        return not category and (line.link_share <= _MAX_LINK_DENSITY or is_paragraph)

    def _is_declared(self, element: Element) -> bool:
        return bool(self._articles[element] or self._mains[element])

    def _has_headline(self, element: Element) -> bool:
        return (
            self._headlines_before[element.stop] > self._headlines_before[element.first]
        )

    def _enclosing(self, role: str) -> dict[Element | None, Element | None]:
        """Map each element to its outermost ancestor-or-self with the given role, if any."""
        outermost = {None: None}
        for element in self.elements:
            self_match = element if element.role == role else None
            outermost[element] = outermost[element.parent] or self_match
        return outermost

    def _around(self, role: str) -> set[Element]:
        """Return the elements with the given role and all their ancestors."""
        matches = set()
        for element in reversed(self.elements[1:]):
            if element.role == role or element in matches:
                matches.update([element, element.parent])
        return matches


def _find_container(block: Element) -> Element:
    """Return the container in which a line's block acts as a paragraph."""
    if (
        block.parent
        and block.stop - block.first == 1
        and block.tag not in ("article", "main")
    ):
        if block.tag in PROSE_TAGS or block.parent.tag not in _ROOT_TAGS:
            block = block.parent
    while block.tag in STRUCTURAL_TAGS or (
        block.tag in PROSE_TAGS and block.tag != "td"
    ):
        block = block.parent
    return block


def _style_key(element: Element) -> tuple[str, str]:
    return element.tag, element.classes
