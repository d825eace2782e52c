"""Parse HTML into text lines with tag counts, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from reportdock.llm.html_marks import BOILERPLATE_TAGS, classify_element

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain prose, and elements that structure it within an article.
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd td th pre blockquote caption figcaption".split()
)
STRUCTURAL_TAGS = frozenset("ul ol dl figure hgroup table thead tbody tfoot tr".split())
_BLOCK_TAGS = (PROSE_TAGS | STRUCTURAL_TAGS) | set(
    "address article aside body center details dialog div fieldset footer form header hr html main "
    "menu nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any other block tag closes an open `p`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_LABEL_WORDS = 2
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Python rejects integer strings with thousands of digits, which are invalid code points anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    role: str  # the tag name, unless the role attribute is "article" or "main"
    stop: int = 0
    classes: str = ""
    marked_as: str = ""  # "comments", "header", "furniture" (boilerplate) or empty
    is_body: bool = False  # its attributes identify it as an article body
    unseen: bool = False
    in_link: bool = False


@dataclass
class Line:
    """The text between two block boundaries, with the tag count since the previous line."""

    text: str
    link_share: float
    tags: int
    block: Element
    is_menu: bool  # multiple links and no words outside them


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its block elements in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None, 0, "html")]
        # Stack with one list per open block: the block, followed by its open inline elements.
        self._open = [[self.elements[0]]]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._unlinked: list[str] = []
        self._link_chars = 0
        self._links = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                self._open[-1][0].tag in _IMPLIED_END_TAGS.get(tag, {"p"})
                and not self._in_unseen_inline()
            ):
                self._close_block()
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
        self._tags += 1
        self._links += tag == "a"
        if tag in _VOID_TAGS:
            return

        enclosing = self._open[-1][-1]
        element = Element(tag, self._open[-1][0], len(self.lines), tag)
        element.unseen = enclosing.unseen or tag in _IGNORED_TAGS
        element.in_link = enclosing.in_link
        if tag in BOILERPLATE_TAGS:
            element.marked_as = "header" if tag == "header" else "furniture"
        if attrs:
            _apply_attributes(element, dict(attrs))
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)
            self._open.append([element])
        else:
            # Treat inline boilerplate as link text: fine in a paragraph, but not content by itself.
            element.in_link |= bool(element.marked_as)
            self._open[-1].append(element)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._open_tags[tag] and self._close_block().tag != tag:
                pass
        elif self._open_tags[tag] and any(
            inline.tag == tag for inline in reversed(self._open[-1])
        ):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open[-1].pop().tag
                self._open_tags[closed_tag] -= 1

    def handle_data(self, data):
        element = self._open[-1][-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.in_link:
                self._link_chars += len(data.strip())
            else:
                self._unlinked.append(data)

    def parse_marked_section(self, i, report=1):
        # Parse `<![...]>` as a comment, as browsers do. The base class may raise on it.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop an unterminated tag or comment. The base class would emit it as text, and slowly.
        if _TRUNCATED_MARKUP.match(self.rawdata):
            self.reset()
        super().close()
        while self._open:
            self._close_block()

    def _in_unseen_inline(self) -> bool:
        return self._open[-1][-1].unseen and not self._open[-1][0].unseen

    def _close_block(self) -> Element:
        self._end_line()
        closed_elements = self._open.pop()
        for element in closed_elements:
            self._open_tags[element.tag] -= 1
        closed_elements[0].stop = len(self.lines)
        return closed_elements[0]

    def _end_line(self):
        link_count, self._links = self._links, 0
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(1.0, self._link_chars / len(text))
            is_menu = link_count > 1 and not any(
                map(str.isalnum, "".join(self._unlinked))
            )
            self.lines.append(
                Line(text, link_density, self._tags, self._open[-1][0], is_menu)
            )
            self._tags = 0
        self._pieces, self._unlinked, self._link_chars = [], [], 0


def _apply_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    element.in_link |= element.tag == "a" and "href" in attributes
    if attributes.get("role") in ("article", "main"):
        element.role = attributes["role"]
    if element.role in ("html", "body", "main"):
        return
    style = attributes.get("style")
    element.unseen |= "hidden" in attributes or bool(
        style and _HIDDEN_STYLE.search(style)
    )
    element.classes = attributes.get("class") or ""
    attribute_names = ["class", "role", "itemprop"]
    # Skip heading ids and long labels, which are often derived from title text.
    if element.tag not in HEADING_TAGS:
        attribute_names.append("id")
    if len((attributes.get("aria-label") or "").split()) <= _LABEL_WORDS:
        attribute_names.append("aria-label")
    attribute_text = " ".join(filter(None, map(attributes.get, attribute_names)))
    category = classify_element(attribute_text) if attribute_text else ""
    if category == "body":
        element.is_body = True
    elif category == "header":
        # On a heading or paragraph, "header" means a section header, not the page header.
        element.marked_as = element.marked_as or (
            "" if element.tag in PROSE_TAGS else category
        )
    elif category:
        element.marked_as = category
    elif attributes.get("aria-hidden") == "true":
        element.marked_as = "furniture"
