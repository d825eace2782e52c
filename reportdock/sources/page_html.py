"""Parse the header and result cells of a captured HTML page.

Pages are browser-serialized HTML, with lowercase names, quoted attributes and closed elements, so
scanning for a few tags is sufficient and many times faster than building a DOM tree.
"""

import html
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc

from reportdock.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Element IDs, CSS classes and display text used on the portal's result pages.
GRID_ID = "_gridSection_Displaysection1__gV__gridView"
CELLS = (
    "contributor",
    "analyst",
    "date",
    "company",
    "headline",
    "doctype",
    "pages",
    "docimg",
)
HEADER_CLASS = "cColHeaderRegularTxt"
LABEL_CLASS = "cLabel"
WATCH_LIST_LABEL = "Watch Lists:"
GEOGRAPHY_LABEL = "Geographies:"
NO_RESULTS = "No results found. Please modify your search."

# The grid's first two rows are its toolbar and column headers; its last row is the pager.
FIRST_ROW_POS = 2

# Limit the HTML parsed per batch, since parsing uses several times the input size in memory.
MAX_BATCH_BYTES = 1 << 20

# The text of the first seven cells, followed by the links in the company and docimg cells.
CELL_COLUMNS = [
    "contributor",
    "analyst",
    "date_text",
    "company",
    "headline",
    "doctype",
    "pages_text",
    "company_link",
    "document_link",
]
_COMPANY_CELL_INDEX = CELLS.index("company")
_ROW_TYPE = pa.struct(
    {name: pa.string() for name in CELL_COLUMNS} | {"has_all_cells": pa.bool_()}
)
PAGE_CONTENT_TYPE = pa.struct(
    {
        "header_label": pa.string(),
        "header_value": pa.string(),
        "state": pa.string(),
        "last_linked_page": pa.int32(),
        "rows": pa.list_(_ROW_TYPE),
    }
)

_ATTRIBUTES = r"""[^<>"]*+(?:"[^"]*+"[^<>"]*+)*+"""
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:=(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ANY_TAG = re.compile(rf"</?[A-Za-z]({_ATTRIBUTES})>")
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1>|\Z))", re.DOTALL
)
_HIDDEN_OR_TAG = re.compile(
    rf"{_HIDDEN.pattern}|<(?P<tag>[A-Za-z]{_ATTRIBUTES}>)", re.DOTALL
)
_BRACKET_IN_VALUE = re.compile(r'="[^"<]*+<')
_OPENING_TAGS = {
    name: re.compile(rf"<{name}(?=[\s>])({_ATTRIBUTES})>")
    for name in ("table", "tr", "td", "span", "a")
}
_FLAT_CELL = re.compile(
    rf"<td(?=[\s>])({_ATTRIBUTES})>([^<]*+(?:<(?!/?td[\s>])[^<]*+)*+)"
)
_FLAT_ROW = re.compile(r"<tr(?=[\s>])")
_PAGE_LINK = re.compile(r"Page\$([0-9]{1,9})(?![0-9])")


def split_page_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `MAX_BATCH_BYTES` of `html`. A larger page gets its own slice."""
    for batch in batches:
        start, slice_bytes = 0, 0
        for index, page_bytes in enumerate(
            pc.binary_length(batch["html"]).fill_null(0).to_pylist()
        ):
            if index > start and slice_bytes + page_bytes > MAX_BATCH_BYTES:
                yield batch[start:index]
                start, slice_bytes = index, 0
            slice_bytes += page_bytes
        yield batch[start:]


def parse_html_pages(pages: pa.Array) -> pa.Array:
    """Parse each HTML page into a `PAGE_CONTENT_TYPE` struct."""
    parse_row = _make_row_parser()
    return pa.array(
        [_parse_page(page.as_py() or "", parse_row) for page in pages],
        PAGE_CONTENT_TYPE,
    )


def _parse_page(page: str, parse_row: Callable[[Iterable], tuple]) -> tuple:
    page = _sanitize_html(page)
    grid = next(_find_by_attribute(page, "table", "id", GRID_ID), "")
    if "<table" in grid:
        grid_rows = [row for _, row in _iter_elements(grid, "tr")]
        rows = [
            parse_row(_iter_elements(row, "td")) for row in grid_rows[FIRST_ROW_POS:-1]
        ]
    else:
        grid_rows = _FLAT_ROW.split(grid)[1:]
        rows = [
            parse_row(_FLAT_CELL.findall(row)) for row in grid_rows[FIRST_ROW_POS:-1]
        ]
    state = (
        "results" if rows else "empty" if _has_no_results_message(page) else "unloaded"
    )
    return (
        *_parse_header(page),
        state,
        _parse_last_linked_page(grid_rows[-1] if grid_rows else ""),
        rows,
    )


def _sanitize_html(page: str) -> str:
    """Strip comments, scripts and styles, and escape `<` inside attribute values."""
    if not _BRACKET_IN_VALUE.search(page):
        return _HIDDEN.sub("", page)
    return _HIDDEN_OR_TAG.sub(
        lambda m: m["tag"] and "<" + m["tag"].replace("<", "&lt;"), page
    )


def _make_row_parser() -> Callable[[Iterable], tuple]:
    """Return a parser for a row's `td` elements that caches results for repeated markup."""
    get_indices = cache(_get_cell_indices)
    get_text = cache(_extract_text)
    get_link = cache(_extract_link)

    def parse_row(cells: Iterable[tuple[str, str]]) -> tuple:
        contents = [None] * len(CELLS)
        for attributes, inner_html in cells:
            for index in get_indices(attributes):
                if contents[index] is None:
                    contents[index] = inner_html
        return (
            *map(get_text, contents[:-1]),
            get_link(contents[_COMPANY_CELL_INDEX]),
            get_link(contents[-1]),
            None not in contents,
        )

    return parse_row


def _get_cell_indices(attributes: str) -> list[int]:
    classes = _words(attributes, "class")
    return [index for index, name in enumerate(CELLS) if f"{name}-column" in classes]


def _parse_header(page: str) -> tuple[str | None, str | None]:
    """Return the label and value of the first search criterion that identifies a country."""
    for cell in _find_by_attribute(page, "td", "class", HEADER_CLASS):
        label = _extract_text(
            next(_find_by_attribute(cell, "span", "class", LABEL_CLASS), None)
        )
        if label in (WATCH_LIST_LABEL, GEOGRAPHY_LABEL):
            return label, _extract_text(cell).rpartition(":")[2].strip()
    return None, None


def _has_no_results_message(page: str) -> bool:
    return NO_RESULTS in map(
        _extract_text, _find_by_attribute(page, "td", "colspan", "16")
    )


def _parse_last_linked_page(pager: str) -> int | None:
    links = " ".join(
        _get_attribute(tag, "href") or "" for tag in _ANY_TAG.findall(pager)
    )
    return max(map(int, _PAGE_LINK.findall(links)), default=None)


def _iter_elements(markup: str, tag_name: str) -> Iterator[tuple[str, str]]:
    """Yield the attributes and inner HTML of each `tag_name` element, at any depth, in order."""
    return (
        (tag[1], _extract_inner_html(markup, tag_name, tag.end()))
        for tag in _OPENING_TAGS[tag_name].finditer(markup)
    )


def _find_by_attribute(
    markup: str, tag_name: str, attribute_name: str, token: str
) -> Iterator[str]:
    """Yield the inner HTML of each `tag_name` element with `token` in the given attribute."""
    for tag in _OPENING_TAGS[tag_name].finditer(markup):
        if token in tag[1] and token in _words(tag[1], attribute_name):
            yield _extract_inner_html(markup, tag_name, tag.end())


def _extract_inner_html(markup: str, tag_name: str, start: int) -> str:
    """Return the HTML from `start`, just after an opening tag, up to the matching closing tag."""
    position, depth = start, 1
    while depth:
        end = markup.find(f"</{tag_name}>", position)
        if end < 0:
            return markup[start:]
        depth += len(_OPENING_TAGS[tag_name].findall(markup, position, end)) - 1
        position = end + 1
    return markup[start:end]


def _words(attributes: str, attribute_name: str) -> list[str]:
    return (_get_attribute(attributes, attribute_name) or "").split()


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name == attribute_name:
            return _unescape_html(double_quoted or single_quoted or unquoted)
    return None


def _extract_link(cell: str | None) -> str | None:
    anchor = _OPENING_TAGS["a"].search(cell or "")
    return _get_attribute(anchor[1], "href") if anchor else None


def _extract_text(markup: str | None) -> str | None:
    return markup and _unescape_html(_ANY_TAG.sub("", markup)).strip()


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    only_ampersands = text.count("&") == text.count("&amp;")
    return text.replace("&amp;", "&") if only_ampersands else html.unescape(text)
