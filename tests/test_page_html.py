"""Test the page parser against a reference built on Python's HTML parser."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reportdock.sources.page_html import (
    CELL_COLUMNS,
    CELLS,
    GRID_ID,
    NO_RESULTS,
    parse_html_pages,
)
from tests.samples import make_page_html, make_row_html
from tests.tables import read_source


class ReferenceHTMLParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<root>{page}</root>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in ("br", "img", "input"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.builder.data(data)


def find_by_class(parent: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def text(elements: list[Element]) -> str | None:
    return "".join(elements[0].itertext()).strip() if elements else None


def find_first_href(elements: list[Element]) -> str | None:
    anchors = [anchor for cell in elements[:1] for anchor in cell.iter("a")]
    return anchors[0].get("href") if anchors else None


def reference_parse_page(page: str | None) -> dict:
    root = ReferenceHTMLParser(page or "").root
    grids = [table for table in root.iter("table") if table.get("id") == GRID_ID]
    trs = [tr for grid in grids[:1] for tr in grid.iter("tr")]
    rows = []
    for tr in trs[2:-1]:
        cells = [find_by_class(tr, "td", f"{name}-column") for name in CELLS]
        cell_values = [
            *map(text, cells[:-1]),
            find_first_href(cells[3]),
            find_first_href(cells[7]),
        ]
        rows.append(dict(zip(CELL_COLUMNS, cell_values), has_all_cells=all(cells)))
    criteria = [
        (text(find_by_class(td, "span", "cLabel")), text([td]).split(":")[-1].strip())
        for td in find_by_class(root, "td", "cColHeaderRegularTxt")
    ]
    headers = [pair for pair in criteria if pair[0] in ("Watch Lists:", "Geographies:")]
    label, value = headers[0] if headers else (None, None)
    is_empty = any(
        td.get("colspan") == "16" and text([td]) == NO_RESULTS for td in root.iter("td")
    )
    hrefs = [element.get("href", "") for pager in trs[-1:] for element in pager.iter()]
    page_numbers = [
        n for href in hrefs for n in re.findall(r"Page\$([0-9]+)", href) if len(n) <= 9
    ]
    return {
        "header_label": label,
        "header_value": value,
        "state": "results" if rows else "empty" if is_empty else "unloaded",
        "last_linked_page": max(map(int, page_numbers), default=None),
        "rows": rows,
    }


def read(page: str | None) -> dict:
    return parse_html_pages(pa.array([page], pa.string()))[0].as_py()


def test_captured_pages_match_reference_parser(data_root):
    pages = [
        page["html"] for page in read_source(data_root / "sf0.01", "listing_pages")
    ]
    assert parse_html_pages(pa.array(pages)).to_pylist() == [
        reference_parse_page(page) for page in pages
    ]


FRAGMENTS = [
    *[
        "word",
        " ",
        "\n",
        "\xa0",
        "日本",
        '"',
        "'",
        'class="pages-column"',
        ": ",
        "<br>",
        "<b>x</b>",
    ],
    *["&amp;", "&amp;amp;", "&lt;td&gt;", "&nbsp;", "&#58;", "&#x1F600;", "&eacute;"],
    *[
        "<!-- </td></tr> -->",
        "<script>if (a<b) w('<tr><td>')</script>",
        "<abbr>p.a.</abbr>",
    ],
    *[
        '<a name="x"></a>',
        '<a href="">e</a>',
        '<a data-href="no" href="/a?b=1&amp;lt=2">y</a>',
    ],
    *[
        '<a title="a > b < c href=" href="Page$12">z</a>',
        '<i href="Page$1234567890"></i>',
    ],
    *['<span title="<tr><td>tip</td></tr>">t</span>', '<b title="<!-- </table>">u</b>'],
    '<table><tbody><tr><td class="pages-column">inner</td></tr></tbody></table>',
]
markup_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join)
tokens = st.sampled_from(
    [f"{name}-column" for name in CELLS] + ["extra-pages-column", "wide"]
)
cell_strategy = st.builds(
    '<td{} class="{}">{}</td>'.format,
    st.sampled_from(["", ' title="1 > 0"', ' data-class="date-column"']),
    st.lists(tokens, max_size=3).map(" ".join),
    markup_strategy,
)
grid_row_strategy = st.lists(cell_strategy, max_size=9).map(
    lambda cells: f"<tr>{''.join(cells)}</tr>"
)
header_strategy = st.builds(
    "{}{}".format,
    st.sampled_from(["Watch Lists:", "Geographies:", "By:"]),
    markup_strategy,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(grid_row_strategy | st.just(make_row_html(1)), max_size=4),
    header_strategy,
    markup_strategy,
)
def test_edge_case_markup_matches_reference_parser(rows, criterion, pager):
    page = make_page_html(rows, criterion, pager)
    assert read(page) == reference_parse_page(page)


def test_pages_without_results():
    assert read(make_page_html([], pager=NO_RESULTS))["state"] == "empty"
    for page in [
        None,
        "",
        "<p>Loading</p>",
        make_page_html([1]).replace(GRID_ID, "other"),
    ]:
        assert (read(page)["state"], read(page)["rows"]) == ("unloaded", [])


def test_large_pages_and_cells_are_not_truncated():
    rows = read(
        make_page_html([*range(5000), make_row_html(1, headline="<b>x</b>" * 100_000)])
    )["rows"]
    assert (len(rows), rows[-1]["headline"]) == (5001, "x" * 100_000)
