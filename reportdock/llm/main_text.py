"""Extract the main text of web pages by text-to-tag ratio (Weninger, Hsu and Han, "CETR", 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, and two-means clustering finds the
threshold above which lines form content regions. Link text and elements marked up as boilerplate
(menus, adverts, comments and so on) do not count as text. Smoothing blurs region boundaries, so the
regions are then snapped to the element that contains most of them. This keeps the headline and
short paragraphs and excludes dense text elsewhere on the page.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reportdock.llm.html_lines import parse_lines
from reportdock.llm.measures import add_text_metrics
from reportdock.llm.page_structure import Page


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add `text`: the article in `html`, with blocks joined by spaces and whitespace collapsed.

    `sigma` is the smoothing width in lines. Null HTML and pages without an article yield an empty
    string. Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {
            "text": [extract_article(html, sigma) for html in html_batch.to_pylist()]
        }

    return add_text_metrics(pages, "text string", extract_batch, "html")


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    page = Page(lines, elements)
    char_counts = (
        np.array([len(line.text) * (1 - line.link_share) for line in lines])
        * page.eligible
    )
    if not char_counts.any():
        return ""
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    # Use a log scale so that one very long paragraph does not make the others look like markup.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = (smoothed >= two_means_threshold(smoothed)) & (char_counts > 0)
    is_dense[np.argmax(char_counts)] = True
    article_mask = page.article(char_counts * is_dense)
    return " ".join(lines[i].text for i in np.flatnonzero(article_mask))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a normalised Gaussian kernel truncated at three `sigma`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper two-means cluster, with the lower centroid fixed at zero.

    Fixing that centroid avoids splitting a page that contains only article text.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[np.argmax(explained_sum_squares)]
