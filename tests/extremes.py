"""Small source tables sampled from a few edge-case values to force frequent ties and collisions.

All data is synthetic.
"""

import random
from datetime import date, timedelta
from html import escape

from reportdock.schemas import TABLE_SCHEMAS
from tests import samples

_COUNTRIES = [
    "Veldrany",
    "Veldrany",
    "South Korea",
    "São Torvão",
    "veldrany ",
    "a/b",
    "",
]
_COMPANIES = [-1, -1, 0, 1, 2, 3, 4, 5, 6, -2, 2**63 - 1]
_VERSION_IDS = [*range(90), -7, 897914408, 10**18 - 1, 2**63 - 1, -(2**63)]
_TEXTS = [
    "",
    " ",
    "A",
    "a",
    "A ",
    "NA",
    "\N{HALFWIDTH IDEOGRAPHIC FULL STOP}",
    "😀",
    'x,"y"\n&<z>',
]
_BROKERS = [*_TEXTS, "Citigroup Inc", "CITIGROUP INC", "Hesdorek Markets"]
_BOUNDARY_DATES = [
    date(2022, 1, 1),
    *(date(2024, 3, 6) - timedelta(age) for age in (0, 7, 30, 365)),
]
_DATES = [
    date(1, 1, 1),
    date(2400, 2, 29),
    *(d + timedelta(n) for d in _BOUNDARY_DATES for n in (-1, 0, 1)),
]
_SECONDS = [0, 0, 0.000001, 0.5, 119.9999, 120, 120.000001, 43199.999999, 43200]
_TIMESTAMPS = [samples.at(seconds, days) for seconds in _SECONDS for days in (0, 0, 1)]
_LINKS = [
    "",
    "?versionId=1&formatType=4&",
    "/x?versionId=&versionId=%32#&formatType=1",
    "a+b",
]
_PATHS = [samples.path_of(n, company) for n in range(9) for company in (-1, 1)]
_EDGE_CASE_KEYS = [
    "",
    "a/b/1/2.pdf",
    "a/01/.pdf",
    "a/01/b.pdf",
    "a/1/b\n.pdf",
    "a/-2/b.pdf",
    "/1/b.pdf",
]
_FILE_EXTENSIONS = [".pdf"] * 12 + [
    ".html",
    ".htm",
    ".docx",
    ".xlsx",
    ".PDF",
    ".pdf.crdownload",
    ".",
    "",
]

_VALUES_BY_COLUMN = {
    "contributor": [*_BROKERS, None],
    "analyst": [*_TEXTS, None],
    "date_published": [*_DATES, None],
    "snowflake_companyid": [*_COMPANIES, None],
    "country": _COUNTRIES,
    "headline": [*_TEXTS, "1", None],
    "report_type": ["", "Update", None],
    "pages": [0, 1, -1, 2**31 - 1, None],
    "versionid": _VERSION_IDS,
    "path_to_s3": [*_LINKS, *_PATHS, None],
    "companyid": [-1, *range(12)],
    "isincode": ["", "X", "x", "1", None, None],
    "listingcountry": [*_COUNTRIES, None],
    "price_active": [True, True, True, False, None],
    "companytype": ["nonfin", "nonfin", "nonfin", "NonFin", None],
    "ciqticker": ["", "T", "DCIQ", "d_ciq", "D_CIQ", "D\nCIQ", "D😀CIQ1", None],
    "company_name": [*_TEXTS, None],
    "run_id": range(1, 9),
    "broker_list": ["", "L", "L", None],
    "country_list": [
        "{'Veldrany': '1', 'Missing': '0', '': '2'}",
        '{"a/b":"1"}',
        "{}",
        "",
        None,
    ],
    "download_count": [-(2**31), 0, 1, 7, 40, None],
    "start_date": [*_DATES, None],
    "missing_broker": ["", "('A', 'a','A')", "('😀')", "A", None],
    "main_email": ["", "[]", "[a,b, c]]", None],
    "finished_at": [*_TIMESTAMPS, *[None] * 15],
    "file_name": [
        f"{stem}{ext}"
        for stem in [*_VERSION_IDS, "07", "A", ""]
        for ext in _FILE_EXTENSIONS
    ],
    "content": [b"", b"<", b"PK", b"%PDF-", samples.make_pdf()],
    "size_bytes": [0, 1, 2**50],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(column: str, data_type: str = "") -> object:
        return rng.choice(
            _VALUES_BY_COLUMN.get(
                column, _TIMESTAMPS if data_type == "timestamp" else _TEXTS
            )
        )

    def make_rows(table: str, count: int) -> list[dict]:
        columns = TABLE_SCHEMAS[table].items()
        return [
            {name: sample_value(name, data_type) for name, data_type in columns}
            for _ in range(count)
        ]

    def make_rows_with_ids(table: str, count: int) -> list[dict]:
        id_column = next(iter(TABLE_SCHEMAS[table]))
        return [row | {id_column: n} for n, row in enumerate(make_rows(table, count))]

    def make_grid_row() -> str:
        company = f'<a href="?companyId={rng.choice(_COMPANIES)}">{escape(sample_value("text"))}</a>'
        return samples.make_row_html(
            sample_value("versionid"),
            contributor=escape(rng.choice(_BROKERS)),
            date=rng.choice(
                ["Today", "feb 28, 2024 1:1 pm", "Mar 02, 2024 12:00 AM\nx"]
            ),
            company=company,
            headline=rng.choice(["", "A", "A", None]),
            pages=rng.choice(["1", "1", "1", "007", "0", "1234567890"]),
        )

    def make_page(row: dict) -> dict:
        header = rng.choice(
            ["", "", "", "Geographies: Veldrany", "Watch Lists: a/b Investible"]
        )
        html = samples.make_page_html(
            [make_grid_row() for _ in range(rng.randrange(16))], header
        )
        return row | {"page_no": rng.choice([1, 1, 2, 4, 0]), "html": html}

    def make_batch(row: dict) -> dict:
        return samples.make_batch_file(
            **row | {"content": make_rows("broker_research", rng.randrange(9))}
        )

    archive_objects = zip(
        make_rows("archive_objects", 99), _PATHS[3:] + _EDGE_CASE_KEYS
    )
    return {
        "listing_pages": [*map(make_page, make_rows_with_ids("listing_pages", 150))],
        "scrape_runs": make_rows_with_ids("scrape_runs", 12),
        "broker_research": make_rows("broker_research", 200),
        "research_staging": make_rows("research_staging", 500),
        "companyinfo": make_rows("companyinfo", 25),
        "company_mapping": make_rows("company_mapping", 22),
        "company_track": make_rows("company_track", 60),
        "downloaded_files": make_rows_with_ids("downloaded_files", 180),
        "batch_files": [*map(make_batch, make_rows_with_ids("batch_files", 30))],
        "archive_objects": [row | {"object_key": key} for row, key in archive_objects],
    }
