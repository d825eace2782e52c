"""Factories for small source table rows. All names, URLs and documents are synthetic test data."""

import csv
import io
import zipfile
from datetime import UTC, date, datetime, timedelta
from html import escape

from reportdock.schemas import RECORD_SCHEMA
from reportdock.sources.page_html import GRID_ID

COUNTRY = "Veldrany"
COMPANY_ID = 70
START_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Company universe tables in which `COMPANY_ID` is listed in `COUNTRY`.
UNIVERSE = {
    "company_mapping": [{"snowflake_companyid": COMPANY_ID, "companyid": 7}],
    "companyinfo": [{"companyid": 7, "listingcountry": COUNTRY}],
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START_TIME + timedelta(days=days, seconds=seconds)


def path_of(versionid: int, company: int = COMPANY_ID) -> str:
    return f"{COUNTRY}/{company}/{versionid}.pdf"


def make_download_link(versionid: int | str) -> str:
    return f"/get?versionId={versionid}&formatType=4&src=grid"


def record(versionid: int, **changes) -> dict:
    return {
        "contributor": "Alder Securities",
        "analyst": "Doe, J.",
        "date_published": date(2024, 3, 1),
        "snowflake_companyid": COMPANY_ID,
        "country": COUNTRY,
        "headline": "Results",
        "report_type": "Update",
        "pages": 12,
        "versionid": versionid,
        "path_to_s3": path_of(versionid),
    } | changes


def staged(versionid: int, **changes) -> dict:
    return record(
        versionid, **({"path_to_s3": make_download_link(versionid)} | changes)
    )


def make_row_html(versionid: int | str, **changes: str | None) -> str:
    """Render `record(versionid)` as a grid row. `changes` overrides cell HTML; None omits a cell."""
    cells = {
        "contributor": "Alder Securities",
        "analyst": " Doe, J. ",
        "date": "Mar 01, 2024 09:30 AM\n<br><span>(GMT)</span>",
        "company": f'<a href="/company?companyId={COMPANY_ID}">Acme</a>',
        "headline": "Results",
        "doctype": "Update",
        "pages": "12",
        "docimg": f'<a href="{escape(make_download_link(versionid))}"><img src="doc.png"></a>',
    } | changes
    included_cells = {
        name: markup for name, markup in cells.items() if markup is not None
    }
    return "<tr>%s</tr>" % "".join(
        f'<td class="{n}-column">{m}</td>' for n, m in included_cells.items()
    )


def make_page_html(rows: list, header: str = "", pager: str = "") -> str:
    """Render a listing page. Integers in `rows` are version IDs, rendered as default rows."""
    label, colon, value = header.partition(":")
    filter_html = f'<span class="cLabel">{label}{colon}</span>{value}'
    rows_html = "".join(
        make_row_html(row) if isinstance(row, int) else row for row in rows
    )
    return (
        f'<html><body><table><tr><td class="cColHeaderRegularTxt">{filter_html}</td></tr></table>'
        f'<table id="{GRID_ID}"><tbody><tr><td>Tools</td></tr><tr><th>Titles</th></tr>{rows_html}'
        f'<tr><td colspan="16">{pager}</td></tr></tbody></table></body></html>'
    )


def make_page(
    page_id: int, rows: list, header: str = "", pager: str = "", **changes
) -> dict:
    return {
        "page_id": page_id,
        "run_id": 1,
        "country": COUNTRY,
        "page_no": 1,
        "captured_at": at(),
        "html": make_page_html(rows, header, pager),
    } | changes


def make_scrape_run(run_id: int, **changes) -> dict:
    return {
        "run_id": run_id,
        "started_at": at(),
        "finished_at": at(600),
        "broker_list": "List A",
        "country_list": f"{{'{COUNTRY}': '1'}}",
        "download_count": 0,
    } | changes


def make_pdf(text: object = "") -> bytes:
    return f"%PDF-1.4\n{text}\n%%EOF\n".encode()


def make_download(file_id: int, file_name: str, **changes) -> dict:
    return {
        "file_id": file_id,
        "run_id": 1,
        "file_name": file_name,
        "arrived_at": at(),
        "content": make_pdf(file_id),
    } | changes


def make_pdf_downloads(*versionids: int) -> list[dict]:
    return [make_download(versionid, f"{versionid}.pdf") for versionid in versionids]


def make_batch_file(
    batch_id: int, content: list[dict] | str | bytes, **changes
) -> dict:
    if isinstance(content, list):
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, list(RECORD_SCHEMA))
        writer.writeheader()
        writer.writerows(content)
        content = buffer.getvalue()
    content = content.encode("utf-16") if isinstance(content, str) else content
    return {
        "batch_id": batch_id,
        "run_id": 1,
        "written_at": at(),
        "content": content,
    } | changes


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()
