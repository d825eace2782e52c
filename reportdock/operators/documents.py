"""Match downloaded files to reports, select the copy to keep and validate file integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.functions.names import file_extension, file_versionid
from reportdock.functions.text import ascii_lower
from reportdock.operators.joins import join_lookup, present_in, fetch_files_by_id

ARRIVAL_ORDER = ["arrived_at", "file_id"]

# The magic bytes of each file type, and the file type expected for each extension.
_SIGNATURES = {"pdf": b"%PDF-", "zip": b"PK", "html": b"<"}
_EXPECTED_KINDS = {
    "pdf": "pdf",
    "html": "html",
    "htm": "html",
    "docx": "zip",
    "xlsx": "zip",
}
_PARTIAL_DOWNLOAD_EXTENSION = "crdownload"
_PDF_END, _PDF_END_WITHIN = b"%%EOF", 1024


def select_report_files(downloads: DataFrame) -> DataFrame:
    """Keep the files named after a report, adding the parsed `versionid` and `extension`."""
    file_name = F.col("file_name")
    parsed_cols = {
        "versionid": file_versionid(file_name),
        "extension": file_extension(file_name),
    }
    return downloads.withColumns(parsed_cols).filter("versionid IS NOT NULL")


def summarize_downloads(
    downloads: DataFrame, version_ids: DataFrame | None = None
) -> DataFrame:
    """Aggregate downloads per report into `has_pdf`, `has_html`, `files` and `first_arrived_at`.

    `pdf` identifies the latest PDF and `oldest_pdf` the earliest, each by `arrived_at` and
    `file_id`. If `version_ids` is given, only files with a matching version id are aggregated.
    """
    pdf_ref = "IF(extension = 'pdf', struct(arrived_at, file_id), NULL)"
    files = select_report_files(downloads)
    return (
        (
            files
            if version_ids is None
            else present_in(files, version_ids, ["versionid"])
        )
        .groupBy("versionid")
        .agg(
            F.expr("bool_or(extension = 'pdf') AS has_pdf"),
            F.expr("bool_or(extension IN ('html', 'htm')) AS has_html"),
            F.expr("count(*) AS files"),
            F.expr("min(arrived_at) AS first_arrived_at"),
            F.expr(f"max({pdf_ref}) AS pdf"),
            F.expr(f"min({pdf_ref}) AS oldest_pdf"),
        )
    )


def download_outcome() -> Column:
    """Classify a report's downloads. HTML takes precedence over PDF, as it means online-only."""
    return F.expr(
        "CASE WHEN has_html THEN 'html' WHEN has_pdf THEN 'pdf'"
        " WHEN NOT has_pdf THEN 'office' ELSE 'missing' END"
    )


def with_outcome(
    reports: DataFrame, downloads: DataFrame, version_ids: DataFrame | None = None
) -> DataFrame:
    """Add each report's `outcome`, plus `has_pdf` and `pdf` even if it also has an HTML file.

    For a small load, pass a materialized DataFrame with all its version ids as `version_ids`; see
    `summarize_downloads`.
    """
    summary = summarize_downloads(downloads, version_ids).select(
        "versionid", "has_pdf", "has_html", "pdf"
    )
    outcome_cols = {"outcome": download_outcome(), "has_pdf": F.expr("has_pdf IS TRUE")}
    return (
        join_lookup(reports, summary, ["versionid"])
        .withColumns(outcome_cols)
        .drop("has_html")
    )


def fetch_documents(selected_pdfs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build archive rows from a materialized selection of `object_key` and `pdf`.

    Selection uses only file names and timestamps, so this is the only step that reads the content.
    """
    files = fetch_files_by_id(
        downloads, selected_pdfs.select("object_key", "pdf.*"), "file_id", "arrived_at"
    )
    return to_archive_rows(files, "file_id", "arrived_at")


def to_archive_rows(
    files: DataFrame, source_id_col: str, arrival_col: str
) -> DataFrame:
    """Convert rows with `object_key` and `content` to the archive schema."""
    return files.selectExpr(
        "object_key",
        "CAST(length(content) AS bigint) AS size_bytes",
        f"{arrival_col} AS last_modified",
        f"{source_id_col} AS source_id",
        "sha2(content, 256) AS sha256",
        "content",
    )


def inspect_files(downloads: DataFrame) -> DataFrame:
    """Add `extension`, `size_bytes`, `kind` (from the magic bytes) and a validation `verdict`."""
    content = F.col("content")
    extension = F.col("extension")
    size = F.col("size_bytes")
    signature_matches = [
        F.when(F.substring(content, 1, len(signature)) == signature, kind)
        for kind, signature in _SIGNATURES.items()
    ]
    expected_kind = F.coalesce(
        *(F.when(extension == ext, kind) for ext, kind in _EXPECTED_KINDS.items())
    )
    trailer = F.substring(content, -_PDF_END_WITHIN, _PDF_END_WITHIN)
    verdict = (
        F.when(size == 0, "empty")
        .when(extension == _PARTIAL_DOWNLOAD_EXTENSION, "unfinished")
        .when(expected_kind.isNull(), "unknown_extension")
        .when(expected_kind != F.col("kind"), "wrong_kind")
        .when(
            (expected_kind == "pdf") & ~F.contains(trailer, F.lit(_PDF_END)),
            "truncated",
        )
        .otherwise("ok")
    )
    metadata_cols = {
        "extension": ascii_lower(file_extension(F.col("file_name"))),
        "size_bytes": F.length(content).cast("bigint"),
        "kind": F.coalesce(*signature_matches, F.lit("other")),
    }
    return downloads.withColumns(metadata_cols).withColumn("verdict", verdict)
