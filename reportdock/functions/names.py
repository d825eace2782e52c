"""Column functions for the names of downloaded files and archived documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportdock.functions.text import first_match

# File extensions the portal uses for reports.
REPORT_EXTENSIONS = ("pdf", "html", "htm", "docx", "xlsx")
# Characters removed from a headline when it is used as a file name.
_INVALID_TITLE_CHARS = '<>:"/\\|?* '


def archive_key(
    name: Column | str, company: Column | str = "snowflake_companyid"
) -> Column:
    """Build the key `<country>/<company>/<name>`, returning null if any part is null."""
    company = F.col(company) if isinstance(company, str) else company
    return F.concat("country", F.lit("/"), company.cast("string"), F.lit("/"), name)


def archive_path() -> Column:
    """Build a record's expected archive path: `<country>/<company id>/<version id>.pdf`."""
    return archive_key(pdf_name(F.col("versionid")))


def pdf_name(stem: Column) -> Column:
    """Build the file name `<stem>.pdf` from a version id or a title."""
    return F.concat(stem.cast("string"), F.lit(".pdf"))


def file_versionid(file_name: Column | str) -> Column:
    """Parse the version id from a file name. `07.pdf`, `7.PDF` and `7 (1).pdf` return null."""
    pattern = rf"\A(0|-?[1-9][0-9]*)\.(?:{'|'.join(REPORT_EXTENSIONS)})\z"
    return first_match(file_name, pattern).try_cast("bigint")


def file_extension(file_name: Column) -> Column:
    """Return the extension after the last dot, or null if there is no dot."""
    return F.when(file_name.contains("."), F.substring_index(file_name, ".", -1))


def file_title(headline: Column | str) -> Column:
    """Sanitise a headline to match the name of a file saved under its title."""
    return F.translate(headline, _INVALID_TITLE_CHARS, "")
