"""Extract PDFs from ZIP downloads that contain multiple reports."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.functions.names import archive_key
from reportdock.schemas import UNKNOWN_COMPANY_ID
from reportdock.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def unpack_pdfs(bundles: DataFrame) -> DataFrame:
    """Return one row per PDF at any folder depth, with its `member_no`, `object_key` and `content`.

    A bundle without PDFs produces one row with these columns set to null. So does a bundle that
    cannot be fully extracted, in which case `readable` is false.
    """
    unzip_udf = F.arrow_udf(_unzip_all, "array<struct<name: string, content: binary>>")
    company_id = F.coalesce("snowflake_companyid", F.lit(UNKNOWN_COMPANY_ID))
    return (
        bundles.withColumn("members", unzip_udf("content"))
        .selectExpr(
            "* EXCEPT (content, members)",
            "members IS NOT NULL AS readable",
            "posexplode_outer(members) AS (member_no, member)",
        )
        .withColumn(
            "object_key",
            archive_key(F.substring_index("member.name", "/", -1), company_id),
        )
        .selectExpr("* EXCEPT (member)", "member.content")
    )


def _unzip_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each bundle's PDFs before extracting the next bundle."""
    members_type = pa.list_(
        pa.struct([("name", pa.string()), ("content", pa.binary())])
    )
    for batch in batches:
        for content in batch:
            yield pa.array([_unzip(content.as_py())], members_type)


def _unzip(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as bundle:
            # Read every member, including non-PDFs, to verify all checksums.
            members = ((info.filename, bundle.read(info)) for info in bundle.infolist())
            return [(name, data) for name, data in members if name.endswith(".pdf")]
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many unrelated exception types, from zipfile and from each codec.
        return None
