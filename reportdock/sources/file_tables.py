"""Read folders of pages, downloads, batch files or bundles as source tables."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reportdock.functions.text import first_match
from reportdock.schemas import TABLE_SCHEMAS
from reportdock.sources.folders import qualify_path
from reportdock.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Every file in a download folder counts as a download, regardless of its name.
_GLOB_PATTERNS = {
    "listing_pages": "*.{html,htm}",
    "downloaded_files": "*",
    "batch_files": "*.csv",
    "zip_bundles": "*.zip",
}
# A download may have no run, and a bundle may have no company.
_OPTIONAL_PARTITION_COLUMNS = {
    ("downloaded_files", "run_id"),
    ("zip_bundles", "snowflake_companyid"),
}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_LISTING_SCHEMA = "path string, millis bigint, is_folder boolean"
_FILE_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "is_folder": pa.bool_()}
)


def read_file_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Read `folder` recursively as `table`, with one row per file, including empty files.

    The row ID and timestamp come from file metadata. Partition columns are parsed from the path,
    as in `run_id=7/country=Veldrany/page_no=2/page.html`. File content is read only if it is used.
    As usual in Spark, names that begin with `.` or `_` are ignored.
    """
    files_df = _load_binary_files(spark.read, table, folder).select(
        "path", "modificationTime", "content"
    )
    return _to_table_schema(
        files_df.union(_find_empty_files(spark, table, folder)), table
    )


def stream_file_table(reader: DataStreamReader, table: str, folder: str) -> DataFrame:
    """Streaming version of `read_file_table`. Empty files are skipped."""
    return _to_table_schema(_load_binary_files(reader, table, folder), table)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, table: str, folder: str
) -> DataFrame:
    options = {"pathGlobFilter": _GLOB_PATTERNS[table], "recursiveFileLookup": True}
    return reader.load(folder, "binaryFile", _FILE_SCHEMA, **options)


def _find_empty_files(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Find the empty files that Spark's reader skips, listing each subfolder on an executor."""
    uri = qualify_path(spark, folder)
    extensions = _GLOB_PATTERNS[table].strip("*.{}").split(",")
    suffixes = tuple(f".{extension}" if extension else "" for extension in extensions)

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(
                    _FILE_LISTING_ARROW_SCHEMA
                )
                for path in batch.filter(batch["is_folder"])["path"].to_pylist():
                    yield _list_subfolder(uri, path, suffixes, recursive)

        return entries_df.mapInArrow(expand_partition, _FILE_LISTING_SCHEMA).filter(
            ~F.col("path").rlike("/[._]")
        )

    root_df = spark.sql("SELECT '' AS path, 0L AS millis, true AS is_folder")
    children_df = expand_folders(root_df, recursive=False).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    full_path = F.concat(F.lit(folder.rstrip("/")), "path")
    return expand_folders(children_df, recursive=True).select(
        full_path, F.timestamp_millis("millis"), F.lit(b"")
    )


def _list_subfolder(
    uri: str, subfolder: str, suffixes: tuple[str, ...], recursive: bool
) -> pa.RecordBatch:
    """List a subfolder's matching empty files, plus its child folders if not `recursive`."""
    file_system, root = FileSystem.from_uri(uri)
    entries = [
        {
            "path": info.path.removeprefix(root),
            "millis": (info.mtime_ns or 0) // 1_000_000,
            "is_folder": not info.is_file,
        }
        for info in file_system.get_file_info(
            FileSelector(root + subfolder, recursive=recursive)
        )
        if (info.size == 0 and info.path.endswith(suffixes))
        or (info.type == FileType.Directory and not recursive)
    ]
    return pa.RecordBatch.from_pylist(entries, _FILE_LISTING_ARROW_SCHEMA)


def _to_table_schema(files_df: DataFrame, table: str) -> DataFrame:
    id_column, *other_columns = TABLE_SCHEMAS[table]
    row_id = F.xxhash64("path", "modificationTime").alias(id_column)
    return files_df.select(
        row_id, *(_build_column(table, name).alias(name) for name in other_columns)
    )


def _build_column(table: str, name: str) -> Column:
    data_type = TABLE_SCHEMAS[table][name]
    if data_type == "timestamp":
        return F.col("modificationTime")
    if name in ("content", "html"):
        return F.col("content").cast(data_type)
    if name == "file_name":
        return F.substring_index("path", "/", -1)
    partition_value = first_match("path", f"/{name}=([^/]+)/").cast(data_type)
    if (table, name) in _OPTIONAL_PARTITION_COLUMNS:
        return partition_value
    return F.coalesce(
        partition_value,
        F.raise_error(F.format_string(f"no {name}= folder above %s", "path")),
    )
