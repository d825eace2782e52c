"""Write each row as a separate file or object for non-Spark consumers."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from reportdock.sources.folders import qualify_path
from reportdock.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def put_objects(documents: DataFrame, root: str, overwrite: bool = True) -> None:
    """Write each row's binary or string `content` to `<root>/<object_key>` from the executors.

    `root` is a path on Spark's default file system or a URI supported by Arrow (`s3://`, `gs://`,
    `hdfs://`). Task retries are idempotent because they write the same objects.
    """
    uri = root if "://" in root else qualify_path(documents.sparkSession, root)
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    uri = uri.replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
                _put_object(
                    file_system,
                    f"{base_path}/{_validate_key(key)}",
                    content.as_buffer(),
                    overwrite,
                )
            yield batch.select(["object_key"])

    object_keys_df = documents.select("object_key", "content").mapInArrow(
        write_partition, "object_key string"
    )
    object_keys_df.write.format("noop").mode("append").save()


def _put_object(
    file_system: pyarrow.fs.FileSystem, path: str, content: pa.Buffer, overwrite: bool
) -> None:
    if not overwrite and file_system.get_file_info(path).is_file:
        return
    # Object store writes are atomic; local and HDFS writes need a temporary file and a rename.
    needs_rename = file_system.type_name in ("local", "hdfs")
    write_path = f"{path}.{uuid.uuid4().hex}.part" if needs_rename else path
    if needs_rename:
        file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if needs_rename:
        file_system.move(write_path, path)


def _validate_key(key: str) -> str:
    """Escape `.` and `..` segments to prevent path traversal, since keys come from input data."""
    return "/".join(
        "%2E" * len(part) if part in (".", "..") else part for part in key.split("/")
    )
