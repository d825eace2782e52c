"""CSV readers and writers that round-trip arbitrary text in UTF-16 or UTF-8."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reportdock.schemas import RECORD_SCHEMA, Schema, to_ddl

ENCODINGS = ("UTF-16", "UTF-8")


def csv_writer(df: DataFrame, encoding: str = "UTF-8") -> DataFrameWriter:
    """Return a CSV writer that adds a header to each file. Null and '' both become empty fields."""
    return df.write.format("csv").options(
        **_get_csv_options(encoding),
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def batch_file_writer(records: DataFrame, encoding: str = "UTF-16") -> DataFrameWriter:
    """Return a batch file writer: columns in schema order, `path_to_s3` renamed to `path_to_S3`."""
    export_df = records.select(*RECORD_SCHEMA).withColumnRenamed(
        "path_to_s3", "path_to_S3"
    )
    return csv_writer(export_df, encoding)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: Schema, encoding: str = "UTF-8"
) -> DataFrame:
    """Read files written by `csv_writer`, failing on a header mismatch or malformed value."""
    # Without multiLine, Spark splits on newline bytes inside quoted fields and UTF-16 code units.
    options = _get_csv_options(encoding) | {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(schema)).options(**options).csv(paths)


def _get_csv_options(encoding: str) -> dict:
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    escape_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return {"encoding": encoding, "header": True, "lineSep": "\n", **escape_options}
