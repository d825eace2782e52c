"""Access to a job's source tables, stored tables and outputs."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.schemas import (
    DOCUMENT_SCHEMA,
    LINEAGE_SCHEMA,
    REPORT_KEY,
    TABLE_SCHEMAS,
    Schema,
    to_ddl,
)
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.editions import CommitLog
from reportdock.sources.file_tables import read_file_table, stream_file_table
from reportdock.sources.folders import glob_paths, new_shared_path
from reportdock.sources.ledger import ClaimLog
from reportdock.sources.stored_table import StoredTable


class Workspace:
    """A read-only source folder paired with a workspace folder that receives all writes.

    The source folder holds `<table>.parquet`, a file or a folder of files, for each table in
    `schemas.TABLE_SCHEMAS`. Four of these are mutable; their changes are stored in the workspace.
    """

    def __init__(
        self, spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.folder = settings.workspace or new_shared_path(spark, "trial")
        self._changing: dict[str, StoredTable] = {}
        self.reports = self._seeded("broker_research", REPORT_KEY, LINEAGE_SCHEMA)
        self.staging = self._seeded("research_staging", REPORT_KEY)
        self.tracking = self._seeded("company_track", ["snowflake_companyid"])
        self.archive = self._seeded("archive_objects", ["object_key"], DOCUMENT_SCHEMA)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, with the columns of its source schema."""
        if name not in self._changing:
            return self._delivered(name)
        return self._changing[name].read().selectExpr(*TABLE_SCHEMAS[name])

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run a SQL query that references source tables and stored tables by name.

        Tables are read as of this call. Use `:name` markers for parameters. No views are
        registered in the session, and statements other than queries are rejected.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        table_paths = glob_paths(self.spark, f"{self.folder}/tables/*")
        tables = {name: self.read(name) for name in TABLE_SCHEMAS.keys() & tokens}
        for name in {
            path.rpartition("/")[2] for path in table_paths
        } & tokens - TABLE_SCHEMAS.keys():
            stored_table = StoredTable.open(self.spark, f"{self.folder}/tables/{name}")
            tables[name] = stored_table.read().drop("edition")
        if not tables:
            raise ValueError("the statement names no table of this workspace")
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        query = statement.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({query}\n)", parameters, **tables)

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a stream of the files arriving in the source folder."""
        reader = self.spark.readStream
        if self.settings.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.settings.files_per_batch)
        if name in self.settings.folders:
            return stream_file_table(reader, name, self.settings.folders[name])
        # Use a glob so that the path can be either a single file or a folder.
        return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.source}/{{{name}.parquet}}"
        )

    def as_declared(self, name: str) -> DataFrame:
        """Read a source table with its own schema instead of enforcing the expected one."""
        default_options = {"format": "parquet", "path": self.source_path(name)}
        return self.spark.read.load(**self.settings.readers.get(name, default_options))

    def source_path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.source}/{name}.parquet"

    def table(self, name: str, schema: Schema, keys: Sequence[str] = ()) -> StoredTable:
        """Return a job-owned stored table, which is initially empty."""
        return StoredTable(self.spark, f"{self.folder}/tables/{name}", schema, keys)

    def ledger(self, name: str, key_schema: Schema, commit_log: CommitLog) -> ClaimLog:
        """Return the log of items a job has processed, identified by the `key_schema` columns."""
        return ClaimLog(
            self.table(f"{name}_ledger", key_schema | {"pass_no": "bigint"}),
            commit_log,
            name,
        )

    def output(self, name: str) -> CommitLog:
        """Return the commit log of a report, export or quarantine output."""
        return CommitLog(self.spark, f"{self.folder}/{name}")

    def publish(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Write `df` as the next version of a Parquet output and return a scan of that version."""
        commit = self.output(name).publish(df.write.format("parquet"), label)
        return self.spark.read.schema(df.schema).parquet(commit.path)

    def published(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet output."""
        return self.spark.read.parquet(self.output(name).latest().path)

    def ever_published(self, name: str) -> DataFrame:
        """Read all versions of a Parquet output, e.g. every row that a stream has quarantined."""
        return self.spark.read.parquet(
            *(commit.path for commit in self.output(name).complete())
        )

    def _delivered(self, name: str) -> DataFrame:
        if name in self.settings.folders:
            return read_file_table(self.spark, name, self.settings.folders[name])
        if name in self.settings.readers:
            cast_columns = [
                F.col(column).cast(data_type)
                for column, data_type in TABLE_SCHEMAS[name].items()
            ]
            return (
                self.as_declared(name).select(*cast_columns).toDF(*TABLE_SCHEMAS[name])
            )
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.source_path(name)
        )

    def _seeded(
        self, name: str, keys: list[str], optional_schema: Schema | None = None
    ) -> StoredTable:
        folder = f"{self.folder}/tables/{name}"
        self._changing[name] = StoredTable(
            self.spark,
            folder,
            TABLE_SCHEMAS[name],
            keys,
            optional_schema,
            seed=lambda: self._delivered(name),
        )
        return self._changing[name]
