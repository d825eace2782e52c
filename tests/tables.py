"""Helpers for writing source tables and comparing job output with reference SQL results."""

import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reportdock import Workspace, specifications
from reportdock.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    for table_name in TABLE_SCHEMAS:
        append_to_source(source_dir, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(source_dir)


def append_to_source(source_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a source table as one Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_source(source_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source_dir) / f"{table_name}.parquet").to_pylist()


def run(job: Callable[..., DataFrame], work: Workspace, **more) -> DataFrame:
    return job(work.spark, work.source, work.settings, **more)


def query(source_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(source_dir: Path | str, query_name: str) -> pa.Table:
    """Run the library's named reference query in DuckDB and return the result."""
    return query(source_dir, specifications.sql(query_name))


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(to_multiset(df, *columns).elements(), key=_nulls_first_key)
    return [row[0] if len(row) == 1 else row for row in sorted_rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "surplus and lacking rows"


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
