"""Reference DuckDB SQL queries that define each job's expected output, for docs and tests.

Each query is stored in the `sql` folder next to its job. An optional first line `-- uses: a, b`
declares other queries that it references as tables.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def sql(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.+)", _read_sql(name))
    direct_deps = header[1].split(", ") if header else []
    ordered_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*ordered_deps, name]))


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
