"""Loader for the reference SQL definitions stored alongside the jobs.

Each `.sql` file defines a query's expected result in DuckDB SQL over views of the source tables,
and is not optimized for scale. Tests compare each job's output with its definition. A
`-- uses: a, b` line includes other definitions as CTEs named after their files.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def get_sql_definition(name: str) -> str:
    """Return the named definition and its dependencies as a single SQL statement."""
    return prepend_dependencies(definitions()[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = [
        f"{name} AS (\n{definitions()[name]})"
        for name in dict.fromkeys(_iter_dependencies(sql))
    ]
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), sql) if ctes else sql
    )


def _iter_dependencies(sql: str) -> Iterator[str]:
    for names in USES_PATTERN.findall(sql):
        for name in names.split(", "):
            yield from _iter_dependencies(definitions()[name])
            yield name
