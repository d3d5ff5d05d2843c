"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each file in ``sql/`` is written for clarity rather than scale, and the tests compare it with the job
of the same name. A file may reference other files as tables by listing them after ``-- uses:``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("tallyweek.plans") / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of ``name`` and its transitive dependencies, keyed by name in dependency order."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
