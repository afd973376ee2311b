"""Reference implementations of the jobs in plain SQL for DuckDB.

The statements live in the `sql` directory next to each job's code. They favour clarity over
performance, and the tests compare every job's output with its reference statement.

A `-- uses: a, b AS c` directive prepends other statements as common table expressions (CTEs). An alias
shadows the table or statement of that name, so the same logic can run on different inputs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs. Table names follow `tillhouse.schemas`."""
    ctes: dict[str, str] = {}

    def resolve_statement(statement_name: str) -> str:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for reference in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            dependency, _, alias = reference.partition(" AS ")
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = resolve_statement(dependency)
        return sql

    ctes["result"] = resolve_statement(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
