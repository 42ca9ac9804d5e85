"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the ``sql`` folder next to each query's code. They are written for clarity,
not for scale, and the tests compare the Spark results against them. A statement reads the input
tables as views, and can declare dependencies with a ``-- needs: a, b`` line to read their results.
A placeholder such as ``{a}`` inlines that whole statement, so that it can be applied to other rows.
"""

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


def list_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement, with its dependencies prepended as common table expressions."""
    files = list_statement_files()
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_with_dependencies(dependency.strip())
        sql_by_name.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in sql_by_name.items()
    )
    ctes = re.sub(r"\{([a-z_]+)\}", lambda match: load_statement(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
