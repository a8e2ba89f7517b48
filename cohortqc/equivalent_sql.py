"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each statement is stored in the ``sql`` directory of its query's package, and the tests compare
the two results. A statement can reference another by name as if it were a table.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_equivalent_sql(name: str) -> str:
    """Load the named statement with its dependencies inlined, so it needs only the study tables."""
    return prepend_ctes(_find_sql_files()[name].read_text())


def prepend_ctes(statement: str) -> str:
    """Prepend the named statements that ``statement`` depends on as CTEs in a WITH clause."""
    sql_files, ctes = _find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in sql_files and name not in ctes:
                definition = sql_files[name].read_text()
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(statement)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
