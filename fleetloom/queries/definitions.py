"""Reference implementations of the exact queries in plain DuckDB SQL.

Each file in `sql` is one SELECT over the raw tables and the other definitions. They prioritize
readability over scalability, so they serve as both a specification and a test oracle.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_definition_names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    }


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for the named definition, with its dependencies as CTEs."""
    definition_names = list_definition_names()
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in definition_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
