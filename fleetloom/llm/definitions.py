"""Reference definitions of the exact corpus reports, in plain DuckDB SQL over the `documents` table."""

from importlib.resources import files


def get_sql_definition(name: str) -> str:
    """Return the SQL statement for the named report in `queries`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
