"""Plain DuckDB SQL that states what each exact query returns; the tests compare the two.

The SQL aims to be obviously right, not fast. It reads views named like the input tables, and may
use any of the shared definitions in ``steps`` by its file name.
"""

import re
from functools import cache
from importlib import resources


@cache
def _read_sql_files(*folder: str) -> dict[str, str]:
    entries = resources.files(__name__).joinpath(*folder).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(_read_sql_files())


def build_statement(name: str) -> str:
    """One self-contained statement for the query ``name``."""
    steps, used = _read_sql_files("steps"), {}

    def include_steps_of(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in steps and table not in used:
                include_steps_of(steps[table])
                used[table] = steps[table]

    include_steps_of(_read_sql_files()[name])
    used["answer"] = _read_sql_files()[name]
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in used.items())
    return f"WITH {definitions}\nSELECT * FROM answer"
