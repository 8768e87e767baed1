"""Reference DuckDB SQL that defines the expected query results for the tests.

Each file in ``sql`` is a single SELECT over the input tables and other files, referenced by stem.
A prefixed name such as ``final__golden_records`` resolves to ``golden_records`` computed from the
file ``final__current_rows`` instead of ``current_rows``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_RELATION_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")


def list_sql_relations() -> list[str]:
    """Return the sorted names of the relations defined by SQL files."""
    return sorted(_load_sql_files())


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement that selects all rows of a relation."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prefix a SELECT with a CTE for each relation it depends on, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name not in ctes and (definition := _definition(name)):
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(query)
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {clauses}\n{query}"


def _definition(name: str) -> str | None:
    sql_by_name = _load_sql_files()
    run_prefix, _, stem = name.rpartition("__")
    if name in sql_by_name or stem not in sql_by_name:
        return sql_by_name.get(name)
    return _RELATION_PATTERN.sub(
        lambda match: (
            f"{run_prefix}__{match[0]}" if match[0] in sql_by_name else match[0]
        ),
        sql_by_name[stem],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sql_dir.iterdir()
    }
