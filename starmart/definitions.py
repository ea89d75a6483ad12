"""Reference SQL definitions for validating results on a second engine (DuckDB).

Each lives in the ``sql`` directory next to the code it describes, is written for clarity rather
than scale, and may reference other definitions by name. ``$whitespace`` expands to the characters
to trim, and ``$null_cells`` to the number of nulls in a row.
"""

from __future__ import annotations

import re
from pathlib import Path

from starmart.functions.text import WHITESPACE

_LIBRARY = Path(__file__).parent
_WHITESPACE_SQL = f"concat({', '.join(f'chr({ord(char)})' for char in WHITESPACE)})"
_CELLS_SQL = "[UNPACK(COLUMNS(*)::VARCHAR)]"
_NULL_CELLS_SQL = f"(len({_CELLS_SQL}) - list_count({_CELLS_SQL}))"


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map definition names to SQL files in the package and any extra roots with the same layout."""
    return {
        f.stem: f for root in (_LIBRARY, *extra_roots) for f in root.glob("*/sql/*.sql")
    }


def build_definition_sql(name: str, *extra_roots: Path) -> str:
    """Build one query that computes ``name`` from the raw tables, with its dependencies as CTEs."""
    files = find_definition_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        sql = sql.replace("$whitespace", _WHITESPACE_SQL)
        ctes[cte_name] = sql.replace("$null_cells", _NULL_CELLS_SQL)

    add_cte(name)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
