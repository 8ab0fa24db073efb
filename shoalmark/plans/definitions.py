"""Reference SQL definitions of job outputs, used to validate them against another engine.

Each subpackage keeps its statements in a ``sql`` folder, in the DuckDB dialect. A statement may select
from others by declaring them as dependencies on a line starting with ``-- uses:``.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def definition(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies included as CTEs."""
    files, ctes = find_definition_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
