"""Reference implementations of the plans in plain DuckDB SQL, not optimized for scale.

Each file is named for what it computes. A ``-- uses: a, b`` line declares other files it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statements(*folders: Path) -> dict[str, str]:
    """Load SQL files recursively, mapping each name to a statement that includes its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text()
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        dependencies = uses_match[1].split(", ") if uses_match else []
        return list(
            dict.fromkeys(
                [
                    *(cte for dep in dependencies for cte in resolve_dependencies(dep)),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
