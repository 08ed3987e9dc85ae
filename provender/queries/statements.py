"""Reference implementations of the jobs as DuckDB SQL queries over the source tables."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlStatementRegistry:
    """Registry of ``<name>.sql`` files loaded from one or more directories.

    A ``-- uses: a, b`` directive declares the other statements that a file selects from.
    """

    def __init__(self, *directories: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in directories
            for path in directory.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def select(self, name: str) -> str:
        """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
        ctes = (
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in dict.fromkeys(self._needs(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _needs(self, name: str) -> list[str]:
        directives = _USES_DIRECTIVE.findall(self._texts[name])
        direct_deps = [
            dep.strip() for directive in directives for dep in directive.split(",")
        ]
        return [resolved for dep in direct_deps for resolved in self._needs(dep)] + [
            name
        ]
