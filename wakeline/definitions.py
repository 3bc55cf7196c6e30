"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

Each `sql/<name>.sql` in the package defines the expected result of the query or view of that name, and
the tests compare the Spark output against it. A `-- uses: a, b` line declares its dependencies.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in the package and under any `extra_dirs`."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for root in roots
            for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a single statement for `name` over the input tables, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = [
                dep
                for line in _USES_PATTERN.findall(self._texts[current])
                for dep in line.split(", ")
            ]
            pending += dependencies[current]
        ctes = (
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
