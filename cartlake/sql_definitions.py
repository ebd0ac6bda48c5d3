"""DuckDB SQL definitions of each job's expected output, used to verify the Spark code independently.

Each `<name>.sql` file is in the `sql` directory next to its job. A query declares its dependencies
in a comment such as `-- uses: orders_current, zip_locations`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the `.sql` files under the given directories (this package by default)."""

    def __init__(self, *directories: Path):
        directories = directories or (Path(__file__).parent,)
        self._files = {
            path.stem: path
            for directory in directories
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained query over the source tables, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._with_uses(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_uses(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text(encoding="utf-8")
        dependencies = {}
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependencies |= self._with_uses(dependency)
        return dependencies | {name: sql}
