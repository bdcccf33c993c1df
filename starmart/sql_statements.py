"""Reference SQL for each query, in the DuckDB dialect, used to validate the results of the Spark jobs.

Each statement is stored in ``sql/<name>.sql`` next to its query's code. It reads the raw datasets as views and
declares its dependencies on other statements in a ``-- uses:`` line.
"""

import re
from pathlib import Path

from starmart.functions.text import WHITE_SPACE

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WHITE_SPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


def statement_files(*other_roots: Path) -> dict[str, Path]:
    """Return the SQL files in this library and any other roots with the same layout, keyed by statement name."""
    roots = (Path(__file__).parent, *other_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def standalone_sql(name: str, *other_roots: Path) -> str:
    """Return a statement with its transitive dependencies prepended as common table expressions."""
    files = statement_files(*other_roots)
    definitions: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in _USES_DIRECTIVE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        definitions.setdefault(statement_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "$WHITE_SPACE", _WHITE_SPACE_SQL
    )
