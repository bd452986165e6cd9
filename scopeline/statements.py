"""Reference SQL that defines the expected query results.

The statements live in each package's ``sql`` folder, use the DuckDB dialect, and favor clarity over
scalability. The tests compare each query with its reference SQL, where one exists. An
``-- include: <name>`` line expands to the shared common table expressions in ``<name>.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def read_plain_sql(name: str) -> str:
    """Return the SQL for query ``name`` with includes expanded. It uses the declared table names."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"^-- include: (\w+)\n",
        lambda match: read_plain_sql(match[1]),
        sql,
        flags=re.MULTILINE,
    )
