"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

Each query is stored under its job's name in the ``sql`` directory next to the job, and assumes the
job's default arguments. The queries favor clarity over performance; the tests compare every job's
output with its reference query. A ``{{name}}`` placeholder includes the text of another query.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_JOB_FOLDERS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")
_SHARED_FOLDER = _PACKAGE / "plans" / "sql" / "shared"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for folder in _JOB_FOLDERS for path in folder.glob("*.sql"))


def load_sql_spec(name: str) -> str:
    """Load the named query, recursively expanding its includes."""
    for folder in (*_JOB_FOLDERS, _SHARED_FOLDER):
        if (path := folder / f"{name}.sql").exists():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: load_sql_spec(match[1]),
                path.read_text("utf-8").strip(),
            )
    raise KeyError(f"No SQL statement is named {name!r}")
