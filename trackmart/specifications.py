"""Reference DuckDB queries that define each job's expected output from the input tables.

A job's query is in `sql/<job name>.sql` next to its module. A `${package.name}` placeholder
includes the named query from another of the library's packages. The queries are written for
clarity, not speed; the tests compare job output against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\.(\w+)\}")


def load_specification(job: Callable) -> str | None:
    """Return a job's query with includes expanded, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        package, name = match.groups()
        return f"(\n{_expand_includes(_LIBRARY / package / 'sql' / f'{name}.sql')})"

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text(encoding="utf-8"))
