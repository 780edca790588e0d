"""DuckDB SQL equivalents of the jobs, which query views named after the tables."""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+\.sql)", re.MULTILINE)


def load_sql_statements() -> dict[str, str]:
    """Load the SQL statements in ``sql/``, keyed by job name.

    Each ``-- include FILE`` directive is replaced with the named fragment from ``sql/shared/``.
    """
    scripts = [entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")]
    return {
        script.name.removesuffix(".sql"): _expand_includes(script) for script in scripts
    }


def _expand_includes(script: Traversable) -> str:
    sql = script.read_text("utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SQL_DIR / "shared" / match[1]), sql
    )
