"""Reference SQL for the queries, in DuckDB's dialect, over views named after the input tables.

The statements are independent of the Spark code and are not designed to scale; the tests compare the results of
both. A query's SQL is in ``sql/<query>.sql`` next to its module, and a ``${name}`` placeholder expands to the
contents of ``<name>.sql`` from any such directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_query_sql(query: Callable, name: str | None = None) -> str | None:
    """Return the expanded SQL for a query function, or for ``name`` in the same directory; None if not found."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(placeholder: re.Match) -> str:
        for root in (path.parents[2], _PACKAGE_DIR):
            for include_path in root.glob(f"*/sql/{placeholder[1]}.sql"):
                return _expand_includes(include_path)
        raise FileNotFoundError(
            f"{path} includes {placeholder[1]}.sql, which does not exist"
        )

    return re.sub(
        r"\$\{(\w+)\}", resolve_include, path.read_text(encoding="utf-8").strip()
    )
