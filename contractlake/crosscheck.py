"""DuckDB SQL reference implementations, used to verify query results independently.

Each query's SQL template is `sql/<query name>.sql` in its package, and reads views named after the
delivered tables. A `{name}` placeholder expands to the subquery in `name.sql`, looked up in the
query's SQL folder, then `plans/sql` (job results), then `operators/sql` (shared definitions).
`{name old=new}` expands the same subquery with its `old` placeholders resolved to `new`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "operators" / "sql")
_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)((?: [a-z_]+=[a-z_]+)*)\}")


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if the query has no exact expected result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        _expand_sql_template(path, (path.parent, *_SHARED_SQL_DIRS), {})
        if path.exists()
        else None
    )


def _expand_sql_template(
    path: Path, search_dirs: tuple[Path, ...], overrides: dict[str, str]
) -> str:
    def expand_subquery(match: re.Match) -> str:
        name = overrides.get(match[1], match[1])
        subquery_overrides = dict(pair.split("=") for pair in match[2].split())
        for search_dir in search_dirs:
            if (candidate := search_dir / f"{name}.sql").exists():
                return f"(\n{_expand_sql_template(candidate, search_dirs, subquery_overrides)})"
        raise FileNotFoundError(f"{path} uses {name}, which is defined nowhere")

    return _SUBQUERY_PATTERN.sub(expand_subquery, path.read_text(encoding="utf-8"))
