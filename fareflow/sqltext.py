"""Load the DuckDB reference SQL that defines each query's expected result.

Each statement lives in the `sql` directory next to its query and shares no code with it, so tests can
compare the two. A `{{name}}` placeholder expands to the fragment `name.sql` in the same directory,
falling back to the shared fragments in `operators/sql`.
"""

import re
from pathlib import Path
from types import ModuleType

_COMMON_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_sql(module: ModuleType, name: str) -> str:
    """Load `sql/<name>.sql` relative to `module` and expand its fragments."""
    sql_dir = Path(module.__file__).parent / "sql"
    return expand_fragments(
        (sql_dir / f"{name}.sql").read_text(encoding="utf-8"), sql_dir
    )


def expand_fragments(sql: str, sql_dir: Path = _COMMON_SQL_DIR) -> str:
    def load_fragment(match: re.Match) -> str:
        path = sql_dir / f"{match[1]}.sql"
        return expand_fragments(
            (path if path.exists() else _COMMON_SQL_DIR / path.name).read_text(
                encoding="utf-8"
            ),
            sql_dir,
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql.strip())
