"""DuckDB SQL reference implementations that the tests use to verify job results.

The queries favor clarity over performance. An ``@name`` macro expands to the common table
expressions (CTEs) in ``shared/name.sql``. A ``scope`` is an independently weighted corpus.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_macros(statement: str) -> str:
    """Replace each ``@name`` macro with the CTEs in ``shared/name.sql``."""
    return re.sub(
        r"@(\w+)",
        lambda match: _load(_SQL_DIR / "shared" / f"{match[1]}.sql"),
        statement,
    )


def load_all(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load all SQL files in a directory with macros expanded, keyed by file stem."""
    return {path.stem: _load(path) for path in sorted(sql_dir.glob("*.sql"))}


def _load(path: Path) -> str:
    return expand_macros(path.read_text(encoding="utf-8").strip())
