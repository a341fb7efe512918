"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file beside the report's module states what that report
returns, over the stored tables registered as views under their own names. The
test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
