"""DuckDB reference queries for the reports, used to validate the Spark code independently.

Each report's query is in a ``.sql`` file of the same name next to its module, and may use the typed
row sets in ``operators/row_sets.sql``. The queries favor obvious correctness over performance.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_ROW_SETS_SQL_PATH = Path(__file__).parent / "operators" / "row_sets.sql"


def with_row_sets(query: str) -> str:
    """Prepend the typed row set definitions to ``query`` so it runs against the raw tables."""
    return (
        f"{_ROW_SETS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def get_equivalent_sql(report_fn: Callable) -> str | None:
    """Return the reference query for ``report_fn``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(report_fn)).with_name(f"{report_fn.__name__}.sql")
    return with_row_sets(path.read_text(encoding="utf-8")) if path.exists() else None
