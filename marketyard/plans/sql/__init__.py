"""Reference SQL (DuckDB dialect) stating what some jobs compute, over views named like the families.

Tests run each statement on the same tables and compare it with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with each ``{{other}}`` replaced by the statement of ``other.sql``.

    Report statements build on the warehouse tables this way, as subqueries.
    """
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
