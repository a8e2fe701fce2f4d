"""SQL text of the reports, for checking the Spark plans with a second engine.

Each ``<query>.sql`` file beside the plan modules states one report in plain
SQL over the input tables (as views of the same names). Files start with
``WITH @BASE@`` to share the current-row and mart views of ``base_views.sql``.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from supplyscope.plans.facts import DEFAULT_AS_OF

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "base_views")


def expand(text: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Fill the shared views and the as-of date into SQL text."""
    base = (_HERE / "base_views.sql").read_text()
    base = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
    return text.replace("@BASE@", base).replace("@AS_OF@", as_of.isoformat())


def sql_for(name: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    return expand((_HERE / f"{name}.sql").read_text(), as_of)
