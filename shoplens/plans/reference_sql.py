"""Reference SQL statements for checking jobs against an independent engine.

Each ``<job>.sql`` file beside a plan module holds the final statement of one
job, written for DuckDB over the raw tables registered as views under their
names. The shared cleaning and enrichment definitions live in
``cleaned_tables.sql`` and are prepended to every statement.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "cleaned_tables.sql"


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL text."""
    plans = resources.files("shoplens.plans")
    prelude = plans.joinpath(_PRELUDE).read_text()
    out = {}
    for folder in (plans, plans.joinpath("reports")):
        for entry in folder.iterdir():
            if entry.name.endswith(".sql") and entry.name != _PRELUDE:
                body = "\n".join(line for line in entry.read_text().splitlines() if not line.startswith("--"))
                body = body.strip()
                joiner = "\n" if body.startswith(",") else "\n"
                out[entry.name[:-4]] = prelude + joiner + body
    return out
