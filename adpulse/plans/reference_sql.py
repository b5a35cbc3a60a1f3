"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file sql/<job name>.sql is an independent formulation of a job's result
over the same tables, registered as views under their table names. Tests run
both and compare; the SQL is not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("adpulse.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
