"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the plan modules computes the job's result
over the raw tables registered as views under their own names. Tests run it
in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    folder = resources.files("reelscore.plans").joinpath("sql")
    if not folder.is_dir():
        return out
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
