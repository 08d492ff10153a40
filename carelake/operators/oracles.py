"""Reference SQL kept beside the operators as an independent statement of their results.

Each ``sql/<query>.sql`` file states, in plain SQL over the six tables
registered under their own names, what the query of the same name returns.
The test suite runs these statements in DuckDB and compares the results
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files(__package__) / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda q: q.name)
        if p.name.endswith(".sql")
    }
