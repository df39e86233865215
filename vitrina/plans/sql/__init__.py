"""Reference SQL for queries whose result plain SQL can state, run by the tests on DuckDB.

Each file is named after the query it states and reads the store's tables as views named after
them.  Patterns end in ``\\n?`` because DuckDB's ``$`` does not match before a final newline.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
