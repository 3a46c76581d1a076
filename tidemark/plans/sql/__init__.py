"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is a self-contained statement over the input tables
registered as views under their own names. The files are independent
formulations, used to test the DataFrame jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``query name -> SQL text`` for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
