"""Reference SQL for the queries whose result plain SQL can state.

Each ``.sql`` file beside this module is DuckDB SQL over the raw tables
registered as views under their own names (``tracts``, ``complaints``,
``plantings``, ``acs_batch1``, ``acs_batch2``).  The tests compare the Spark
queries with them.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def all_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(_DIR):
        for f in sorted(os.listdir(_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(_DIR, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out
