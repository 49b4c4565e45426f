"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``.sql`` file here is named for what it computes and is written over
views named like the tables (``itemset_lines``, ``expected_lines``,
``search_trials``, ``debug_requests``). ``prelude.sql`` defines the shared
relations (lines, records, candidates, faulty, traced, ...); a file that
starts with a comma continues its ``WITH`` list.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / "prelude.sql").read_text()
    return prelude.rstrip() + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "prelude")


def query_map() -> dict[str, str]:
    """Query name -> name of the SQL file that states its result."""
    out = {}
    for line in (_HERE / "queries.txt").read_text().splitlines():
        if line.strip():
            q, s = line.split()
            out[q] = s
    return out
