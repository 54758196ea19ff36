"""DuckDB SQL stating the expected result of the queries it can express.

One file per query in ``sql/``, named after the query; each runs over views named after the
raw tables (queue_messages, landing_files, event_history, access_log).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("eventlake.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
