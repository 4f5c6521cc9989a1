"""Reference SQL for the ready-made queries, written for DuckDB.

Each file in ``sql/`` states in plain SQL what the query of the same name in
``queries`` returns, over views named after the dataset tables (``bookings``,
``hotel_messages``, ``weather_messages``).  They are the direct definitions --
one window over each hotel's bookings, correlated ``NOT EXISTS`` -- against
which the Spark plans are checked on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("lodgeguard.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("lodgeguard.plans").joinpath("sql", f"{name}.sql").read_text()
