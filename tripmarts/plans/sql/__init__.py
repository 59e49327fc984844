"""Reference SQL for the queries, for checking them against an independent engine.

Each ``<name>.sql`` file holds one query over the raw tables registered as
views under their own names (``yellow_trips_old``, ``yellow_trips_new``,
``rideshare_trips``, ``taxi_zones``).  Queries may use the shared definitions
in ``study_trips.sql`` (silver tables, study trips, zone dimension, yearly
shares) as if they were views; ``reference_sql`` puts them in front.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "study_trips"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def with_shared_definitions(body: str) -> str:
    """A query body with the shared definitions in front of it."""
    shared = _read(PRELUDE).strip()
    return f"WITH\n{shared}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS reference_result"


def reference_sql(name: str) -> str:
    """The complete SQL text of one reference query."""
    return with_shared_definitions(_read(name))


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PRELUDE
    )
