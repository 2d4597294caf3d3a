"""Reference SQL (DuckDB dialect) stating what selected jobs compute.

Each file is a standalone query over the landed tables, registered as views
under their table names.  A file may read the cleaned tables by name
(``weather_clean`` and so on); ``reference_sql`` then prepends those tables'
own queries as common table expressions.  The test suite compares the Spark
jobs with these queries.
"""

from __future__ import annotations

import re
from importlib import resources

# Cleaned table name -> file of the query that builds it from the landed tables.
DERIVED = {
    "weather_clean": "silver_weather",
    "traffic_clean": "silver_traffic",
    "air_quality_clean": "silver_air",
    "uv_clean": "silver_uv",
    "gold_features": "gold_features",
    "quarantine_bad_readings": "quarantine_bad_readings",
    "weather_parsed": "weather_parsed",
    "traffic_parsed": "traffic_parsed",
    "air_parsed": "air_parsed",
    "uv_parsed": "uv_parsed",
}


def raw_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _dependencies(sql: str, seen: list[str]) -> None:
    for table, source in DERIVED.items():
        if table not in seen and re.search(rf"\b{table}\b", sql):
            _dependencies(raw_sql(source), seen)
            if table not in seen:
                seen.append(table)


def reference_sql(name: str) -> str:
    """The full standalone query of ``name``, with derived tables inlined."""
    body = raw_sql(name)
    deps: list[str] = []
    _dependencies(body, deps)
    if DERIVED.get(deps[-1] if deps else "", None) == name:
        deps = deps[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{t} AS (\n{raw_sql(DERIVED[t])}\n)" for t in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


HELPERS = {"weather_parsed", "traffic_parsed", "air_parsed", "uv_parsed"}


def available() -> list[str]:
    """Names of the queries with reference SQL (helper views excluded)."""
    names = (p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if n not in HELPERS)
