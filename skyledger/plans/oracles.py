"""Reference SQL for the queries whose result plain SQL can state.

The SQL is written for DuckDB over the same tables registered as views under
their names. It is deliberately brute force (all target-field pairs, a
declination-band join for the cone match) so that it checks the
partitioned Spark plans against a direct statement of the result. Each
query's SQL is assembled from the shared definitions in ``sql/*_cte.sql``
and the query's own ``sql/<name>.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

LOAD = ["load_ctes"]
MATCH = LOAD + ["match_ctes"]

# Shared definitions each query's SQL builds on.
ORACLE_PARTS: dict[str, list[str]] = {
    "load_targets": LOAD,
    "dedup_latest": [],
    "drop_invalid_rows": LOAD,
    "fill_defaults": [],
    "conform_schema": [],
    "split_targets": [],
    "assign_night": [],
    "order_targets": [],
    "late_arrivals": [],
    "resolve_known_ids": MATCH,
    "match_by_source_id": MATCH,
    "cone_match": MATCH,
    "pick_best_match": MATCH,
    "crossmatch_targets": MATCH,
    "allocate_catalog_ids": MATCH,
    "match_distance_histogram": MATCH,
    "plan_fields": LOAD + ["fields_cte"],
    "nearest_field": LOAD + ["fields_cte"],
    "site_targets": LOAD + ["fields_cte"],
    "field_radius_check": LOAD + ["fields_cte"],
    "mode_limits": [],
    "band_magnitudes": LOAD,
    "check_mag_limits": LOAD,
    "extend_stacked_ids": MATCH + ["link_versions_cte"],
    "select_carton": MATCH,
    "request_history": ["stream_reasons_cte"],
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def renamed_load(suffix: str, source: str) -> str:
    """The loading definitions over another source, with their names suffixed."""
    return _renamed_load(suffix, source)


def _renamed_load(suffix: str, source: str) -> str:
    text = _read("load_ctes")
    text = re.sub(r"\bFROM target_request\b", f"FROM {source}", text)
    for name in ("cleaned", "latest", "loaded"):
        text = re.sub(rf"\b{name}\b", f"{name}_{suffix}", text)
    return text


def shared_part(name: str) -> str:
    """One shared definition file, ready to join into a WITH list."""
    return _part(name)


def _part(name: str) -> str:
    text = _strip_leading_comments(_read(name))
    return text[1:].lstrip() if text.startswith(",") else text


def _strip_leading_comments(text: str) -> str:
    lines = text.splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def build(name: str) -> str:
    """The full SQL of one query."""
    parts = [_part(p) for p in ORACLE_PARTS[name]]
    body = _read(name)
    if not parts:
        stripped = _strip_leading_comments(body)
        return f"WITH {stripped[1:].lstrip()}" if stripped.startswith(",") else body
    # A body that starts with a comma adds its own definitions after the shared ones.
    return f"WITH {',\n'.join(parts)}\n{body}"


@cache
def oracle_queries() -> dict[str, str]:
    return {name: build(name) for name in ORACLE_PARTS}
