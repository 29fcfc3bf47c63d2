"""Reference SQL for the jobs that SQL can state exactly.

Each statement runs on DuckDB over the input tables registered as views
under their names (export_files, export_lines, incident_feed,
dashboard_requests) and returns what the job of the same name returns.  The
statements are ``.sql`` files beside the plan modules in ``crashlens/plans``;
a line ``-- include: NAME`` pulls in the shared steps of ``NAME.sql``.  The
tests compare every job with its statement.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGE = "crashlens.plans"
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The reference SQL of one job, with shared steps and digit tables expanded."""
    from crashlens.functions.parse import unicode_digits

    text = _INCLUDE.sub(lambda m: _read(m.group(1)).rstrip() + ",", _read(name))
    src, dst = unicode_digits()
    return text.replace("@NONASCII_DIGITS@", src).replace("@ASCII_DIGITS@", dst)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


# Statements whose floating-point results depend on the order of summation
# (deviations, z-scores) and so match a job only within a tolerance.
TOLERANT = frozenset({"feature_scaling_stats", "standardized_features", "feature_point_counts"})


def all_sql(exact_only: bool = True) -> dict[str, str]:
    """Reference SQL by job; by default only statements that match value for value."""
    return {n: statement(n) for n in names() if not (exact_only and n in TOLERANT)}
