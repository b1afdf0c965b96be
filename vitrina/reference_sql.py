"""Reference SQL (DuckDB dialect) stating what some jobs return.

A job with reference SQL has a ``<job>.sql`` file beside the module that
implements it.  The SQL reads the input tables registered as views under
their table names; the test suite runs it in DuckDB and compares the
result with the Spark job.  A line ``-- include: <fragment>`` is replaced
by the text of ``_<fragment>.sql`` from the same folder, so shared steps
such as product deduplication are written once; fragments are lists of
CTEs, each ending with a comma.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("vitrina.operators", "vitrina.plans", "vitrina.sources")


def _find(name: str):
    for package in PACKAGES:
        entry = resources.files(package).joinpath(f"{name}.sql")
        if entry.is_file():
            return entry
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with its fragments inlined."""
    out = []
    for line in _find(name).read_text(encoding="utf-8").splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            out.append(reference_sql("_" + stripped.split(":", 1)[1].strip()))
        else:
            out.append(line)
    # A fragment ends its last CTE with a comma; drop it before the final SELECT.
    return re.sub(r",(\s*\n)(SELECT\b)", r"\1\2", "\n".join(out))


def available() -> list[str]:
    """Names of the jobs that have reference SQL (fragments excluded)."""
    names = []
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and not entry.name.startswith("_"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
