"""Reference SQL queries, in DuckDB's dialect, that specify the output of the reports and jobs.

They are stored in the ``sql`` folder next to the code and are written for clarity, not speed: the
tests compare the Spark results against them. A file may start with ``-- uses: a, b`` to reference
the results of other files as CTEs of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether a spec exists. SQL cannot express estimates, models and some replays."""
    return name in _SPEC_FILES


def spec_sql(name: str) -> str:
    """Build a self-contained query over the stored tables from the file ``<name>.sql``."""
    *dependencies, main_spec = _load_with_dependencies(name).items()
    if not dependencies:
        return main_spec[1]
    ctes = ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{main_spec[1]})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a spec and its transitive dependencies, deduplicated and in topological order."""
    query = _SPEC_FILES[name].read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for dependency_list in _USES_PATTERN.findall(query):
        for dependency in dependency_list.split(","):
            queries |= _load_with_dependencies(dependency.strip())
    return queries | {name: query}
