"""Reference SQL definitions of job outputs, run in DuckDB over views named after the feeds.

Each package stores them in its ``sql`` directory, one file per result. They specify job semantics
without regard to scale, and the tests compare the Spark output against them. A definition declares
its dependencies on other definitions in a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def is_defined(name: str) -> bool:
    return name in _load_definitions()


def build_definition_sql(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a single query with a definition and its transitive dependencies as CTEs.

    Dependencies in ``existing_tables`` are read as tables instead of being expanded.
    """
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        lines = USES_PATTERN.findall(_load_definitions()[current])
        dependencies[current] = [
            dep
            for line in lines
            for dep in line.split(", ")
            if dep not in existing_tables
        ]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
