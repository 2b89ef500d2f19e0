"""Reference implementations of the jobs in DuckDB SQL, as an independent check of the Spark code.

Each statement is named after its job, lives in the ``sql`` folder of the job's package, and reads
the input tables as views. They are written for readability, not speed, and no job runs them.

A statement declares its dependencies in a ``-- uses:`` comment. An ``x AS y`` entry substitutes
the result of ``x`` for ``y``, for instance to run a report over a corrected log.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_definition(name: str) -> bool:
    return name in _load_statements()


def _add_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Recursively add a statement's dependencies to ``ctes``, in topological order."""
    for line in _load_statements()[name].splitlines():
        for entry in (
            line.removeprefix(_USES_PREFIX).split(", ")
            if line.startswith(_USES_PREFIX)
            else ()
        ):
            dependency, _, alias = entry.partition(" AS ")
            if alias:
                ctes[alias] = definition(dependency)
            elif dependency not in ctes:
                _add_dependencies(dependency, ctes)
                ctes[dependency] = _load_statements()[dependency]


def definition(name: str) -> str:
    """Return a self-contained SQL statement equivalent to the named job with default arguments."""
    ctes: dict[str, str] = {}
    _add_dependencies(name, ctes)
    if not ctes:
        return _load_statements()[name]
    clauses = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{_load_statements()[name]})\n"
