"""DuckDB SQL reference implementations of the queries, one per file, reading the input tables as views.

A file may select from another file by that file's name, as if it were a view.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}

# Queries that run one job on another's output: query name -> (SQL file, {view name: replacement query}).
_CHAINS = {
    "scheduled_load_replay": ("chained_loads", {"requested_loads": "full_loads"}),
    "stream_serving_sync": (
        "serving_sync_job",
        {"clean_layer": "servable_clean_layer"},
    ),
    "end_to_end_run": ("serving_sync_job", {"clean_layer": "clean_layer_after_run"}),
    "dashboard_lake_job": ("dashboard_panels", {"clean_layer": "appended_clean_layer"}),
    "clean_layer_after_run": ("appended_clean_layer", {"raw_layer": "raw_ingest_job"}),
    "end_to_end_full_run": (
        "skills_monitor",
        {"clean_layer": "clean_layer_after_reload"},
    ),
    "clean_layer_after_reload": (
        "rebuilt_clean_layer",
        {"raw_layer": "raw_layer_after_reload"},
    ),
    "raw_layer_after_reload": ("raw_ingest_job", {"requested_loads": "full_loads"}),
}


def with_dependencies(statement: str, **overrides: str) -> str:
    """Return the statement with the SQL files it depends on inlined as common table expressions.

    ``overrides`` maps view names to replacement SQL, so that one job can read another's output.
    """
    statements = {**_STATEMENTS, **overrides, "result": statement}
    dependencies, pending = {}, ["result"]
    while pending:
        name = pending.pop()
        dependencies[name] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[name]))
            & statements.keys()
        )
        pending += [
            dep
            for dep in dependencies[name]
            if dep not in dependencies and dep not in overrides
        ]
    ctes = (
        f"{name} AS (\n{statements[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM result\n"


def has_statement(name: str) -> bool:
    return name in _STATEMENTS or name in _CHAINS


def get_statement(name: str) -> str:
    """Return the complete SQL for the named query."""
    file, overrides = _CHAINS.get(name, (name, {}))
    return with_dependencies(
        _STATEMENTS[file],
        **{view: get_statement(query_name) for view, query_name in overrides.items()},
    )
